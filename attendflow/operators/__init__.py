"""DataFrame -> DataFrame operators of the appointment job."""
