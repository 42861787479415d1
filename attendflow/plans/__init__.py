"""Multi-step jobs with storage side effects."""
