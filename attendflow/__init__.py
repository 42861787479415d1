"""attendflow: appointment no-show analytics on Apache Spark.

Raw appointment deliveries go in; cleaned history, change-detection state,
trained MLlib classifiers and their held-out metrics come out. Every step is a
DataFrame operator that runs on a SparkSession supplied by the caller.

Sub-packages:

* ``functions``  column expressions (timestamp parsing, encodings, fingerprints)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, duplicates,
  change detection, features, metrics, models)
* ``sources``    table, CSV landing and batch-file readers and writers
* ``plans``      multi-step jobs with storage side effects (incremental ingest,
  replay, training, evaluation, end-to-end)
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
