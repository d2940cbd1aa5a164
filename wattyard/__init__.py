"""Analytics for battery-charging station telemetry on Apache Spark.

The package is layered from the bottom up:

``functions``  column expressions for topics, JSON payloads, time and readings
``sources``    explicit schemas, readers and writers
``operators``  DataFrame transformations
``models``     estimators that are trained, saved and scored on Spark
``jobs``       idempotent batch jobs that write tables
``streaming``  long-running services that resume from checkpoints
``plans``      named queries over a directory of tables
"""

__version__ = "0.1.0"
