"""courtline: basketball play-by-play analytics on Apache Spark.

The package turns landed league feed documents (season listings, archived
play-by-play documents, box scores and repeated live snapshots) into typed
tables, extracts the plays made late in close games ("clutch" plays), works
out which side had the ball, fits a win-probability model with MLlib and
rates players by how much their plays moved that probability.  A Structured
Streaming job turns repeated live snapshots of many games into one clean
stream of new events.

Layout:

* ``sources``    readers of the landed tables, with explicit schemas, and the
                 message envelope used to publish live events.
* ``functions``  column expressions shared by batch and streaming code.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      whole jobs that read the landed tables and compose operators.
* ``streaming``  the continuous live-event job and the event reader.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
