"""meshwork: graph, point-set and sparse-matrix analytics as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  column expressions (strict number parsing, text formatting, distances)
* ``sources``    readers and writers for tables, landed text lines and saved round state
* ``operators``  DataFrame -> DataFrame building blocks (degrees, partitioning, k-means, ...)
* ``plans``      whole jobs that read a folder of Parquet tables and return a result
* ``streaming``  Structured Streaming and incremental jobs over arriving files
"""

__version__ = "0.1.0"
