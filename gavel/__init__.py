"""gavel: penny-auction analytics on Apache Spark.

Turns the collector's auction and bid tables into per-bid features, bidder
statistics, chronological train/validation/test splits, a final-bid
classifier and its evaluation, all as distributed DataFrame jobs.

Sub-packages:

* ``sources``   -- declared schemas, Parquet/JDBC readers and writers.
* ``functions`` -- column expressions (money, time, cyclic encodings).
* ``operators`` -- reusable DataFrame -> DataFrame operators.
* ``plans``     -- whole jobs that bind operators to the auction tables.
* ``streaming`` -- Structured Streaming jobs over the bid table.
"""

__version__ = "0.1.0"
