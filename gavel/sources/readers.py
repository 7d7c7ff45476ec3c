"""Readers that return DataFrames in the declared schemas.

Parquet readers select by column name and cast to the declared type, so a
file written with unsigned integers (read by Spark as decimal(20,0)) or with
columns in another order still yields the declared schema.  Filters and
projections applied afterwards reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to the declared types.

    ANSI casts make a value beyond the declared type an error rather than a
    silent wrap-around.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_raw_auctions(spark: SparkSession, data_dir: str,
                      name: str = "raw_auction") -> DataFrame:
    """Raw exported auctions, money in cents."""
    return read_table(spark, data_dir, name, schemas.RAW_AUCTION)


def read_raw_bids(spark: SparkSession, data_dir: str,
                  name: str = "raw_bid") -> DataFrame:
    """Raw exported bids, price in cents."""
    return read_table(spark, data_dir, name, schemas.RAW_BID)


def read_auction_table(spark: SparkSession, data_dir: str,
                       name: str = "auction") -> DataFrame:
    """The collector's 22-column auction table, money in dollars."""
    return read_table(spark, data_dir, name, schemas.AUCTION)


def read_bid_table(spark: SparkSession, data_dir: str,
                   name: str = "bid") -> DataFrame:
    """The collector's bid table, price in dollars."""
    return read_table(spark, data_dir, name, schemas.BID)


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    schema: T.StructType, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None, predicates: list[str] | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel over JDBC, in the declared schema.

    With ``partition_column`` and bounds, executors each fetch one stride of
    the key range; ``predicates`` gives one partition per WHERE clause
    instead.  Filters applied to the result are pushed into the SQL.
    """
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column,
                             lowerBound=lower_bound, upperBound=upper_bound,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered.get(f.name.lower(), f.name)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])
