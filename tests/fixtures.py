"""Small hand-built tables for golden cases.  All rows are made up for the
tests."""

from datetime import datetime

from pyspark.sql import SparkSession

from gavel.sources import schemas


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def golden_auctions(spark: SparkSession):
    rows = []
    for aid, start, end in [
        (1, "2023-01-02 10:00:00", "2023-01-02 10:41:00"),   # kept
        (2, "2023-01-02 11:00:00", "2023-01-02 11:01:00"),   # gap in prices
        (3, "2023-01-02 12:00:00", None),                    # not ended
        (4, "2023-01-02 13:00:00", "2023-01-02 13:01:00"),   # no bids
        (5, "2023-01-03 23:46:00", "2023-01-03 23:47:00"),   # kept
    ]:
        rows.append((aid, ts(start), 1000 * aid, 0, False, False, False, None if aid == 1 else True,
                     None if aid == 5 else 10, ts(end) if end else None))
    return spark.createDataFrame(rows, schemas.RAW_AUCTION)


def golden_bids(spark: SparkSession):
    rows = [
        (1, 1, "2023-01-02 10:00:05.5", "ann"),
        (1, 2, "2023-01-02 10:00:12", "bob"),
        (1, 3, "2023-01-02 10:40:00", "ann"),
        (1, 4, "2023-01-02 10:40:09", "bob"),
        (5, 1, "2023-01-03 23:45:58", "bob"),
        (5, 2, "2023-01-03 23:46:08", "ann"),
        (2, 1, "2023-01-02 11:00:01", "ann"),
        (2, 3, "2023-01-02 11:00:09", "bob"),
        (3, 1, "2023-01-02 12:00:01", "ann"),
        (9, 1, "2023-01-02 14:00:00", "cy"),               # orphan
    ]
    return spark.createDataFrame([(a, p, ts(t), u) for a, p, t, u in rows], schemas.RAW_BID)


def scored_golden(spark: SparkSession):
    rows = [(1, 0.9, 100, 5000, 0), (0, 0.8, 40, 5000, 0), (1, 0.5, 200, 10000, 50),
            (0, 0.5, 10, 2000, 0), (0, 0.3, 20, 2000, 0), (1, 0.2, 300, 2000, 25),
            (0, 0.1, 5, 10000, 50), (0, 0.0, 1, 1000, 0)]
    return spark.createDataFrame(
        [(i, r[2], s, *r) for i, r in enumerate(rows) for s in ["validation", "test"]],
        "auction_id long, price long, split string, label int, score double, p2 long, bin_price long, "
        "percent_off int").drop("p2")
