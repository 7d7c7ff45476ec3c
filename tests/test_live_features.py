"""Live features don't depend on arrival order, batch borders, block borders or restarts."""

import os
import tempfile
from datetime import datetime, timedelta

from gavel.sources import schemas
from gavel.streaming import live_features as L
from gavel.streaming.bids import bid_stream, start_keyed
from gavel.streaming.changelog import read_latest, run_to_completion

START = datetime(2023, 4, 1)


def _plain(bids, starts):
    """The same features by a loop over each auction's bids."""
    best = {}
    for auction, price, at, user in bids:
        best[auction, price] = max(best.get((auction, price), (datetime.min, "")), (at, user))
    out, last, own = set(), {}, {}
    for (auction, price), (at, user) in sorted(best.items()):
        delta = starts[auction] - at if price == 1 and auction in starts else at - last[auction] if auction in last and price > 1 else None
        top = max(p for a, p in best if a == auction)
        out.add((auction, price, at, user, None if delta is None else int(delta.total_seconds()),
                 price - own.get((auction, user), price + 1), price == top))
        last[auction], own[auction, user] = at, price
    return out


def test_late_bids_and_restarts(spark):
    # Made-up bids: a gap, a late neighbour, a corrected price, and an auction without a row.
    ordered = [(1, p, START + timedelta(seconds=7 * p, milliseconds=300), "abc"[p * p % 3]) for p in range(1, 30) if p != 8]
    ordered += [(2, p, START - timedelta(seconds=3 * p), "é" if p % 2 else "z") for p in range(2, 12)]
    late = [ordered.pop(i) for i in (20, 11, 10, 4)]
    waves = [ordered[::2], ordered[1::2], [*late, (1, 9, START + timedelta(hours=1), "b"), (1, 9, START + timedelta(hours=1), "a"), ordered[0]]]
    work = tempfile.mkdtemp(prefix="gavel-live-")
    auctions = spark.createDataFrame([(1, START)], "auction_id long, start_time timestamp_ntz")
    seen = []
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schemas.RAW_BID).repartition(2).write.parquet(os.path.join(work, "in", f"wave-{i}"))
        seen += wave
        stream = bid_stream(spark, os.path.join(work, "in", "*", "*.parquet"), schemas.RAW_BID, files_per_batch=1)
        run_to_completion(start_keyed(L.bid_neighbours(stream, 5), os.path.join(work, "table"), os.path.join(work, "checkpoint")))
        known = read_latest(spark, os.path.join(work, "table"), ["auction_id", "price"], L.KNOWN_SCHEMA)
        assert set(map(tuple, L.current_features(known, auctions, 5).collect())) == _plain(seen, {1: START})
