"""The per-bid feature table, the chronological split and model input frames.

Plan shape: the bids of complete auctions are dealt out by auction and block of
prices.  The sequence windows run on the bare bids, and the auction columns that
the features need join them in the same partitions.  Model inputs get theirs
later still, with the split.  Bidder statistics are computed on (bidder, 30-minute
bucket) rows and joined back on (username, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.functions.cyclic import HOUR_PERIOD, MINUTE_PERIOD, cyclic_cos, cyclic_sin
from gavel.operators import quality, sequence
from gavel.operators.asof import asof_join
from gavel.operators.bidder_stats import STAT_COLUMNS, bidder_stats, window_stats_table
from gavel.operators.blocked import DEFAULT_BLOCK_ROWS, block_of, dealt, per_block, tasks_for, with_carried_rows
from gavel.operators.ordering import dense_index
from gavel.operators.split import chronological_split, warmup_filter
from gavel.operators.split import split_summary as summarize
from gavel.session import job_dir, materialize, store
from gavel.sources.readers import read_raw_auctions, read_raw_bids
from gavel.sources.writers import write_parquet

BID_COLUMNS = quality.BID_COLUMNS
CYCLIC_COLUMNS = ["start_hour_sin", "start_hour_cos", "start_minute_sin", "start_minute_cos"]
AUCTION_FEATURES = ["start_time", "bin_price", "no_jumper_limit", "exchangeable", "one_per_user",
                    "no_re_entry", "is_bindolence", "percent_off", "end_time"]
FEATURE_COLUMNS = (BID_COLUMNS + ["delta", "prior_bid_dist", "final_bid"] + STAT_COLUMNS
                   + AUCTION_FEATURES + CYCLIC_COLUMNS)
META_COLUMNS = ["price", "bin_price", "no_jumper_limit", "exchangeable", "one_per_user",
                "no_re_entry", "is_bindolence", "percent_off"] + CYCLIC_COLUMNS


def raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_raw_auctions(spark, data_dir), read_raw_bids(spark, data_dir)


def with_cyclic_start_time(auctions: DataFrame, hour_period: int = HOUR_PERIOD,
                           minute_period: int = MINUTE_PERIOD) -> DataFrame:
    """Add sin and cos of the start hour and start minute, read from the
    stored wall-clock time."""
    h = F.hour("start_time")
    m = F.minute("start_time")
    return auctions.withColumns({
        "start_hour_sin": cyclic_sin(h, hour_period),
        "start_hour_cos": cyclic_cos(h, hour_period),
        "start_minute_sin": cyclic_sin(m, minute_period),
        "start_minute_cos": cyclic_cos(m, minute_period),
    })


def auction_side(auctions_with_blocks: DataFrame, auction_cols: list[str] | None = None) -> DataFrame:
    """What bids need of their auction, one row per block of prices
    (:func:`gavel.operators.sequence.auction_blocks`): defaults filled in,
    ``auction_rows``, its bid rows, and ``auction_cols`` (default: the
    feature-table ones)."""
    cols = AUCTION_FEATURES + CYCLIC_COLUMNS if auction_cols is None else auction_cols
    return with_cyclic_start_time(quality.fill_defaults(auctions_with_blocks)).select(
        "auction_id", "_block", "_before", "max_price", F.col("entries").alias("auction_rows"),
        *dict.fromkeys(["start_time"] + cols))


def complete_blocks(auctions: DataFrame, bids: DataFrame, auction_cols: list[str] | None = None,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """:func:`auction_side` of the complete auctions.  Stored, as several steps
    read it; small next to the bids."""
    comp = quality.with_complete_totals(auctions, sequence.auction_blocks(bids, block_rows))
    return store(auction_side(comp, auction_cols), "complete_auctions")


def bid_rows(blocks: DataFrame) -> int:
    """The number of bids in :func:`complete_blocks`."""
    return blocks.where(F.col("_before") == 0).agg(F.sum("auction_rows")).first()[0] or 0


def sequenced_bids(auctions: DataFrame, bids: DataFrame, auction_cols: list[str] | None = None,
                   block_rows: int = DEFAULT_BLOCK_ROWS, blocks: DataFrame | None = None) -> DataFrame:
    """Complete bids with ``bid_seq``, ``delta``, ``prior_bid_dist`` and
    ``final_bid``, plus ``auction_cols`` of the auction (default: the
    feature-table ones) and ``auction_rows``, the auction's bid rows.
    ``blocks`` passes the result of :func:`complete_blocks` if it is there."""
    if blocks is None:
        blocks = complete_blocks(auctions, bids, auction_cols, block_rows)
    s = sequence.sequence_features(bids, blocks, block_rows=block_rows, total_rows=bid_rows(blocks))
    return sequence.with_final_bid(s).drop("max_price")


def feature_table(auctions: DataFrame, bids: DataFrame, direction: str = "forward",
                  keep_seq: bool = False, auction_cols: list[str] | None = None,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per complete bid: sequence features, bidder statistics
    (``direction`` forward or trailing), the auction's columns after
    fill_defaults and its cyclic start time.  ``keep_seq`` keeps ``bid_seq``
    and ``auction_rows`` for later lag computations.  The other arguments are
    those of :func:`sequenced_bids`."""
    blocks = complete_blocks(auctions, bids, auction_cols, block_rows)
    enriched = bidder_stats(sequenced_bids(auctions, bids, block_rows=block_rows, blocks=blocks), direction,
                            total_rows=bid_rows(blocks))
    cols = FEATURE_COLUMNS + (["bid_seq", "auction_rows"] if keep_seq else [])
    return enriched.select(*cols)


def assign_splits(auctions: DataFrame) -> DataFrame:
    """(auction_id, start_time, auction_rows, idx, split) for complete
    ``auctions`` after the warm-up, one row each.  Stored, so that joins with
    the bids know how small it is."""
    return store(chronological_split(warmup_filter(auctions.select("auction_id", "start_time", "auction_rows"))), "splits")


def split_assignments(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """The splits of the complete auctions among raw ``auctions``."""
    comp = quality.complete_auctions_with_totals(auctions, bids)
    return assign_splits(comp.withColumnRenamed("entries", "auction_rows"))


def block_splits(blocks: DataFrame) -> DataFrame:
    """The splits of the auctions of :func:`complete_blocks`."""
    return assign_splits(blocks.where(F.col("_before") == 0))


def splits_with_metadata(blocks: DataFrame) -> DataFrame:
    """:func:`block_splits` with the auctions' metadata inputs.  Bids get these
    together with their split, so that earlier shuffles don't carry them."""
    metadata = blocks.where(F.col("_before") == 0).select("auction_id", *META_COLUMNS[1:])
    return block_splits(blocks).join(metadata, "auction_id")


def _bare(blocks: DataFrame) -> DataFrame:
    """:func:`complete_blocks` with only what the order of bids needs."""
    return blocks.select("auction_id", "_block", "_before", "max_price", "auction_rows", "start_time")


def _splits_per_block(splits: DataFrame, block_rows: int) -> DataFrame:
    return per_block(splits.drop("start_time", "idx"), "auction_rows", block_rows).drop("auction_rows")


def _with_split(placed: DataFrame, splits: DataFrame, block_rows: int) -> DataFrame:
    """Rows with ``_block`` whose auction has a split, joined to it."""
    total_rows = splits.agg(F.sum("auction_rows")).first()[0]
    place = ["auction_id", "_block"]
    return dealt(placed, place, total_rows).join(_splits_per_block(splits, block_rows), place)


def split_features(features: DataFrame, splits: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Bids (with ``bid_seq``) of auctions that have a split, with the ``split`` column."""
    placed = features.withColumn("_block", block_of("bid_seq", block_rows))
    return _with_split(placed, splits, block_rows).drop("_block")


def _placed_split_features(features_with_seq: DataFrame, splits: DataFrame, block_rows: int) -> DataFrame:
    """Split feature rows, ready for lags.  Splits hold whole auctions, so lagging
    after the split equals lagging before it.  The join and the lags share one
    shuffle by auction and block of positions."""
    placed = with_carried_rows(features_with_seq, "bid_seq", sequence.SEQUENCE_STEPS - 1, block_rows)
    return _with_split(placed, splits, block_rows)


def lagged_split_features(features_with_seq: DataFrame, splits: DataFrame,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Split feature rows with the 72-column lag matrix."""
    return sequence.with_lag_matrix(_placed_split_features(features_with_seq, splits, block_rows))


def _values(columns: list[str]) -> Column:
    """Columns as an array of doubles: nulls as 0.0, booleans as 1.0/0.0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])


def input_values() -> Column:
    """The 84 model inputs of a lagged feature row: 72 lags then 12 metadata
    values, nulls as 0.0, booleans as 1.0/0.0."""
    return _values(sequence.lag_matrix_columns() + META_COLUMNS)


def model_frame(lagged: DataFrame, *also: str) -> DataFrame:
    """Keys, split, the columns ``also``, the model inputs and an integer label."""
    return lagged.select("auction_id", "price", "split", *also, input_values().alias("features"),
                         F.col("final_bid").cast("int").alias("label"))


def split_model_frame(features_with_seq: DataFrame, splits: DataFrame, *also: str,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """:func:`model_frame` of :func:`lagged_split_features`, without a column for each lag."""
    lagged = sequence.with_earlier_steps(_placed_split_features(features_with_seq, splits, block_rows),
                                         _values(sequence.SEQUENCE_FEATURES))
    no_bid = F.array(*[F.lit(0.0) for _ in sequence.SEQUENCE_FEATURES])
    steps = [F.coalesce(f"_step_{k}", no_bid) for k in range(sequence.SEQUENCE_STEPS)]
    return lagged.select("auction_id", "price", "split", *also, F.concat(*steps, _values(META_COLUMNS)).alias("features"),
                         F.col("final_bid").cast("int").alias("label"))


def stored_model_frame(frame: DataFrame) -> DataFrame:
    """Rows of :func:`model_frame` with ``features`` as vectors, stored for jobs that
    read them many times.

    A bid's inputs mostly repeat those of the bid before, a step further on.  Plain
    values keep such repeats whole for the compression, which dictionaries would not."""
    return store(frame.withColumn("features", array_to_vector("features")), "model_inputs",
                 {"compression": "zstd", "parquet.enable.dictionary": "false"})


# --------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame
# --------------------------------------------------------------------------

def typed_raw_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw auction file in its declared schema (cents as bigint)."""
    return read_raw_auctions(spark, data_dir)


def typed_raw_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw bid file in its declared schema (cents as bigint)."""
    return read_raw_bids(spark, data_dir)


def auction_bid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid rows and greatest price per auction id of the raw bids."""
    return quality.auction_bid_totals(read_raw_bids(spark, data_dir))


def complete_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions that ended and whose bid count equals their greatest price."""
    return quality.complete_auctions(*raw_inputs(spark, data_dir))


def complete_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids of complete auctions, repeats kept."""
    return quality.complete_bids(*raw_inputs(spark, data_dir))


def incomplete_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auction ids dropped by the completeness filter, with the deciding facts."""
    return quality.incomplete_auctions(*raw_inputs(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete auctions with unknown rule values replaced by defaults."""
    return quality.fill_defaults(quality.complete_auctions(*raw_inputs(spark, data_dir)))


def cyclic_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start hour and minute of each complete auction as points on a circle."""
    comp = quality.complete_auctions(*raw_inputs(spark, data_dir))
    return with_cyclic_start_time(comp).select("auction_id", "start_time", *CYCLIC_COLUMNS)


def bid_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each complete bid waited since the previous bid (or the start)."""
    s = sequenced_bids(*raw_inputs(spark, data_dir), auction_cols=[])
    return s.select(*BID_COLUMNS, "delta")


def prior_bid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cents the price rose since the same bidder's previous bid in the auction."""
    s = sequenced_bids(*raw_inputs(spark, data_dir), auction_cols=[])
    return s.select(*BID_COLUMNS, "prior_bid_dist")


def final_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete bids marked with whether they are their auction's final bid."""
    auctions, bids = raw_inputs(spark, data_dir)
    blocks = complete_blocks(auctions, bids, []).select("auction_id", "_block", "max_price")
    placed = bids.withColumn("_block", sequence.price_block())
    return sequence.with_final_bid(placed.join(blocks, ["auction_id", "_block"])).select(*BID_COLUMNS, "final_bid")


def _stats_job(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    auctions, bids = raw_inputs(spark, data_dir)
    blocks = complete_blocks(auctions, bids, [])
    s = sequenced_bids(auctions, bids, blocks=blocks)
    return bidder_stats(s, direction, total_rows=bid_rows(blocks)).select(*BID_COLUMNS, *STAT_COLUMNS)


def bidder_stats_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete bid with its bidder's statistics over the 4 days from
    its own 30-minute bucket (forward-looking: includes the bid's own outcome)."""
    return _stats_job(spark, data_dir, "forward")


def bidder_stats_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete bid with its bidder's statistics over the 4 days before
    its own 30-minute bucket (no look-ahead)."""
    return _stats_job(spark, data_dir, "trailing")


def feature_table_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with leak-free trailing bidder statistics."""
    return feature_table(*raw_inputs(spark, data_dir), direction="trailing")


def warmup_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete auctions starting more than 97 hours after the first one."""
    comp = quality.complete_auctions(*raw_inputs(spark, data_dir))
    return warmup_filter(comp.select("auction_id", "start_time"))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-warm-up auctions numbered by start and split about 60/20/20."""
    return split_assignments(*raw_inputs(spark, data_dir)).select(
        "auction_id", "start_time", "idx", "split")


def indexed_bids(auctions: DataFrame, bids: DataFrame) -> tuple[DataFrame, int]:
    """Sequenced complete bids with ``idx``, their global position by
    (timestamp, auction_id, price), and their number."""
    blocks = complete_blocks(auctions, bids, [])
    total_rows = bid_rows(blocks)
    return dense_index(sequenced_bids(auctions, bids, blocks=blocks), ["timestamp", "auction_id", "price"], name="idx",
                       total_rows=total_rows), total_rows


def timestamp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete bids numbered 0..n-1 by time across the whole data set."""
    return indexed_bids(*raw_inputs(spark, data_dir))[0].select(*BID_COLUMNS, "idx")


def write_user_stats(stats: DataFrame, path: str, replace: bool = False, total_rows: int | None = None) -> None:
    """Write the statistics table sorted by username (then idx).  Range
    partitioning on both columns spreads a very active bidder's rows over
    several files while keeping the global order.  ``total_rows`` is the number of bids."""
    tasks = tasks_for(stats, total_rows)
    ranged = stats.repartitionByRange(*([tasks] if tasks else []), "username", "idx")
    write_parquet(ranged.sortWithinPartitions("username", "idx"), path, replace=replace)


def user_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statistics rows of each bidder's 4-day windows sliding every
    30 minutes, keyed by the first bid index in the window; written sorted
    by username and returned as written."""
    path = job_dir(spark, "user_stats")
    bids, total_rows = indexed_bids(*raw_inputs(spark, data_dir))
    write_user_stats(window_stats_table(bids, total_rows=total_rows), path, total_rows=total_rows)
    return spark.read.parquet(path)


def user_stats_table_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written statistics table with each row's 0-based ``position`` in
    file order, which shows that the files are sorted by username.

    A row's place is its index in its file plus the rows of the files before;
    only the list of files, not their rows, is summed up in one task."""
    path = job_dir(spark, "user_stats")
    bids, total_rows = indexed_bids(*raw_inputs(spark, data_dir))
    write_user_stats(window_stats_table(materialize(bids), total_rows=total_rows), path, total_rows=total_rows)
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                           F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = files.select("_file", (F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")).alias("_before"))
    return rows.join(before, "_file").select((F.col("_before") + F.col("_row")).alias("position"),
                                             "username", "idx", *STAT_COLUMNS)


def user_stats_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete bid joined backward on global bid index to its bidder's
    statistics-table row (the latest window on ties)."""
    # Both sides of the join derive from the indexed bids: materialize once.
    indexed, total_rows = indexed_bids(*raw_inputs(spark, data_dir))
    bids = materialize(indexed)
    right = window_stats_table(bids, keep_window_end=True, total_rows=total_rows)
    left = bids.select(*BID_COLUMNS, "idx")
    return asof_join(left, right, by=["username"], on="idx", value_cols=STAT_COLUMNS, total_rows=total_rows)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auctions, bids and final bids in each of train, validation and test."""
    auctions, bids = raw_inputs(spark, data_dir)
    blocks = complete_blocks(auctions, bids, [])
    return summarize(block_splits(blocks), sequenced_bids(auctions, bids, blocks=blocks))


def label_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final-bid label of every split bid."""
    auctions, bids = raw_inputs(spark, data_dir)
    blocks = complete_blocks(auctions, bids, [])
    return split_features(sequenced_bids(auctions, bids, blocks=blocks), block_splits(blocks)).select(
        "auction_id", "price", "split", "final_bid")


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve metadata inputs of every split bid."""
    auctions, bids = raw_inputs(spark, data_dir)
    blocks = complete_blocks(auctions, bids)
    return split_features(sequenced_bids(auctions, bids, blocks=_bare(blocks)), splits_with_metadata(blocks)).select(
        "auction_id", "price", "split", *META_COLUMNS[1:])


def _features_and_splits(auctions: DataFrame, bids: DataFrame, direction: str) -> tuple[DataFrame, DataFrame]:
    """Bids with sequence features and statistics, and the splits with the metadata of their auctions."""
    blocks = complete_blocks(auctions, bids)
    rows = bidder_stats(sequenced_bids(auctions, bids, blocks=_bare(blocks)), direction, total_rows=bid_rows(blocks))
    return rows.drop("auction_rows", "start_time"), splits_with_metadata(blocks)


def lagged_features(spark: SparkSession, data_dir: str, direction: str = "forward") -> DataFrame:
    """Split feature rows with the lag matrix; ``direction`` as in :func:`feature_table`."""
    return lagged_split_features(*_features_and_splits(*raw_inputs(spark, data_dir), direction))


def stored_inputs(auctions: DataFrame, bids: DataFrame, direction: str = "forward", also: Sequence[str] = ()) -> DataFrame:
    """Model inputs of every split bid, stored, with the columns ``also``;
    ``direction`` as in :func:`feature_table`."""
    return stored_model_frame(split_model_frame(*_features_and_splits(auctions, bids, direction), *also))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-bid feature table with forward bidder statistics, computed
    without writing anything."""
    return feature_table(*raw_inputs(spark, data_dir))


def lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split bid's 72 lag columns (eight features at steps 0..8)."""
    return lagged_features(spark, data_dir).select("auction_id", "price", "split",
                                                   *sequence.lag_matrix_columns())


def sequence_tensor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split bid's last nine steps of eight features, newest first."""
    lagged = lagged_features(spark, data_dir)
    return lagged.select("auction_id", "price", "split", sequence.sequence_tensor(lagged).alias("seq"))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split bid's 84 model inputs as one array, with an integer label."""
    return split_model_frame(*_features_and_splits(*raw_inputs(spark, data_dir), "forward"))
