"""Turn raw documents into packed training sequences.

Toxic documents go, then all but one of each group of near duplicates, then
documents that contain benchmark items.  Personal data in the rest is masked, and
the texts are packed.  Each stage takes the session, the documents that its
predecessor kept, as read from files, and the folder of the tables; all but the last
return documents with unchanged columns.  Null texts count as empty, and other columns
pass through.  Every row is a document of its own, also without ``doc_id`` or with
that of another row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.benchmark_leaks import find_leaks
from gavel.llm.near_duplicates import near_duplicates
from gavel.llm.packing import pack_sequences, token_pieces
from gavel.llm.personal_data import mask_personal_data
from gavel.llm.tables import read_table, with_known_size
from gavel.llm.toxicity import score_toxicity
from gavel.session import job_dir

#: Documents with this score or more are toxic.
TOXIC = 0.7
#: Rows that Spark and Python exchange at a time, unless the session sets another number than
#: Spark's default: texts are long, and both sides hold whole batches.
BATCH_ROWS, DEFAULT_ROWS = 500, 10_000
#: More rows than any file has.
FILE_ROWS = 1 << 40


def use_short_batches(spark: SparkSession) -> None:
    """Exchange ``BATCH_ROWS`` rows at a time for the rest of the session, if it has Spark's default."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) == DEFAULT_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart: the number of the file that holds a row and its place there, the same at every reading."""
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    starts = docs.sparkSession.createDataFrame([(name, n * FILE_ROWS) for n, name in enumerate(files)], "_file string, _start long")
    return (docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
            .join(F.broadcast(starts), "_file").select(*docs.columns, (F.col("_start") + F.col("_at")).alias("_row")))


def texts(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with ``_row`` as their ``doc_id``."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows but those whose number is a ``doc_id`` of ``dropped``; the numbers go."""
    numbers = with_known_size(dropped.select(F.col("doc_id").alias("_row")).distinct(), "dropped_documents")
    return rows.join(numbers, "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    use_short_batches(spark)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    rows = with_row_numbers(docs)
    scores = score_toxicity(texts(rows), docs.select("doc_id", "text").join(labels, "doc_id"))
    return without(rows, scores.where(F.col("score") >= TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; one without id only if none has any."""
    use_short_batches(spark)
    rows = with_row_numbers(docs)
    copies = near_duplicates(texts(rows)).where("NOT kept")
    groups = with_known_size(copies.select(F.explode(F.array("doc_id", "component_id")).alias("_row"), "component_id").distinct(), "duplicate_groups")
    members = with_known_size(rows.select("_row", F.col("doc_id").alias("id")).join(groups, "_row"), "duplicate_members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_row")).alias("first"))
    return without(rows, members.join(first.select("first._row"), "_row", "left_anti").select(F.col("_row").alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    use_short_batches(spark)
    rows = with_row_numbers(docs)
    return without(rows, find_leaks(texts(rows), read_table(spark, data_dir, "benchmark")))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences, piece by piece: the token ids of each document (little-endian, 32 bits), the
    sequence that they belong to and where they begin in it, and a checksum.  Only lengths are packed; the
    ids wait in files."""
    use_short_batches(spark)
    pieces = with_known_size(token_pieces(docs).withColumn("_id", F.monotonically_increasing_id()), "token_pieces")
    places = pack_sequences(pieces.select("_id", "length")).drop("length")
    return pieces.withColumn("ids_crc32", F.crc32("ids")).join(places, "_id").drop("_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, which the next one reads."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
