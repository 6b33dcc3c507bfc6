"""Streaming jobs: a catalog and per-run validation accuracy kept current as data arrives.

They read a landing folder (of Parquet files, or of the recordings themselves) with Structured Streaming and apply
each micro-batch with ``foreachBatch`` to a table that keeps the latest row per
key (:class:`vocalis.streaming.latest.LatestTable` or the catalog store). The
stream's own checkpoint records which files were read; the table's progress log
records which micro-batches were applied. After a stop, the stream replays the
last uncommitted micro-batch under the same id, which the table either skips
(already applied) or merges (not yet applied), so nothing is lost or counted
twice. Keeping the latest row per key is a maximum, so arrival order does not
matter: a late, older delivery or score never replaces a newer one.

Each call runs the stream until the files present have been read
(``availableNow``), which is how a scheduled job drains a landing folder; a
long-running service would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocalis.operators import scores as SC
from vocalis.operators.catalog import accepted_paths, label_paths
from vocalis.sources.catalog_store import CatalogStore
from vocalis.sources.landing import register_landed_files
from vocalis.streaming.latest import LatestTable

DELIVERY_FIELDS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

SCORE_FIELDS = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

JUDGED_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("clip_id", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("score_id", T.LongType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("correct", T.BooleanType()),
    ]
)

LANDED_CLIPS = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("emotion", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("content_md5", T.StringType()),
    ]
)


def _start(stream: DataFrame, apply, checkpoint: str, every: str | None = None):
    """Starts the micro-batch query: until the files present are read, or every ``every`` (such as '1 minute')."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def _drain(stream: DataFrame, apply, checkpoint: str) -> None:
    query = _start(stream, apply, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_catalog_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str, every: str = "1 minute",
                         max_files: int = 64):
    """Runs the catalog upkeep of :func:`stream_catalog` as a long-lived query; returns the ``StreamingQuery``.

    The catalog is read at any time with ``CatalogStore(spark, store_root).current()``.
    """
    store = CatalogStore(spark, store_root)
    stream = spark.readStream.schema(DELIVERY_FIELDS).option("maxFilesPerTrigger", max_files).parquet(landing)
    return _start(stream, lambda batch, batch_id: store.apply(batch, f"stream-{batch_id}"), checkpoint, every)


def stream_catalog(spark: SparkSession, landing: str, store_root: str, checkpoint: str, max_files: int = 64) -> DataFrame:
    """Drains delivery files from ``landing`` into the catalog kept at ``store_root``; returns the catalog.

    Only ``file_id, path, modified_at`` are read from the delivery files, so file
    content never enters the stream. Each micro-batch is upserted by path.
    """
    store = CatalogStore(spark, store_root)
    stream = spark.readStream.schema(DELIVERY_FIELDS).option("maxFilesPerTrigger", max_files).parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"stream-{batch_id}")

    _drain(stream, apply, checkpoint)
    return store.current()


def catalog_landed(files: DataFrame) -> DataFrame:
    """Labels landed files named ``<file_id>/<path>``; files elsewhere, or that are no clip of a dataset, are left out."""
    named = files.select(
        F.substring_index("name", "/", 1).try_cast("long").alias("file_id"),
        F.regexp_extract("name", "(?s)^[^/]*/(.*)$", 1).alias("path"), "length", "content_md5",
    )
    return label_paths(accepted_paths(named.where(F.col("file_id").isNotNull()))).select(*LANDED_CLIPS.fieldNames())


def ingest_folder(spark: SparkSession, landing: str, store_root: str, checkpoint: str) -> DataFrame:
    """Catalogues the recordings that have landed in ``landing`` since the last call; returns the catalog.

    A recording lies at ``<file_id>/<path>``. Every file is read once, for its length and digest. Of several
    files for a path the one with the largest ``file_id`` counts, in whatever order they arrive.
    """
    register_landed_files(spark)
    table = LatestTable(spark, store_root, LANDED_CLIPS, ["path"], ["file_id"])
    files = spark.readStream.format("landed_files").option("log", f"{checkpoint}/landed").load(landing)
    _drain(catalog_landed(files), lambda batch, batch_id: table.apply(batch, f"stream-{batch_id}") and None, checkpoint)
    return table.current()


def judge_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per score row: key, order, whether it is valid for its run, and whether its top-1 class is right.

    The run table is static and bounded by the number of runs, so the join with
    the stream is a stream-static join.
    """
    valid = (
        F.col("label").isNotNull()
        & ~F.exists("logits", lambda x: F.isnan(x))
        & F.col("n_classes").isNotNull()
        & (F.size("logits") == F.col("n_classes"))
    )
    return scores.join(runs.select("run_id", "n_classes"), "run_id", "left").select(
        "run_id", "clip_id", "scored_at", "score_id", F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(SC.top1(F.col("logits")) == F.col("label"), F.lit(False)).alias("correct"),
    )


def run_accuracy(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, model, rows, correct, accuracy`` over the valid latest scores."""
    per_run = latest.where("valid").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("correct").cast("long")).alias("correct")
    )
    return per_run.join(runs.select("run_id", "model"), "run_id", "left").select(
        "run_id", "model", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy")
    )


def stream_run_accuracy(spark: SparkSession, landing: str, runs: DataFrame, store_root: str, checkpoint: str,
                        max_files: int = 64) -> DataFrame:
    """Drains score files from ``landing``, keeps the latest judged score per run and clip, and returns accuracy per run.

    Only the judgement (valid, correct) of each score is kept, never its logits,
    so the kept table has a few small columns per run and clip.
    """
    table = LatestTable(spark, store_root, JUDGED_SCORES, ["run_id", "clip_id"], ["scored_at", "score_id"])
    stream = spark.readStream.schema(SCORE_FIELDS).option("maxFilesPerTrigger", max_files).parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, f"stream-{batch_id}")

    _drain(judge_scores(stream, runs), apply, checkpoint)
    return run_accuracy(table.current(), runs)
