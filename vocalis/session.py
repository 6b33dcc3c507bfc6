"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Wide rows (waveforms, feature sequences, images) are hundreds of KB each, so
# Arrow batches handed to Python workers are kept to a few rows, and the
# vectorised Parquet reader decodes a few hundred rows at a time instead of 4096
# (4096 audio rows would hold about 1 GB of content per task).
ARROW_BATCH_ROWS = 16
PARQUET_BATCH_ROWS = 256
BATCH_ROWS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ARROW_BATCH_ROWS,
    "spark.sql.parquet.columnarReaderBatchSize": PARQUET_BATCH_ROWS,
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "vocalis") -> SparkSession:
    """Create (or fetch) a session configured for the jobs in this library.

    Without ``shuffle_partitions`` a local session has 8, and a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    spark = (
        builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(map=BATCH_ROWS)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``), if any."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Uses the configured checkpoint folder; only when none is set, ``fallback`` becomes it."""
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the cluster's shared checkpoint folder.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder), which on a cluster names shared storage that every executor sees.
    """
    base = checkpoint_root(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store outputs")
        # A single-machine session without the setting: a fresh local folder is shared by construction.
        import tempfile

        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="vocalis-local-"))
    return f"{base.rstrip('/')}/vocalis/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per Spark context).

    Jobs with Arrow UDFs call this; the package is zipped and added with
    ``addPyFile`` so executors need no separate installation.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = id(sc._jsc) if hasattr(sc, "_jsc") else 0
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="vocalis-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "vocalis"), "zip", os.path.dirname(package_dir), "vocalis")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare_wide_rows(spark: SparkSession) -> None:
    """Ships the package, and lowers the session's batch sizes to those of :func:`build_session`.

    Spark's own sizes put up to 10,000 waveforms or images into one batch, so that a worker's memory
    grows with the table. Smaller sizes stay as they are.
    """
    ship_package(spark)
    for key, rows in BATCH_ROWS.items():
        if not 0 < int(spark.conf.get(key)) <= rows:
            spark.conf.set(key, str(rows))
