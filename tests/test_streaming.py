"""Streams give the batch answer whatever the arrival order, across restarts and replayed micro-batches."""

from __future__ import annotations

import hashlib
import json
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparing import tables_dir
from vocalis.plans import jobs as J
from vocalis.session import work_dir
from vocalis.sources.versioned import BUCKETS
from vocalis.streaming import jobs as SJ
from vocalis.streaming.latest import LatestTable


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scores_arriving_newest_first_give_batch_accuracy(spark):
    t = tables_dir("sf0.1")
    out = work_dir(spark, "stream-test")
    scores = spark.read.parquet(f"{t}/model_scores.parquet")
    runs = spark.read.parquet(f"{t}/train_runs.parquet")
    cut = scores.approxQuantile("score_id", [0.5], 0.0)[0]
    # the newer half lands first, then the older half after a restart
    for part in (scores.where(F.col("score_id") > cut), scores.where(F.col("score_id") <= cut)):
        part.write.mode("append").parquet(f"{out}/landing")
        got = SJ.stream_run_accuracy(spark, f"{out}/landing", runs, f"{out}/latest", f"{out}/checkpoint", max_files=1)
    cols = ["run_id", "model", "rows", "correct", "accuracy"]
    assert _rows(got, cols) == _rows(J.accuracy_job(spark, t), cols)


def test_replayed_batch_is_skipped_and_merges_are_order_free(spark):
    t = tables_dir("sf0.01")
    runs = spark.read.parquet(f"{t}/train_runs.parquet")
    judged = SJ.judge_scores(spark.read.parquet(f"{t}/model_scores.parquet"), runs)
    first, second = judged.randomSplit([0.5, 0.5], seed=3)
    a = LatestTable(spark, work_dir(spark, "latest-a"), SJ.JUDGED_SCORES, ["run_id", "clip_id"], ["scored_at", "score_id"])
    a.apply(first, "stream-0")
    a.apply(second, "stream-1")
    a.apply(second, "stream-1")  # a micro-batch replayed after a stop
    b = LatestTable(spark, work_dir(spark, "latest-b"), SJ.JUDGED_SCORES, ["run_id", "clip_id"], ["scored_at", "score_id"])
    b.apply(second, "stream-0")
    b.apply(first, "stream-1")
    cols = SJ.JUDGED_SCORES.fieldNames()
    assert a.latest_version() == 2
    assert _rows(a.current(), cols) == _rows(b.current(), cols) == _rows(b.merge(judged), cols)


def test_catalog_stream_equals_refreshed_catalog(spark):
    t = tables_dir("odd")
    out = work_dir(spark, "stream-catalog-test")
    deliveries = spark.read.parquet(f"{t}/audio_files.parquet")
    latest_first = deliveries.orderBy(F.desc("modified_at")).coalesce(1)
    latest_first.write.mode("append").parquet(f"{out}/landing")
    got = SJ.stream_catalog(spark, f"{out}/landing", f"{out}/catalog", f"{out}/checkpoint")
    cols = ["clip_id", "path", "dataset", "speaker", "emotion", "file_id", "modified_at"]
    assert _rows(got, cols) == _rows(J.refresh_catalog_job(spark, t), cols)


def test_long_running_catalog_stream_keeps_up(spark):
    t = tables_dir("odd")
    out = work_dir(spark, "stream-service-test")
    spark.read.parquet(f"{t}/audio_files.parquet").write.mode("append").parquet(f"{out}/landing")
    query = SJ.start_catalog_stream(spark, f"{out}/landing", f"{out}/catalog", f"{out}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from vocalis.sources.catalog_store import CatalogStore

    cols = ["clip_id", "path", "dataset", "speaker", "emotion", "file_id", "modified_at"]
    assert _rows(CatalogStore(spark, f"{out}/catalog").current(), cols) == _rows(J.refresh_catalog_job(spark, t), cols)


def test_stream_times_do_not_depend_on_the_time_zone(spark):
    t, out = tables_dir("sf0.01"), work_dir(spark, "stream-zone-test")
    cols = ["path", "file_id", "modified_at"]
    want = _rows(J.refresh_catalog_job(spark, t), cols)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        spark.read.parquet(f"{t}/audio_files.parquet").select(*cols).write.parquet(f"{out}/landing")
        got = _rows(SJ.stream_catalog(spark, f"{out}/landing", f"{out}/catalog", f"{out}/checkpoint"), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


def test_damaged_progress_log_is_an_error(spark):
    root = work_dir(spark, "damaged-log")
    spark.range(1).selectExpr("'not a log' AS value").write.text(f"{root}/progress")
    with pytest.raises(Exception, match="not a Parquet file"):
        LatestTable(spark, root, SJ.JUDGED_SCORES, ["run_id", "clip_id"], ["scored_at", "score_id"]).latest_version()


def test_landed_recordings_are_read_once_and_catalogued(spark, tmp_path):
    """Made-up files, with hidden, empty and oddly named ones, land in waves; a path's later file may land first."""
    landing, out = tmp_path / "landing", work_dir(spark, "landed")
    waves = [
        {"7/data/KEYWORD/_v/a_happy.wav": b"new", "2/data/KEYWORD/V 1/50%25, \"x\"_sad.wav": b"", "3/notes.txt": b"n", "stray_sad.wav": b"s"},
        {"5/data/KEYWORD/_v/a_happy.wav": b"old", "6/data/KEYWORD/.h/.é_angry.wav": b"x" * 3_000_000},
        {},
        {"9/data/CODED/s/03-01-05-01-02-01-12.wav": b"coded"},
    ]
    for wave in waves:
        for name, content in wave.items():
            (landing / name).parent.mkdir(parents=True, exist_ok=True)
            (landing / name).write_bytes(content)
        got = SJ.ingest_folder(spark, str(landing), f"{out}/catalog", f"{out}/checkpoint")
    want = [
        ("data/CODED/s/03-01-05-01-02-01-12.wav", "Actor_12", "angry", 9, b"coded"),
        ("data/KEYWORD/.h/.é_angry.wav", ".h", "angry", 6, b"x" * 3_000_000),
        ("data/KEYWORD/V 1/50%25, \"x\"_sad.wav", "V 1", "sad", 2, b""),
        ("data/KEYWORD/_v/a_happy.wav", "_v", "happy", 7, b"new"),
    ]
    cols = ["path", "speaker", "emotion", "file_id", "length", "content_md5"]
    assert _rows(got, cols) == [(p, s, e, i, len(c), hashlib.md5(c).hexdigest()) for p, s, e, i, c in want]
    assert sum(len(json.loads(f.read_text())) for f in pathlib.Path(out.removeprefix("file:"), "checkpoint/landed").glob("*.json")) == 7


def test_small_batch_rewrites_only_its_buckets(spark):
    table = LatestTable(spark, work_dir(spark, "buckets"), T.StructType().add("k", "long").add("v", "long"), ["k"], ["v"])
    table.apply(spark.range(1000).selectExpr("id AS k", "0L AS v"), "first")
    table.apply(spark.createDataFrame([(3, 5), (4, -1)], "k long, v long"), "second")
    held = Counter(table._newest()[1].values())
    assert held[2] <= 2 and held[1] >= BUCKETS - 2
    assert _rows(table.current(), ["k", "v"]) == [(k, 5 if k == 3 else 0) for k in range(1000)]
    assert table.apply(spark.createDataFrame([(3, 9)], "k long, v long"), "second") == 2
    assert table.current().where("v = 9").isEmpty()
