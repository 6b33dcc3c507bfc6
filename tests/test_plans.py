"""Physical plans: what each job reads, where Python runs, and what crosses a shuffle."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from comparing import tables_dir
from vocalis.operators import audio as A
from vocalis.operators import extraction as X
from vocalis.operators import scores as SC
from vocalis.operators.images import latest_renderings
from vocalis.plans import jobs as J
from vocalis.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def exchange_inputs(text: str) -> list[str]:
    """The input column lists of every shuffle (broadcasts excluded)."""
    sections = re.split(r"\n(?=\(\d+\) )", text)
    return [s for s in sections if re.match(r"\(\d+\) Exchange\b", s)]


@pytest.fixture(scope="module")
def tables():
    return tables_dir("sf0.01")


def test_catalog_reads_paths_only(spark, tables):
    text = plan(J.catalog_of(spark, tables))
    reads = re.findall(r"ReadSchema: (.*)", text)
    assert reads and all("content" not in r for r in reads)
    assert "PushedFilters" in text and "StringEndsWith(path,.wav)" in text


@pytest.mark.parametrize("job", ["catalog", "splits", "metrics"])
def test_catalog_and_metrics_stay_on_the_jvm(spark, tables, job):
    df = {
        "catalog": lambda: J.catalog_of(spark, tables),
        "splits": lambda: J.splits_of(spark, tables),
        "metrics": lambda: SC.classification_report(J.predict_class_job(spark, tables)),
    }[job]()
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_extraction_shuffles_no_audio(spark, tables):
    files = A.catalog_files(read_table(spark, tables, "audio_files"))
    text = plan(X.extract_acoustic(files))
    assert any(node in text for node in PYTHON_NODES)
    assert not exchange_inputs(text)  # replaced deliveries were found before, by their paths


def test_image_pick_shuffles_no_pixels(spark, tables):
    text = plan(J.images_of(spark, tables))
    assert all("pixels" not in section for section in exchange_inputs(text))


@pytest.fixture
def small_broadcasts(spark):
    """Only tables under 64 KB are sent to all tasks."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "65536")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_audio_stays_put_when_the_current_ids_are_many(spark, scratch, small_broadcasts):
    # 40,000 current ids are too many to send; the 20 replaced deliveries are not
    listing = spark.range(40_020).selectExpr(
        "id as file_id", "concat('data/KEYWORD/v/v_dog_sad', id % 40000, '.wav') as path",
        "timestamp_seconds(id) as modified_at", "cast(repeat('x', 100) as binary) as content",
    )
    listing.write.parquet(f"{scratch}/many-deliveries")
    files = A.catalog_files(spark.read.parquet(f"{scratch}/many-deliveries"))
    shuffles = exchange_inputs(plan(files))
    assert all("content" not in section for section in shuffles)
    assert files.count() == 40_000 and files.where("file_id < 20").count() == 0


def test_pixels_stay_put_when_the_current_images_are_many(spark, scratch, small_broadcasts):
    images = spark.range(40_020).selectExpr(
        "concat('clip', id % 40000) as clip_id", "1 as height", "1 as width", "1 as channels",
        "cast('x' as binary) as pixels", "timestamp_seconds(id) as created_at",
    )
    images.write.parquet(f"{scratch}/many-images")
    latest = latest_renderings(spark.read.parquet(f"{scratch}/many-images"))
    assert all("pixels" not in section for section in exchange_inputs(plan(latest)))
    assert latest.count() == 40_000 and latest.where("created_at < timestamp_seconds(20)").count() == 0


@pytest.mark.parametrize("job", [J.acoustic_examples_job, J.image_examples_job, J.multimodal_examples_job])
def test_examples_join_where_features_and_images_lie(spark, tables, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and "Bucketed: true" in text
    assert not exchange_inputs(text)


def test_stored_derivatives_spread_a_long_clip(spark, tables):
    # the window's partition is a block of frames, dealt by clip and block
    text = plan(J.delta_job(spark, tables))
    assert "hashpartitioning(clip_id" in text
    assert any("_block" in line for line in text.splitlines() if "hashpartitioning(clip_id" in line)


ENCODER = lambda: lambda batch: batch[:, 0, 0]
