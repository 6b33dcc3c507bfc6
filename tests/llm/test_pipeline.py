"""Pipeline stages on made-up rows without ids, with repeated ids and delivered twice."""

import random
import tempfile

import pytest

import corpus_pipeline as stages


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark):
    path = tempfile.mkdtemp(prefix="vocalis-pipeline-")
    good = [(k, int(k % 2 == 0)) for k in range(200)]
    spark.createDataFrame(good, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/none/labels.parquet")
    return path


def test_quality_judges_rows_without_ids(spark, tables):
    text = lambda k: prose(k) if k % 2 == 0 else prose(k).upper().replace(" ", "!! ")
    rows = [(k, text(k), "a") for k in range(200)] + [(None, text(300), "a"), (None, text(301), "a")]
    got = kept(stages.keep_quality(spark, frame(spark, rows), tables))
    assert got == sorted(((i, t) for i, t, _ in rows if "!!" not in t), key=str)
    assert stages.keep_quality(spark, frame(spark, rows), f"{tables}/none").count() == len(rows)


@pytest.mark.parametrize("stage, stays", [(stages.drop_exact_copies, 9), (stages.drop_near_copies, 2)])
def test_one_copy_stays(spark, tables, stage, stays):
    a, b, c, d, e = map(prose, range(10, 15))
    rows = [(2, a), (9, a), (None, a), (4, b), (4, b), (None, c), (None, c), (5, d), (5, e)]
    got = kept(stage(spark, frame(spark, [(*r, "a") for r in rows]), tables))
    assert got == sorted([(stays, a), (4, b), (None, c), (5, d), (5, e)], key=str)


def test_leaks_go_by_row(spark, tables):
    leak = f"{prose(20)} {prose(1, 30)}"
    rows = [(None, leak), (None, prose(21)), (3, leak), (3, prose(22)), (None, None)]
    got = kept(stages.drop_leaks(spark, frame(spark, [(*r, "a") for r in rows]), tables))
    assert got == sorted([(None, prose(21)), (3, prose(22)), (None, None)], key=str)


def test_working_columns_of_the_input_survive(spark, tables):
    rows = [(1, prose(30), "a"), (2, prose(30), "b"), (3, f"{prose(20)} {prose(1, 30)}", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    assert sorted(r["_key"] for r in stages.drop_exact_copies(spark, docs, tables).collect()) == ["b", "c"]
    assert sorted(r["_key"] for r in stages.drop_leaks(spark, docs, tables).collect()) == ["a", "b"]
