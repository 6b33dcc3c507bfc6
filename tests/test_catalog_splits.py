"""Catalog and split jobs against their reference SQL, plus hand-made name cases."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from comparing import assert_same, tables_dir
from vocalis.operators import catalog as C
from vocalis.operators import splits as S
from vocalis.plans import jobs as J
from vocalis.plans import reference_sql as R
from vocalis.sources.tables import AUDIO_FILES

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_matches_sql(spark, scale):
    assert_same(J.catalog_job(spark, tables_dir(scale)), R.CATALOG_SQL, tables_dir(scale))


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_splits_match_sql(spark, scale):
    assert_same(J.splits_job(spark, tables_dir(scale)), R.SPLITS_SQL, tables_dir(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_split_reports_match_sql(spark, scale):
    t = tables_dir(scale)
    assert_same(J.image_manifest_job(spark, t), R.IMAGE_MANIFEST_SQL, t)
    assert_same(J.split_summary_job(spark, t), R.SPLIT_SUMMARY_SQL, t)
    assert_same(J.speaker_inventory_job(spark, t), R.SPEAKER_INVENTORY_SQL, t)
    assert_same(J.emotion_coverage_job(spark, t), R.EMOTION_COVERAGE_SQL, t)
    assert_same(J.speaker_leakage_job(spark, t), R.SPEAKER_LEAKAGE_SQL, t)


def _listing(spark, paths):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, p, t0 + dt.timedelta(days=i), 4, b"RIFF") for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, AUDIO_FILES)


def test_name_rules(spark):
    paths = [
        "data/CODED/x/03-01-05-01-02-01-12.wav",
        "data/CODED/x/copy_03-01-02-01-01-01-07.wav",
        "data/CODED/x/03-01-09-01-01-01-01.wav",
        "data/CODED/x/03-01-05.wav",
        "data/CODED/x/03-01-05-01-02-01-12.WAV",
        "data/KEYWORD/OAF_Fear/OAF_back_FEAR.wav",
        "data/KEYWORD/OAF_Sad/OAF_lips_sad.wav",
        "data/KEYWORD/YAF_happy/YAF_back.wav",
        "data/KEYWORD/YAF_dog_ps.wav",
        "data/KEYWORD/v/a.wav.wav",
        "data/backup/KEYWORD/v/x_angry.wav",
        "data/CODED/x/notes.txt",
    ]
    got = {r.path: r for r in C.build_catalog(_listing(spark, paths)).collect()}
    assert got[paths[0]].speaker == "Actor_12" and got[paths[0]].emotion == "angry"
    assert got[paths[1]].speaker == "Actor_07" and got[paths[1]].emotion == "calm"
    assert got[paths[2]].emotion is None and got[paths[2]].speaker == "Actor_01"
    assert paths[3] not in got and paths[4] not in got
    assert got[paths[5]].speaker == "OAF_Fear" and got[paths[5]].emotion == "fearful"
    assert got[paths[6]].emotion == "surprised"  # 'lips' contains 'ps', tried before 'sad'
    assert paths[7] not in got
    assert got[paths[8]].speaker == "KEYWORD" and got[paths[8]].emotion == "surprised"
    assert paths[9] not in got  # no keyword
    assert paths[10] not in got and paths[11] not in got
    assert got[paths[0]].clip_id == "CODED/x/03-01-05-01-02-01-12"


def test_latest_delivery_wins(spark):
    t0 = dt.datetime(2024, 1, 1)
    p = "data/KEYWORD/s/x_sad.wav"
    rows = [(1, p, t0, 1, b"a"), (2, p, t0 + dt.timedelta(days=1), 1, b"b"), (3, p, t0 + dt.timedelta(days=1), 1, b"c")]
    cur = C.current_files(spark.createDataFrame(rows, AUDIO_FILES), "content").collect()
    assert [(r.file_id, r.content) for r in cur] == [(3, bytearray(b"c"))]


@pytest.mark.parametrize("n, sizes", [(1, None), (2, (1, 0, 1)), (3, (2, 0, 1)), (4, (2, 1, 1)), (10, (7, 1, 2)), (14, (9, 2, 3)), (24, (16, 4, 4))])
def test_split_sizes(spark, n, sizes):
    paths = [f"data/KEYWORD/spk{i:02d}/w_sad.wav" for i in range(n)]
    splits = S.make_splits(C.build_catalog(_listing(spark, paths)))
    counts = {r.split: r.n for r in splits.groupBy("split").agg(F.countDistinct("speaker").alias("n")).collect()}
    if sizes is None:
        assert counts == {"train": 1, "val": 1, "test": 1}
        assert all(r.leaky for r in splits.collect())
    else:
        assert tuple(counts.get(s, 0) for s in ("train", "val", "test")) == sizes
        per_speaker = splits.groupBy("speaker").agg(F.countDistinct("split").alias("k")).collect()
        assert all(r.k == 1 for r in per_speaker)


def test_splits_ignore_partitioning(spark):
    t = tables_dir("sf0.01")
    a = J.splits_job(spark, t)
    b = S.make_splits(J.catalog_job(spark, t).repartition(7))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_emotion_coverage_shows_missing_emotions_as_zero(spark):
    rows = [
        ("a", "p/a", "D", "s1", "angry", 0, "train", "k1", False),
        ("b", "p/b", "D", "s2", "sad", 1, "val", "k2", False),
        ("c", "p/c", "D", "s2", "sad", 1, "val", "k3", False),
    ]
    splits = spark.createDataFrame(
        rows, "clip_id string, path string, dataset string, speaker string, emotion string, label int, split string, "
        "shuffle_key string, leaky boolean"
    )
    got = {(r.split, r.emotion): r.clips for r in S.emotion_coverage(splits).collect()}
    assert got == {
        ("train", "angry"): 1, ("train", "sad"): 0, ("val", "angry"): 0, ("val", "sad"): 2,
        ("test", "angry"): 0, ("test", "sad"): 0,
    }


def test_speaker_leakage_lists_speakers_in_several_splits(spark):
    rows = [
        ("a", "p/a", "D", "s1", "angry", 0, "train", "k1", False),
        ("b", "p/b", "D", "s1", "angry", 0, "test", "k2", False),
        ("c", "p/c", "D", "s2", "sad", 1, "val", "k3", False),
        ("d", "p/d", "E", "only", "sad", 1, "train", "k4", True),
        ("d", "p/d", "E", "only", "sad", 1, "val", "k5", True),
        ("d", "p/d", "E", "only", "sad", 1, "test", "k6", True),
        ("e", "p/e", "KEYWORD", "OAF_sad", "sad", 1, "test", "k7", False),
        ("f", "p/f", "KEYWORD", "OAF_angry", "angry", 0, "val", "k8", False),
        ("g", "p/g", "D", "actor_1", "angry", 0, "val", "k9", False),
        ("h", "p/h", "D", "actor_2", "angry", 0, "test", "k10", False),
    ]
    splits = spark.createDataFrame(
        rows, "clip_id string, path string, dataset string, speaker string, emotion string, label int, split string, "
        "shuffle_key string, leaky boolean"
    )
    got = {(r.dataset, r.speaker): (r.splits, r.clips, r.leaky) for r in S.speaker_leakage(splits).collect()}
    assert got == {("D", "s1"): ("test,train", 2, False), ("E", "only"): ("test,train,val", 3, True), ("KEYWORD", "OAF"): ("test,val", 2, False)}


def slow_extension(catalog, stored, dictionary):
    """Plain Python version over (clip_id, dataset, speaker, emotion) rows and {(dataset, speaker): split}."""
    labels = dict(dictionary)
    for emotion in sorted({e for *_, e in catalog} - set(labels)):
        labels[emotion] = len(labels)
    found = set()
    for dataset in {d for _, d, *_ in catalog}:
        speakers = sorted({s for _, d, s, _ in catalog if d == dataset}, key=lambda s: (hashlib.md5(f"42:{dataset}:{s}".encode()).hexdigest(), s))
        kept = {s: stored[dataset, s] for s in speakers if (dataset, s) in stored}
        kept = kept if len(kept) > 1 else {}
        held = -(-3 * len(speakers) // 10)
        free = {"test": -(-held // 2), "val": held // 2}
        for split in kept.values():
            free[split] = free.get(split, 0) - 1
        for s in speakers:
            split = kept.get(s) or next((x for x in ("test", "val") if free[x] > 0), "train")
            free[split] = free.get(split, 0) - (s not in kept)
            splits = ("train", "val", "test") if len(speakers) == 1 else (split,)
            found |= {(c, s, labels[e], x, len(speakers) == 1) for c, d, who, e in catalog if (d, who) == (dataset, s) for x in splits}
    return found


def test_extended_splits_match_plain_python(spark):
    rng = random.Random(12)
    clip = lambda k, dataset, speakers, emotions: (f"c{k}", f"data/c{k}.wav", dataset, f"s{rng.randrange(speakers)}", rng.choice(emotions))
    schema = "clip_id string, path string, dataset string, speaker string, emotion string"
    early = [clip(k, "A", 9, ["happy", "sad"]) for k in range(40)] + [("one", "data/one.wav", "B", "s1", "sad")]
    late = early + [clip(k, "A", 40, ["angry", "calm", "sad"]) for k in range(50, 200)] + [clip(k, "B", 12, ["sad"]) for k in range(200, 240)]
    late += [clip(k, "C", 1, ["happy"]) for k in range(300, 303)]
    stored = S.make_splits(spark.createDataFrame(early, schema)).cache()
    dictionary = stored.select("emotion", "label").distinct()
    got = S.extend_splits(spark.createDataFrame([*late, ("none", "data/none.wav", "A", "s1", None)], schema), stored, dictionary).collect()
    where = {(r.dataset, r.speaker): r.split for r in stored.where("not leaky").collect()}
    want = slow_extension([(c, d, s, e) for c, _, d, s, e in late], where, [(r.emotion, r.label) for r in dictionary.collect()])
    assert {(r.clip_id, r.speaker, r.label, r.split, r.leaky) for r in got} == want and len(got) == len(want)
    assert {r.clip_id for r in got if not r.added} == {c for c, *_ in early}


def test_extending_without_new_clips_gives_the_stored_split(spark, scratch):
    t = tables_dir("sf0.1")
    catalog, splits = J.catalog_of(spark, t), J.splits_of(spark, t)
    windows = splits.withColumn("path", F.translate("path", "/", "\\"))  # a manifest written on another system
    J.export_splits(windows, f"{scratch}/stored-split")
    got = J.extend_stored_splits(spark, f"{scratch}/stored-split", catalog, f"{scratch}/extended-split")
    cols = ["clip_id", "path", "dataset", "speaker", "emotion", "label", "split", "leaky"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, splits.select(*cols).collect()))
    assert not got.where("added").count()


def test_extended_splits_keep_speakers_apart(spark):
    got = J.extend_splits_job(spark, tables_dir("sf0.1"))
    assert got.where("added").count() and got.where("not added").count()
    assert not got.where("not leaky").groupBy("dataset", "speaker").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
