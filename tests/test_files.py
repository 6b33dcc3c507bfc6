"""File sources and sinks: a WAV tree becomes a catalog, and NPZ, PNG and CSV exports read back exactly."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import tables_dir
from vocalis.functions import wav
from vocalis.operators import catalog as C
from vocalis.plans import jobs as J
from vocalis.sources import files as FS


def test_scan_corpus_feeds_the_catalog(spark):
    root = tempfile.mkdtemp(prefix="vocalis-corpus-")
    tone = np.sin(np.arange(4096) / 7.0) * 0.3
    made = {
        "CODED/Actor_12/03-01-05-01-02-01-12.wav": ("CODED", "Actor_12", "angry"),
        "CODED/x/copy_03-01-02-01-01-01-07.wav": ("CODED", "Actor_07", "calm"),
        "KEYWORD/OAF_Sad/OAF_lips_sad.wav": ("KEYWORD", "OAF_Sad", "surprised"),
        "KEYWORD/YAF_happy/YAF_back.wav": None,
        "KEYWORD/OAF_Fear/_hidden_fear.wav": None,
    }
    for rel in made:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(wav.encode_pcm16(tone, 16000))
    listing = FS.scan_corpus(spark, root)
    paths = {r.path for r in listing.collect()}
    assert "data/KEYWORD/OAF_Fear/_hidden_fear.wav" not in paths
    assert len(paths) == 4 and all(p.startswith("data/") for p in paths)
    got = {r.clip_id: (r.dataset, r.speaker, r.emotion) for r in C.build_catalog(listing).collect()}
    want = {k[:-4]: v for k, v in made.items() if v is not None}
    assert got == want


def test_npz_round_trip_and_legacy_key(spark, scratch):
    t = tables_dir("sf0.01")
    seqs = J.sequences_of(spark, t)
    folder = os.path.join(scratch, "npz")
    written = FS.write_features_npz(seqs, folder).collect()
    assert len(written) == seqs.count() and all(os.path.exists(r.file) for r in written)
    # a legacy file keeps its array under the key "x"
    legacy = os.path.join(folder, "legacy", "clip.npz")
    os.makedirs(os.path.dirname(legacy), exist_ok=True)
    np.savez(legacy, x=np.ones((3, 60), dtype=np.float32))
    back = {r.clip_id: r for r in FS.read_features_npz(spark, folder).collect()}
    want = {r.clip_id: r.features for r in seqs.collect()}
    assert set(back) == set(want) | {"legacy/clip"}
    for cid, feats in want.items():
        assert back[cid].n_frames == 200
        assert np.array_equal(np.asarray(back[cid].features), np.asarray(feats))
    assert back["legacy/clip"].n_frames == 3


@pytest.mark.parametrize("order", ["RGB", "BGR"])
def test_png_round_trip(spark, scratch, order):
    imgs = J.images_of(spark, tables_dir("sf0.1"))
    folder = os.path.join(scratch, f"png-{order}")
    FS.write_images_png(imgs, folder).count()
    back = {r.clip_id: r for r in FS.read_images(spark, folder, order=order).collect()}
    want = {r.clip_id: r for r in imgs.collect()}
    assert set(back) == set(want)
    for cid, r in want.items():
        px = np.frombuffer(r.pixels, dtype=np.uint8).reshape(r.height, r.width, 3)
        got = np.frombuffer(back[cid].pixels, dtype=np.uint8).reshape(r.height, r.width, 3)
        assert np.array_equal(got, px if order == "RGB" else px[:, :, ::-1])


def test_manifest_csv_round_trip(spark):
    t = tables_dir("odd")
    stored = J.catalog_job(spark, t)
    csv = stored.inputFiles()[0].rsplit("/table/", 1)[0] + "/catalog.csv"
    back = FS.read_manifest(spark, csv, "path string, dataset string, speaker string, emotion string")
    cols = ["path", "dataset", "speaker", "emotion"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.select(*cols).collect()))
    assert back.where(F.col("path").contains(",") | F.col("path").contains('"')).count() == stored.where(
        F.col("path").contains(",") | F.col("path").contains('"')
    ).count()


def test_path_helpers(spark, scratch):
    from vocalis.functions import names as N

    rows = [("data\\KEYWORD\\OAF\\a.wav.wav", "KEYWORD"), ("data/CODED/x/03-01-05-01-02-01-12.wav", "CODED")]
    df = spark.createDataFrame(rows, "path string, dataset string")
    got = df.select(
        N.normalize_path(F.col("path")).alias("p"),
        N.artifact_key(N.normalize_path(F.col("path")), ".npz").alias("npz"),
        N.artifact_key(F.col("path")).alias("bare"),
    ).collect()
    assert got[0].p == "data/KEYWORD/OAF/a.wav.wav" and got[0].npz == "a.wav.npz"
    assert got[1].npz == "03-01-05-01-02-01-12.npz" and got[1].bare == "03-01-05-01-02-01-12"
    assert [r.dataset for r in C.filter_dataset(df, "CODED").collect()] == ["CODED"]
    # a manifest written with backslashes reads back with slashes
    csv = os.path.join(scratch, "manifest-backslash")
    df.select(F.col("path").alias("filepath"), F.lit(3).alias("label")).coalesce(1).write.mode("overwrite").option(
        "header", True
    ).csv(csv)
    back = FS.read_manifest(spark, csv, "filepath string, label int", path_columns=("filepath",)).collect()
    assert sorted(r.filepath for r in back) == ["data/CODED/x/03-01-05-01-02-01-12.wav", "data/KEYWORD/OAF/a.wav.wav"]


@pytest.mark.parametrize("order", ["RGB", "BGR"])
def test_parquet_images_round_trip(spark, scratch, order):
    imgs = J.images_of(spark, tables_dir("odd"))
    path = os.path.join(scratch, f"images-parquet-{order}")
    FS.write_images(imgs.select("clip_id", "height", "width", "pixels"), path, format="parquet")
    back = {r.clip_id: r for r in FS.read_images(spark, path, order=order, format="parquet").collect()}
    for r in imgs.collect():
        px = np.frombuffer(r.pixels, dtype=np.uint8).reshape(r.height, r.width, 3)
        got = np.frombuffer(back[r.clip_id].pixels, dtype=np.uint8).reshape(r.height, r.width, 3)
        assert np.array_equal(got, px if order == "RGB" else px[:, :, ::-1])
