"""Stored images: latest valid rendering, channel copies, model inputs and examples, against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from comparing import assert_same, tables_dir
from vocalis.operators import catalog as C
from vocalis.plans import jobs as J
from vocalis.plans import reference_sql as R
from vocalis.session import work_dir

SCALES = ["sf0.01", "odd"]


def _stored(scale):
    return pq.read_table(f"{tables_dir(scale)}/spec_images.parquet").to_pylist()


def _latest_valid(scale):
    latest = {}
    for r in _stored(scale):
        if r["clip_id"] not in latest or r["created_at"] > latest[r["clip_id"]]["created_at"]:
            latest[r["clip_id"]] = r
    out = {}
    for cid, r in latest.items():
        if r["channels"] in (1, 3) and len(r["pixels"]) == r["height"] * r["width"] * r["channels"]:
            px = np.frombuffer(r["pixels"], dtype=np.uint8).reshape(r["height"], r["width"], r["channels"])
            out[cid] = np.repeat(px, 3, axis=2) if r["channels"] == 1 else px
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_load_images_keeps_latest_valid(spark, scale):
    want = _latest_valid(scale)
    got = {r.clip_id: r for r in J.load_images_job(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want)
    for cid, img in want.items():
        r = got[cid]
        assert (r.height, r.width) == img.shape[:2]
        assert bytes(r.pixels) == img.tobytes()


@pytest.mark.parametrize("scale", SCALES)
def test_gray_to_rgb_repeats_each_byte(spark, scale):
    want = {
        (r["clip_id"], r["created_at"]): bytes(np.repeat(np.frombuffer(r["pixels"], dtype=np.uint8), 3))
        for r in _stored(scale)
        if r["channels"] == 1 and len(r["pixels"]) == r["height"] * r["width"]
    }
    got = {(r.clip_id, r.created_at): bytes(r.pixels) for r in J.gray_to_rgb_job(spark, tables_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_pixel_vectors_within_one_step(spark, scale):
    want = _latest_valid(scale)
    got = {r.clip_id: np.asarray(r.features) for r in J.pixel_vectors_job(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want)
    for cid, img in want.items():
        h, w = img.shape[:2]
        exact = np.zeros((64, 64, 3))
        for d in range(64):
            sy = min(max((d + 0.5) * h / 64 - 0.5, 0), h - 1)
            y0, fy = int(np.floor(sy)), sy - np.floor(sy)
            y1 = min(y0 + 1, h - 1)
            for e in range(64):
                sx = min(max((e + 0.5) * w / 64 - 0.5, 0), w - 1)
                x0, fx = int(np.floor(sx)), sx - np.floor(sx)
                x1 = min(x0 + 1, w - 1)
                top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
                bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
                exact[d, e] = top * (1 - fy) + bottom * fy
        v = got[cid]
        assert v.shape == (12288,) and v.min() >= 0 and v.max() <= 1
        assert np.max(np.abs(v - exact.reshape(-1) / 255)) <= 1 / 255 + 1e-12


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_channels_formula(spark, scale):
    want = {cid: img for cid, img in _latest_valid(scale).items() if img.shape[:2] == (224, 224)}
    got = {r.clip_id: np.asarray(r.tensor) for r in J.normalize_channels_job(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want)
    mean = np.array([0.485, 0.456, 0.406])
    std = np.array([0.229, 0.224, 0.225])
    for cid, img in want.items():
        expect = ((img / 255.0 - mean) / std).transpose(2, 0, 1).reshape(-1)
        assert np.allclose(got[cid], expect, atol=1e-5)


@pytest.mark.parametrize("scale", SCALES)
def test_image_examples_pair_and_count_drops(spark, scale):
    images = _latest_valid(scale)
    splits = {(r.split, r.clip_id) for r in J.splits_of(spark, tables_dir(scale)).collect()}
    got = {(r.split, r.clip_id) for r in J.image_examples_job(spark, tables_dir(scale)).collect()}
    assert got == {k for k in splits if k[1] in images}
    dropped = {r.split: r.dropped for r in J.image_dropped_job(spark, tables_dir(scale)).collect()}
    for split in ("train", "val", "test"):
        assert dropped.get(split, 0) == sum(1 for s, c in splits if s == split and c not in images)


@pytest.mark.parametrize("scale", SCALES)
def test_fuse_embeddings_acoustic_first(spark, scale):
    pooled = {r.clip_id: list(r.pooled) for r in J.mean_pool_job(spark, tables_dir(scale)).collect()}
    images = _latest_valid(scale)
    got = {r.clip_id: r for r in J.fuse_embeddings_job(spark, tables_dir(scale)).collect()}
    assert set(got) == set(pooled) & set(images)
    for cid, r in got.items():
        rows = images[cid].reshape(images[cid].shape[0], -1).mean(axis=1) / 255
        assert r.dims == 60 + len(rows)
        assert np.allclose(r.fused, pooled[cid] + list(rows))


SQL_CASES = [
    (J.load_images_job, R.LOAD_IMAGES_SQL),
    (J.gray_to_rgb_job, R.GRAY_TO_RGB_SQL),
    (J.normalize_channels_job, R.NORMALIZE_CHANNELS_SQL),
    (J.image_examples_job, R.IMAGE_EXAMPLES_SQL),
    (J.acoustic_examples_job, R.ACOUSTIC_EXAMPLES_SQL),
    (J.multimodal_examples_job, R.MULTIMODAL_EXAMPLES_SQL),
    (J.fuse_embeddings_job, R.FUSE_EMBEDDINGS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, tables_dir(scale)), sql, tables_dir(scale), digits=5)


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_renders_only_what_is_stale(spark, scale):
    t, out = tables_dir(scale), work_dir(spark, "refresh-test")
    deliveries, images = (spark.read.parquet(f"{t}/{n}.parquet") for n in ("audio_files", "spec_images"))
    first = {r.clip_id: r for r in J.refresh_images(deliveries, images, out).collect()}
    bad = {r.clip_id for r in J.corrupt_file_report_job(spark, t).collect()}
    current = {r.clip_id: r for r in C.build_catalog(deliveries, with_delivery=True).collect() if r.clip_id not in bad}
    valid, latest = _latest_valid(scale), {}
    for r in _stored(scale):
        latest[r["clip_id"]] = max(r["created_at"], latest.get(r["clip_id"], r["created_at"]))
    assert set(first) == set(current) | set(latest)
    for clip, r in first.items():
        fresh = clip in current and clip in valid and valid[clip].shape == (224, 224, 3) and latest[clip] >= current[clip].modified_at
        want = "removed" if clip not in current else "added" if clip not in latest else "kept" if fresh else "replaced"
        assert (r.action, r.file_id) == (want, current[clip].file_id if clip in current else None)
        assert r.pixels is None if want == "removed" else len(r.pixels) == 224 * 224 * 3
        assert want != "kept" or bytes(r.pixels) == valid[clip].tobytes()
    again = J.refresh_images(deliveries, spark.read.parquet(f"{out}/images"), f"{out}/again").collect()
    assert {(r.clip_id, r.action, bytes(r.pixels)) for r in again} == {
        (c, "kept", bytes(r.pixels)) for c, r in first.items() if r.action != "removed"
    }
