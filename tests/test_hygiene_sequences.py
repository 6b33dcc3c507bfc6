"""Corpus hygiene, catalog upkeep, stored feature sequences and mini-batches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from comparing import assert_same, tables_dir
from vocalis.operators import sequences as Q
from vocalis.plans import jobs as J
from vocalis.plans import reference_sql as R
from vocalis.session import work_dir
from vocalis.sources.catalog_store import CatalogStore
from vocalis.sources.tables import read_table

SCALES = ["sf0.01", "odd"]

CASES = [
    (J.refresh_catalog_job, R.REFRESH_CATALOG_SQL),
    (J.duplicate_audio_job, R.DUPLICATE_AUDIO_SQL),
    (J.basename_collisions_job, R.BASENAME_COLLISIONS_SQL),
    (J.content_leakage_job, R.CONTENT_LEAKAGE_SQL),
    (J.missing_artifacts_job, R.MISSING_ARTIFACTS_SQL),
    (J.feature_validation_job, R.FEATURE_VALIDATION_SQL),
    (J.feature_channel_stats_job, R.FEATURE_CHANNEL_STATS_SQL),
    (J.acoustic_dropped_job, R.ACOUSTIC_DROPPED_SQL),
    (J.assign_batches_job, R.ASSIGN_BATCHES_SQL),
    (J.load_feature_sequences_job, R.LOAD_FEATURE_SEQUENCES_SQL),
    (J.mean_pool_job, R.MEAN_POOL_SQL),
    (J.delta_job, R.DELTA_SQL),
    (J.delta2_job, R.DELTA2_SQL),
]


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, tables_dir(scale)), sql, tables_dir(scale), digits=5)


def test_refresh_is_idempotent_and_order_free(spark):
    t = tables_dir("sf0.1")
    deliveries = read_table(spark, t, "audio_files")
    one_shot = sorted(map(tuple, J.refresh_catalog_job(spark, t).collect()))
    store = CatalogStore(spark, work_dir(spark, "catalog-test"))
    late, early = deliveries.randomSplit([0.5, 0.5], seed=7)
    store.apply(late, "b1")
    store.apply(early, "b2")
    store.apply(early, "b2")  # a replayed batch is skipped
    store.apply(late, "b3")  # the same deliveries under a new batch id change nothing
    assert sorted(map(tuple, store.current().collect())) == one_shot


def _stored_frames(scale):
    table = pq.read_table(f"{tables_dir(scale)}/clip_frames.parquet").to_pylist()
    clips = {}
    for r in table:
        clips.setdefault(r["clip_id"], set()).add((r["frame"], tuple(r["values"])))
    return clips


def _valid(rows, allow_nan=False):
    frames = sorted(f for f, _ in rows)
    if len(set(frames)) != len(frames) or frames != list(range(len(frames))):
        return None
    if any(len(v) != 60 for _, v in rows):
        return None
    x = np.array([v for _, v in sorted(rows)], dtype=np.float64)
    if not allow_nan and np.isnan(x).any():
        return None
    return x


def _close(a, b, tol=1e-6):
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    return a.shape == b.shape and np.allclose(a, b, rtol=tol, atol=tol, equal_nan=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sequences_against_numpy(spark, scale):
    clips = _stored_frames(scale)
    want = {c: x for c, rows in clips.items() if (x := _valid(rows)) is not None}
    got = {r.clip_id: r for r in J.load_feature_sequences_job(spark, tables_dir(scale)).collect()}
    assert set(got) == set(want)
    padded = {}
    for c, x in want.items():
        p = np.zeros((200, 60))
        p[: min(len(x), 200)] = x[:200]
        padded[c] = p
        assert got[c].n_frames == len(x)
        assert _close(got[c].features, p.astype(np.float32))
    pooled = {r.clip_id: r.pooled for r in J.mean_pool_job(spark, tables_dir(scale)).collect()}
    for c, p in padded.items():
        assert _close(pooled[c], p.astype(np.float32).astype(np.float64).mean(axis=0))
    att = {r.clip_id: r for r in J.attention_pool_job(spark, tables_dir(scale)).collect()}
    for c, p in padded.items():
        h = p.astype(np.float32).astype(np.float64)
        s = h.sum(axis=1) * 0.01
        a = np.exp(s - s.max())
        a /= a.sum()
        assert _close(att[c].pooled, (a[:, None] * h).sum(axis=0), 1e-5)
        assert math.isclose(att[c].max_weight, a.max(), rel_tol=1e-9)
    mp = {}
    for r in J.max_pool_job(spark, tables_dir(scale)).collect():
        mp.setdefault(r.clip_id, {})[r.frame] = r["values"]
    for c, p in padded.items():
        exp = np.maximum(p[0::2], p[1::2]).astype(np.float32)
        assert sorted(mp[c]) == list(range(100))
        assert _close([mp[c][j] for j in range(100)], exp)


def _derivative(x, weights):
    T = len(x)
    out = np.zeros((T, x.shape[1]))
    for t in range(4, T - 4):
        out[t] = sum(w * x[t + k] for k, w in weights.items())
    out[:4] = out[4]
    out[T - 4:] = out[T - 5]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_derivatives_against_numpy(spark, scale):
    clips = _stored_frames(scale)
    for job, weights, col in ((J.delta_job, Q.DELTA_WEIGHTS, "delta"), (J.delta2_job, Q.DELTA2_WEIGHTS, "delta2")):
        got = {}
        for r in job(spark, tables_dir(scale)).collect():
            got.setdefault(r.clip_id, {})[r.frame] = r[col]
        want = {c: x for c, rows in clips.items() if (x := _valid(rows, allow_nan=True)) is not None and len(x) >= 9}
        assert set(got) == set(want)
        for c, x in want.items():
            exp = _derivative(x[:, :13], weights)
            assert sorted(got[c]) == list(range(len(x)))
            assert _close([got[c][t] for t in range(len(x))], exp, 1e-6)


def test_derivatives_of_polynomials(spark):
    n = 15
    rows = [(f"c", t, [float(t)] * 13 + [float(t * t)] * 47) for t in range(n)]
    df = spark.createDataFrame(rows, "clip_id string, frame int, values array<float>")
    d1 = {r.frame: r.delta for r in Q.delta(df).collect()}
    assert all(_close(d1[t], [1.0] * 13) for t in range(n))
    sq = spark.createDataFrame([("c", t, [float(t * t)] * 60) for t in range(n)], "clip_id string, frame int, values array<float>")
    d2 = {r.frame: r.delta2 for r in Q.delta2(sq).collect()}
    assert all(_close(d2[t], [2.0] * 13) for t in range(n))


def test_extraction_drift_against_numpy(spark):
    t = tables_dir("sf0.01")
    from vocalis.operators import sequences as Qs

    got = {r.clip_id: r for r in J.extraction_drift_job(spark, t).collect()}
    stored = _stored_frames("sf0.01")
    seqs = {r.clip_id for r in J.sequences_of(spark, t).collect()}
    from vocalis.operators import extraction as X
    from vocalis.operators import audio as A
    from vocalis.sources.tables import read_table

    extracted = {r.clip_id: r for r in X.extract_acoustic(A.catalog_files(read_table(spark, t, "audio_files"))).collect()}
    want = {}
    for cid, rows in stored.items():
        if cid not in seqs or cid not in extracted or extracted[cid].error is not None:
            continue
        feats = np.asarray(extracted[cid].features, dtype=np.float64)
        pairs = [(np.asarray(v, dtype=np.float64), feats[f]) for f, v in rows if f < extracted[cid].n_frames]
        if not pairs:
            continue
        d = np.abs(np.stack([a for a, _ in pairs]) - np.stack([b for _, b in pairs]))
        want[cid] = (len(pairs), {n: d[:, lo:lo + k].mean() for n, lo, k in Qs.CHANNEL_GROUPS}, d.max())
    assert set(got) == set(want) and want
    for cid, (n, groups, mx) in want.items():
        r = got[cid]
        assert r.frames == n
        for name, value in groups.items():
            assert r[f"{name}_mae"] == pytest.approx(value, rel=1e-9, abs=1e-9)
        assert r.max_abs == pytest.approx(mx, rel=1e-9)


def test_sequence_layout_operations(spark):
    df = spark.createDataFrame(
        [("c", [[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]], [[7.0], [8.0], [9.0]])],
        "clip_id string, a array<array<double>>, b array<array<double>>",
    )
    stacked = Q.stack_features(df, ["a", "b"]).first().features
    assert stacked == [[1.0, 2.0, 7.0], [3.0, 4.0, 8.0], [5.0, 6.0, 9.0]]
    s3 = Q.stack_features(df, ["a", "b"]).select("features")
    assert Q.pad_truncate(s3, frames=2).first().features == [[1.0, 2.0, 7.0], [3.0, 4.0, 8.0]]
    assert Q.pad_truncate(s3, frames=4).first().features[3] == [0.0, 0.0, 0.0]
    assert Q.transpose_features(s3).first().features == [[1.0, 3.0, 5.0], [2.0, 4.0, 6.0], [7.0, 8.0, 9.0]]
    back = Q.transpose_features(Q.transpose_features(s3)).first().features
    assert back == [[1.0, 2.0, 7.0], [3.0, 4.0, 8.0], [5.0, 6.0, 9.0]]


def test_format_dispatch_round_trips(spark, scratch):
    from vocalis.sources import files as FS

    seqs = J.sequences_of(spark, tables_dir("odd"))
    want = sorted((r.clip_id, r.n_frames) for r in seqs.collect())
    for fmt in ("parquet", "npz"):
        path = f"{scratch}/features-{fmt}"
        FS.write_features(seqs, path, format=fmt)
        back = FS.read_features(spark, path, format=fmt)
        got = sorted((r.clip_id, 200 if fmt == "npz" else r.n_frames) for r in back.collect())
        assert got == sorted((c, 200 if fmt == "npz" else n) for c, n in want)
    with pytest.raises(ValueError):
        FS.write_features(seqs, f"{scratch}/x", format="csv")


def test_frames_below_zero_pass_the_checks_but_are_not_loaded(spark):
    values = [0.5] * 60
    frames = spark.createDataFrame(
        [("a", -1, values), ("a", 1, values), ("b", 0, values), ("b", 1, values)], "clip_id string, frame int, values array<float>"
    )
    assert {r.clip_id: (r.gaps, r.ok) for r in Q.feature_validation(frames).collect()} == {"a": (0, True), "b": (0, True)}
    assert [r.clip_id for r in Q.load_feature_sequences(frames).collect()] == ["b"]
    assert [tuple(r) for r in Q.feature_quarantine(frames).collect()] == [("a", "frame_gaps")]
