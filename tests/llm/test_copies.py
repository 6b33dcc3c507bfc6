"""Exact copies, near copies and repeated passages against brute force on small rows."""

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vocalis.llm import components, exact_dedup, passages, simhash

SCHEMA = "doc_id long, text string, id string, hash int, chunk int"  # the last three clash with working names


def frame(spark, pairs):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in pairs], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up rows: copies, edited copies, repeated rows, nulls, blanks and a long text."""
    base = [words(120, k) for k in range(6)]
    rows = [(k, " ".join(w)) for k, w in enumerate(base)]
    rows += [(10 + k, " ".join(w)) for k, w in enumerate(base[:3])]  # exact copies
    rows += [(20, "\t".join(base[4])), (21, " ".join(base[5][:60] + ["new"] + base[5][61:]))]  # other spacing, one word edited
    rows += [(22, " ".join(words(30, 99) + base[2][20:90] + words(30, 98)))]  # a shared passage
    rows += [(30, None), (31, ""), (32, " \n "), (33, "Ä b"), (34, "ä b"), (35, "one two three"), (36, "ONE two three")]
    rows += [(40, " ".join(words(30_000, 5)))]
    return rows


def test_exact_copies_match_sql(spark, odd_texts):
    docs = frame(spark, odd_texts)
    got = sorted(map(tuple, exact_dedup.find_copies(docs, bucket_entries=3).collect()))
    documents = docs.select("doc_id", "text").toPandas()
    assert got == sorted(duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_exact_copies_without_ids_and_repeated_rows(spark):
    docs = frame(spark, [(None, "a"), (3, "a"), (None, "b"), (7, "c"), (7, "c")])
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()]
    want = [(3, 3, 2, True), (7, 7, 2, True), (7, 7, 2, True), (None, 3, 2, False), (None, None, 1, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.find_copies(frame(spark, [])).count() == 0


def test_texts_that_share_a_hash_are_chained(spark, odd_texts):
    """A hash of only four values puts many different texts under each one."""
    docs = frame(spark, odd_texts)

    def poor(text):
        return F.shiftleft(F.pmod(F.length(text), F.lit(4)).cast("long"), 62)

    documents = docs.select("doc_id", "text").toPandas()
    got = sorted(map(tuple, exact_dedup.find_copies(docs, bucket_entries=3, text_hash=poor).collect()))
    assert got == sorted(duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
    rows = exact_dedup.hash_rows(docs, "doc_id", "text", poor)
    keys = rows.groupBy("hash").agg(F.count("*").alias("rows"))
    index = exact_dedup.build_index(rows, keys, exact_dedup.find_hot(keys), bucket_entries=1).collect()
    assert len(index) == documents.text.fillna("").nunique()
    for value in {r.hash for r in index}:
        assert sorted(r.chain for r in index if r.hash == value) == list(range(sum(r.hash == value for r in index)))
        assert len({r.bucket for r in index if r.hash == value}) == 1


def test_directory_splits_only_overfull_buckets():
    cells = {0: 5, 1: 5, 2: 1, 200: 2, 255: 1}
    directory = exact_dedup.split_buckets(cells, capacity=5, max_depth=8)
    load = {}
    for cell, (bucket, depth) in directory.items():
        assert cell >> (8 - depth) == bucket >> (8 - depth)
        load[bucket] = load.get(bucket, 0) + cells[cell]
    assert load[directory[200][0]] == 3 and directory[200][1] == 1
    assert max(load.values()) <= 5


def test_covering_masks_hide_every_difference():
    masks = simhash.covering_masks(2)
    for i in range(64):
        for j in range(i, 64):
            assert any(not m >> i & 1 and not m >> j & 1 for m in masks)
    rng = random.Random(0)
    for _ in range(2000):
        places = rng.sample(range(64), 4)
        assert any(not any(m >> p & 1 for p in places) for m in simhash.covering_masks(4))


def slow_fingerprint(text):
    parts = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not parts:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[k : k + 4]).encode(), 42) for k in range(max(1, len(parts) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    root = {i: i for i, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= distance:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i, _ in prints}


def test_near_copies_match_brute_force(spark, odd_texts):
    prints = [(i, slow_fingerprint(t)) for i, t in odd_texts]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(frame(spark, odd_texts)).collect()}
    groups = brute_components(prints, 4)
    assert got == {i: (f, groups[i]) for i, f in prints}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_linking_broadcasts_no_fingerprints(spark, tmp_path):
    path = f"{tmp_path}/prints"
    spark.range(0, 2000, 3).select(F.col("id").alias("fp")).write.parquet(path)
    plan = simhash.link_fingerprints(spark.read.parquet(path), 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_dense_group_split_over_blocks_stays_connected(spark, monkeypatch):
    """Many distinct fingerprints around one centre, more than a block holds."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(4)
    values = {sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 6))) for _ in range(300)}
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    root = {r.node: r.root for r in components.connected_components(links).collect()}
    want = brute_components([(v, v) for v in values], 4)
    assert {v: root.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {k: 0 for k in range(201)} | {500: 500, 501: 500}


def test_near_copies_broadcast_no_table(spark):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = simhash.near_duplicates(frame(spark, [(3, "a b c d e"), (1, "a b c d e"), (2, "v w x y z")])).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}


def test_cover_has_every_difference():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def brute_passages(rows):
    first, split = {}, {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(b" ".join(split[i][k : k + 50]), i)
    out = {}
    for i, w in split.items():
        gone = np.zeros(len(w), bool)
        for k in range(len(w) - 49):
            if first[b" ".join(w[k : k + 50])] < i:
                gone[k : k + 50] = True
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        out[i] = (len(w), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_brute_force(spark, odd_texts):
    rng = random.Random(8)
    rows = list(odd_texts)
    shared = words(75, 1234)
    for k in range(40):  # passages of 40 to 75 words at every alignment, a word that repeats, and order not by id
        at = rng.randrange(0, 36)
        rows.append((1000 - k, " ".join(words(rng.randrange(0, 70), k) + shared[at:] + ["same"] * rng.randrange(0, 80))))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == brute_passages(rows)


def test_repeated_passages_without_ids(spark):
    text = " ".join(words(60, 3))
    got = passages.remove_repeated_passages(frame(spark, [(None, text), (5, text), (5, text), (9, text)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("5", 0), ("5", 0), ("9", 60), ("None", 0)]
    assert passages.remove_repeated_passages(frame(spark, [])).count() == 0
