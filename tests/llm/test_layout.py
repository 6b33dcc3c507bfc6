"""Spelling variants, ranked search and packing against brute force on small made-up rows."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from vocalis.llm import byte_bpe, packing, search, spelling

SCHEMA = "doc_id long, text string, id string, word string, term int"  # the last three clash with working names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def edits(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters)


def slow_variants(texts):
    seen = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: k for w, k in seen.items() if k >= 3 and len(w) >= 5}
    letters = sorted({c for w in n for c in w})
    near = {w: {e for e in edits(w, letters) if e in n and e != w} for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("trie_chars", [64, 6])  # 6 sends most words down the path of very long ones
def test_spelling_variants_match_brute_force(spark, trie_chars):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 10))) for _ in range(150)] + ["aaaaa", "aaaaaa", "ÀÉaaaa", "Éaaaaa"]
    words += ["z" * 3000, "z" * 2999 + "y", "z" * 3001]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(30)] + [None, "", "łaaaaa÷aaaaaB1aaaaa", " ".join(words[-7:] * 5)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]
    got = spelling.group_variants(frame(spark, rows), trie_chars=trie_chars).collect()
    want = slow_variants(t for _, t in rows)
    assert {tuple(r) for r in got} == want and len(got) == len(want) and any(f for _, f, *_ in want)
    assert spelling.group_variants(frame(spark, [])).count() == 0


def test_spelling_variants_broadcast_no_table(spark):
    rows = [(1, "garden garden garden garden garden garden gardn gardn gardn")]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = spelling.group_variants(frame(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {r.word: r.form for r in got} == {"garden": None, "gardn": "garden"}


def slow_ranking(docs, items, k):
    of = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(i, collections.Counter(of(t))) for i, t in docs]
    documents, every = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        scores = []
        for i, c in held:
            norm = 10 + 90 * c.total() * documents // max(1, every)
            total = 0
            for t in set(of(text)):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in d for _, d in held) + 1)))
                total += weight * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
            if total:
                scores.append((-total, i is None, i or 0))
        found += [(item, n + 1, None if no_id else i, -s) for n, (s, no_id, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def test_ranked_search_matches_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(3000)] + ["Ünder", "x1"]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for k in range(300)]
    rows += [(1000 + k, rows[7][1]) for k in range(15)] + [(None, rows[7][1]), (9, rows[9][1]), (400, None), (401, " -- "), (402, "w1 " * 50_000)]
    items = [(k, rows[k * 7][1].replace(" ", ", ").upper()) for k in range(20)] + [(50, None), (51, ""), (52, "unknown"), (None, "w1 w2")]
    items_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = slow_ranking(rows, items, 10)
    for block in (512, 5):
        got = search.best_documents(frame(spark, rows).repartition(3), items_table, block_queries=block)
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert search.best_documents(frame(spark, []), items_table).count() == 0
    assert search.best_documents(frame(spark, rows), items_table.limit(0)).count() == 0


def test_bounds_spare_most_of_a_large_batch():
    rng = random.Random(7)
    topic = lambda k: " ".join(f"t{k}w{rng.randrange(40)}" for _ in range(30))
    docs, queries = [topic(k % 100) for k in range(4000)], search.Queries([topic(k) for k in range(32)])
    lengths, _, term, _ = queries.postings(docs)
    queries.weigh(len(docs), int(lengths.sum()), np.bincount(term, minlength=len(queries.number)))
    best = search.Best(32, 10)
    scored = search.search_batch(queries, docs, np.arange(4000), np.zeros(4000, bool), best)
    assert len(best.doc) == 320 and scored < 0.1 * 32 * 4000


def test_packed_documents_hold_every_token_once_without_padding(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(["the", "word", "Ünder", "\n", "12", "<|endoftext|>"], k=int(rng.lognormvariate(3, 1))))) for k in range(300)]
    rows += [(500, None), (501, ""), (502, "long text " * 700), (7, rows[7][1]), (None, rows[8][1])] + [(600 + k, "same text") for k in range(90)]
    bpe = byte_bpe.ByteBpe(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(frame(spark, rows).repartition(3), bpe, size=128).cache()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows if i != 7)

    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        of_doc[str(r.doc_id)].append((r.start, ids))
        of_sequence[r.sequence_id].append((r.offset, ids))
    repeated = of_doc.pop("7")
    assert sum(len(ids) for _, ids in repeated) == 2 * len(tokenizer.encode(rows[7][1]).ids + [1])
    assert sorted((i, [t for _, ids in sorted(parts) for t in ids]) for i, parts in of_doc.items()) == want
    sizes = collections.Counter()
    for parts in of_sequence.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        sizes[at] += 1
    assert all(size == 128 or n == 1 and size.bit_count() == 1 for size, n in sizes.items())
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(pieces).collect()}
    assert whole == {s: [t for _, ids in sorted(parts) for t in ids] for s, parts in of_sequence.items()}
    assert packing.pack_documents(frame(spark, []), bpe).count() == 0


def test_patterns_fill_sequences_exactly_and_leave_little():
    rng = np.random.default_rng(9)
    counts = np.bincount(rng.lognormal(4, 0.8, 20_000).astype(int) % 512, minlength=512)
    counts[0] = 0
    used = np.zeros(512, dtype=int)
    for pattern, uses in packing.fill_patterns(counts):
        assert sum(length * pieces for length, pieces in pattern) == 512
        for length, pieces in pattern:
            used[length] += pieces * uses
    assert (used <= counts).all() and used @ np.arange(512) > 0.95 * (counts @ np.arange(512))
