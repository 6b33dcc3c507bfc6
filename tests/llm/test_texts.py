"""Encoding, leaks, licences, personal data and the trained text models on small made-up rows."""

import base64
import collections
import functools
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken

from vocalis.llm import byte_bpe, decontamination, language_model, passages, personal_data, quality, toxicity

SCHEMA = "doc_id long, text string, id string, ids int"


def frame(spark, pairs):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in pairs], SCHEMA)


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), encoding="utf-8") as readme:
        split = re.search('PATTERN = r"""(.*)"""', readme.read())[1]
    whole = tiktoken.Encoding("whole", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    bits = ["the ", " word", "\n\n\n", "   ", "'ll", "'", "é", "漢字", "123", " 45", "!?", "🙂", "\t", "x'", "ve", "<|endoftext|>"]
    texts = ["".join(rng.choices(bits, k=n)) for n in (0, 1, 5, 300, 900, 2000)] + [None, "a" * 700, " " * 500 + "b", "ab " * 400]
    rows = list(enumerate(texts)) + [(4, texts[4]), (None, texts[5])]
    bpe = byte_bpe.ByteBpe(spark, path, chunk_chars=200, overlap_chars=40)
    encoded = bpe.encode(frame(spark, rows))
    got = encoded.select("doc_id", "ids", bpe.decode(encoded["ids"]).alias("back")).collect()
    want = sorted((str(i), whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.back)) for r in got) == want
    sha = lambda data: hashlib.sha256(data).hexdigest()
    digests = sorted((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text)) for i, ids, text in want)
    assert sorted((str(r[0]), *r[1:]) for r in bpe.digests(frame(spark, rows)).collect()) == digests
    assert bpe.digests(frame(spark, [])).count() == 0


def test_leaks_found_when_edited_and_clean_texts_left(spark):
    rng = random.Random(1)
    vocabulary = [f"{a}{b}" for a in ("ta", "re", "mi", "so", "lu", "ke") for b in ("n", "r", "st", "ng", "po", "ve", "da", "x")]
    item = lambda n: [rng.choice(vocabulary) + rng.choice(vocabulary) for _ in range(n)]
    items = [item(40) for _ in range(20)]
    benchmark = spark.createDataFrame([(100 + k, " ".join(w)) for k, w in enumerate(items)] + [(1, None), (2, "a b")], "item_id long, text string")
    edited = [w if k % 6 else "changed" for k, w in enumerate(items[3])]
    shortened = items[4][:10] + items[4][14:]
    rows = [(1, "intro. " + " ".join(items[0]).upper() + "!"), (2, " ".join(item(30) + edited + item(900))), (3, " ".join(item(5) + shortened))]
    rows += [(k, " ".join(item(200))) for k in range(10, 40)] + [(50, None), (51, ""), (52, "a b"), (3, " ".join(item(5) + shortened))]
    found = decontamination.find_leaks(frame(spark, rows), benchmark, block_chars=1500).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 100), (2, 103), (3, 104), (3, 104), (52, 2)]
    assert next(r.similarity for r in found if r.doc_id == 1) == 1.0
    assert decontamination.find_leaks(frame(spark, []), benchmark).count() == 0
    assert decontamination.find_leaks(frame(spark, rows), benchmark.limit(0)).count() == 0


def test_items_shorter_than_a_seed_match_whole_documents(spark):
    rows = [(1, "Paris"), (2, "paris!"), (3, "in Paris"), (4, "Blue whale"), (5, "whale blue"), (6, ""), (7, None), (4, "Blue whale")]
    benchmark = spark.createDataFrame([(10, "Paris."), (11, "blue whale"), (12, "Blue, whale"), (13, "..."), (14, None)], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (2, 10), (4, 11), (4, 11), (4, 12), (4, 12)]


def test_edited_copies_found_when_the_item_fills_the_corpus(spark):
    """Each word of the item is so common that none of its word triples is rare."""
    item = [f"w{k}" for k in range(30)]
    rows = [(k, " ".join(item + [f"x{k}y{j}" for j in range(60)])) for k in range(100)]
    rows += [(1000 + k, " ".join(item[:k] + ["changed"] + item[k + 1 :])) for k in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == [k for k, _ in rows]


def test_alignment_against_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(30):
        a, b = rng.integers(0, 6, rng.integers(1, 15)), rng.integers(0, 6, rng.integers(1, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                same = decontamination.MATCH if a[i - 1] == b[j - 1] else decontamination.MISMATCH
                gap = max(table[i - 1, j], table[i, j - 1]) + decontamination.GAP
                table[i, j] = max(0, table[i - 1, j - 1] + same, gap)
        assert decontamination.alignment(a, b)[0] == table.max()


def test_large_ids_stay_whole_beside_a_null_id(spark):
    rows = [(None, "a b c"), (2**60 + 1, "a b c d"), (2**60 + 3, "e f")]
    for found in (language_model.score_texts(frame(spark, rows)), passages.remove_repeated_passages(frame(spark, rows))):
        assert {r.doc_id for r in found.collect()} == {i for i, _ in rows}


def luhn(digits):
    values = [int(c) for c in digits[::-1]]
    return sum(v if k % 2 == 0 else v * 2 - 9 * (v > 4) for k, v in enumerate(values)) % 10 == 0


def base_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_spans_match_plain_search(spark):
    """All numbers and addresses are made up for the test."""
    rng = random.Random(6)
    bits = ["4111 1111 1111 1111", "4111111111111111", "a.b@c.de", "x@y", "a@b.c_d@e.fr", "1.2.3.4", "300.1.2.3.4", "1.2.3.4.5.6.7.8", "+1 (555) 010-9999",
            "+12", "é🙂", " ", "  ", "-", ".", "7", "12 34", "@", "+", "word", "\n", "007.08.9.255", "10.0.0.1", "0.0.0.0", "1.00.2.3"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "1 " * 20_000, "9" * 30_000, "a" * 30_000 + "@b.c", "." * 5000]
    found = personal_data.find_personal_data(frame(spark, list(enumerate(texts)))).collect()
    for r in found:
        got = [(s.kind, s.start, s.end) for s in r.spans if s.kind in personal_data.BASE_KINDS]
        assert got == list(base_spans(texts[r.doc_id])), texts[r.doc_id]
    more = frame(spark, [(1, "IBAN DE89 3704 0044 0532 0130 00"), (2, "IBAN DE88 3704 0044 0532 0130 00"), (3, "my ssn 078-05-1120"), (4, "078-05-1120")])
    assert {r.doc_id: [s.kind for s in r.spans if s.kind in ("iban", "national_id")] for r in personal_data.find_personal_data(more).collect()} == {
        1: ["iban"], 2: [], 3: ["national_id"], 4: [],
    }


def test_account_numbers_end_before_what_follows(spark):
    """The account numbers are published examples; the texts are made up for the test."""
    german, british = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"
    ends = ["", " Please pay", " BIC COBADEFF", " 12 EUR", f" {british}", "."]
    rows = [(k, f"IBAN {german}{end}") for k, end in enumerate(ends)] + [(10, f"REF: AB12 CODE NUMBER {german} OK"), (11, f"IBAN {german}7")]
    found = {r.doc_id: [text[s.start : s.end] for s in r.spans if s.kind == "iban"]
             for r in personal_data.find_personal_data(frame(spark, rows)).collect() for text in [dict(rows)[r.doc_id]]}
    assert found == {0: [german], 1: [german], 2: [german], 3: [german], 4: [german, british], 5: [german], 10: [german], 11: []}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, a third of it junk and a third with insults, with labels for most rows."""
    rng = random.Random(11)
    plain = ["tree", "river", "stone", "cloud", "light", "road", "house", "wind", "and", "the", "of"]
    docs, labels = [], []
    for k in range(600):
        w = [rng.choice(plain) + rng.choice(["", "s", "ing", "er"]) for _ in range(rng.randrange(30, 90))]
        if k % 3 == 0:
            w = [x.upper() + "!!" for x in w]
        if k % 3 == 1:
            w[5:5] = rng.sample(["fool", "scoundrel", "dunce"], rng.randrange(1, 4))
        docs.append((k, " ".join(w)))
        if k % 7:
            labels.append((k, int(k % 3 != 0), int(k % 3 == 1)))
    docs += [(900, None), (901, "")]
    return frame(spark, docs), spark.createDataFrame([*labels, (902, None, None)], "doc_id long, quality int, toxic int")


def test_quality_rules_on_held_out_rows(labelled):
    docs, labels = labelled
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)
    assert np.mean([r.predicted == (r.doc_id % 3 != 0) for r in held]) > 0.97
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).where("score is null").count() == 0


def test_severity_grows_with_insults(labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    unseen = [k for k in range(0, 600, 7)]
    assert np.mean([scored[k].toxic == (k % 3 == 1) for k in unseen]) > 0.97
    assert list(model.thresholds) == sorted(model.thresholds)
    assert model.exceeds("fool scoundrel dunce")[-1] > model.exceeds("fool")[-1]
    assert not scored[900].toxic and not scored[901].toxic
    assert toxicity.fit_toxicity(docs, labels.limit(0)).exceeds("fool") == [1 / (1 + math.exp(50))]


def test_language_model_scores(spark):
    rng = random.Random(3)
    parts = ["ka", "lo", "mi", "ne", "ru", "shi"]
    word = lambda: "".join(rng.choices(parts, k=rng.randrange(1, 5)))
    rows = [(k, " ".join(word() for _ in range(rng.randrange(5, 200)))) for k in range(400)]
    rows += [(2000, rows[0][1][::-1])]
    rows += [(1000, None), (1001, ""), (1002, "Ünseen \n KA ka"), (7, "ka lo"), (1003, " ".join(word() for _ in range(5000)))]
    got = language_model.score_texts(frame(spark, rows)).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = collections.Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(
        (i, held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
         round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(t)), 6))
        for i, t in rows
    )
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    score = {r.doc_id: r.score for r in got}
    assert all(s < 0 for s in score.values())
    assert score[0] > score[2000] + 100  # the same letters backwards are far less likely
    assert language_model.score_texts(frame(spark, [])).count() == 0


def slow_suffix_score(training, texts):
    """Scores by a suffix tree held in dictionaries."""
    line = lambda t: b"\n" * 5 + b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n"
    after = collections.defaultdict(collections.Counter)
    for x in map(line, training):
        for at in range(5, len(x)):
            for size in range(6):
                after[x[at - size : at]][x[at]] += 1
    smooth = lambda own, symbol, lower: (own[symbol] + len(own) * lower) / (own.total() + len(own))

    @functools.cache
    def probability(context, symbol):
        lower = probability(context[1:], symbol) if context else 1 / 256
        return smooth(after[context], symbol, lower) if kept(context) else lower

    @functools.cache
    def kept(context):
        own = after.get(context, {})
        if not context or not own:
            return not context
        gain = 0
        for symbol, n in own.items():
            lower = probability(context[1:], symbol)
            gain += n * math.log(smooth(own, symbol, lower) / lower)
        return own.total() >= 2 and gain >= language_model.MIN_GAIN

    return [sum(math.log10(probability(x[at - 5 : at], x[at])) for at in range(5, len(x))) for x in map(line, texts)]


def test_suffix_tree_scores_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 4000)
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(["Kalo", "mine", "ruka", "é", "lomi", "shi"], k=rng.randrange(60)))) for k in range(150)] + [(200, None), (201, "zz ka")]
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows)).collect()}
    want = slow_suffix_score([t for i, t in rows if not got[i].held_out], [t for _, t in rows])
    assert [got[i].score for i, _ in rows] == pytest.approx(want)


def test_suffix_tree_distributions_sum_to_one_and_rare_contexts_stay(spark):
    """A context keeps its own distribution however large the rest of the corpus is."""
    pack = lambda context, symbol: int.from_bytes(context + bytes([symbol]), "big")
    counts = {(b"abcde", ord("x")): 200, (b"vwcde", ord("y")): 10**9, (b"vwcde", ord("x")): 10**6, (b"bbbbb", ord("z")): 1}
    rows = [(pack(c, s), counts.get((c, s), 0)) for c in (b"abcde", b"vwcde", b"bbbbb") for s in range(256)]
    got = {r.gram: 10**r.log_prob for r in language_model.gram_probabilities(spark.createDataFrame(rows, "gram long, n long")).collect()}
    for context in (b"abcde", b"vwcde", b"bbbbb"):
        assert sum(got[pack(context, s)] for s in range(256)) == pytest.approx(1)
    assert got[pack(b"abcde", ord("x"))] > 0.9


def test_language_model_counts_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(language_model, "ROWS_OUT", 50)
    texts = [f"the {n % 7} quick foxes of {n % 13}" for n in range(400)]
    batches = [pd.DataFrame({"text": texts[i:i + 40], "held_out": [n % 5 == 0 for n in range(40)], "bucket": 3}) for i in range(0, 400, 40)]
    parts = list(language_model._count_uses(iter(batches)))
    assert max(map(len, parts)) <= 50
    found = pd.concat(parts)
    assert (found["bucket"] == 3).all() and not found.duplicated(["word", "gram"]).any()
    trained = [t for n, t in enumerate(texts) if n % 5]
    counted = collections.Counter(w for t in trained for w in language_model.words_of(t))
    words = found[found["gram"] < 0]
    assert {w: n for w, n in zip(words["word"], words["n"]) if n} == counted
    symbols = [len(language_model.symbols(language_model.words_of(t))) - language_model.DEPTH for t in trained]
    assert found[found["gram"] >= 0]["n"].sum() == sum(symbols)

    counts, text = language_model._GramCounts(), pd.Series([" ".join(map(str, range(5000)))])
    for _ in range(30):
        counts.add(text)
    held = sum(map(len, counts.grams))
    assert held <= 3 * len(counts.total()[0]) and counts.total()[1].min() == 30
