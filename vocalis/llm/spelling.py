"""Spelling variants: frequent words one letter apart, grouped under their commonest form.

The words form a trie whose levels lie ``STEP`` letters apart, kept as a distributed edge table. A
search state is (word, position, node, edits). Without an edit, a word's states are just its own
prefixes. One join lets every such state change or add one letter: the edge table answers which
letters at this node lead on to the letters that must follow, up to the next level. After its edit
a state has to match to the end, so the frontier moves down level by level, each time joined with
that level's edges, and shrinks. States that reach the end of a word are its neighbours. A dropped
letter is an added one seen from the other word.

Keys are 64-bit hashes of prefix and letters. A collision can only let a wrong state live on, and
the last join compares the words themselves.

Spark takes exploded and compressed tables for far smaller than they are, so all joins ask for a merge;
broadcasts would bring words and states into the driver's memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocalis.llm.tables import stored
from vocalis.session import ship_package

MIN_CHARS = 5
MIN_COUNT = 3
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 2
STEP = 4
LOOKAHEAD = 3
# Longer words are compared by halves, which bounds the trie's depth.
TRIE_CHARS = 64
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

# Letters are a-z and U+00C0 to U+00FF, which UTF-8 writes as C3 and one more byte.
_OTHER_SCRIPTS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 0x80 <= c <= 0xC3 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of Latin letters in UTF-8, with A-Z lower-cased and other letters as they are."""
    return _OTHER_SCRIPTS.sub(b" ", text.encode()).translate(_LETTERS).split()


def frequent_words(docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: all words of at least ``min_chars`` letters that occur ``min_count`` times or more."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.record_batch({"word": pa.array(list(seen), pa.binary()).cast(pa.string()), "n": pa.array(seen.values(), pa.int64())})
            seen.clear()
            return words

        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(letter_runs(text))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    parts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text")).mapInArrow(count, "word string, n long")
    return parts.where(F.length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(word: Column, start: Column | int, length: Column | int) -> Column:
    """Letters from 0-based ``start`` on, blanks behind the end of the word."""
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.rpad(F.substring(word, as_column(start) + 1, as_column(length)), as_column(length), " ")


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of ``words(word)`` one letter apart; ``b`` has the letter more, or the later one."""
    word, at = F.col("word"), F.col("at")
    prefix = F.substring(word, F.lit(1), at)
    # An edited letter is followed by LOOKAHEAD letters or more, up to a level of the trie.
    ahead = LOOKAHEAD + F.pmod(-(at + 1 + LOOKAHEAD), F.lit(STEP))
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).withColumn("ahead", ahead)

    letters = (
        places.where(at < F.length("word"))
        .select(F.xxhash64(prefix, _part(word, at + 1, F.col("ahead"))).alias("key"), F.substring(word, at + 1, F.lit(1)).alias("letter"))
        .groupBy("key").agg(F.collect_set("letter").alias("letters"))
    )
    edits = F.array(
        F.struct(F.lit(True).alias("changed"), F.xxhash64(prefix, _part(word, at + 1, F.col("ahead"))).alias("key")),
        F.struct(F.lit(False).alias("changed"), F.xxhash64(prefix, _part(word, at, F.col("ahead"))).alias("key")),
    )
    edited = (
        places.select("word", "at", "ahead", F.inline(edits)).where(~F.col("changed") | (at < F.length("word")))
        .join(letters.hint("merge"), "key")
        .select("word", "at", "ahead", "changed", F.explode("letters").alias("letter"))
        .where(~F.col("changed") | (F.col("letter") > F.substring(word, at + 1, F.lit(1))))
    )
    rest = F.expr("substring(word, at + if(changed, 2, 1))")
    frontier = stored(
        edited.select(
            F.col("word").alias("a"), F.concat(prefix, "letter", rest).alias("b"), (at + 1 + F.col("ahead")).alias("depth")
        ).distinct(),
        "spelling-frontier",
    )
    edges = stored(
        words.select("word", F.explode(F.sequence(F.lit(0), F.length("word"), F.lit(STEP))).alias("depth"))
        .select("depth", F.xxhash64(F.substring("word", F.lit(1), F.col("depth")), _part(word, F.col("depth"), STEP)).alias("key"))
        .distinct(),
        "spelling-edges",
    )
    ended = F.length("b") < F.col("depth")
    found = frontier.where(ended).select("a", "b")
    deepest = words.agg(F.max(F.length("word"))).first()[0] or 0
    reached = None
    for depth in range(STEP, deepest + 1, STEP):
        arriving = frontier.where((F.col("depth") == depth) & ~ended).select("a", "b")
        states = arriving if reached is None else reached.unionByName(arriving)
        step = states.withColumn("key", F.xxhash64(F.substring("b", 1, depth), _part(F.col("b"), depth, STEP)))
        known = edges.where(F.col("depth") == depth).select("key").hint("merge")
        matched = stored(step.join(known, "key", "left_semi").select("a", "b"), "spelling-frontier")
        at_end = F.length("b") < depth + STEP
        found = found.unionByName(matched.where(at_end))
        reached = matched.where(~at_end)
    return found.distinct()


def _long_neighbours(words: DataFrame, longer_than: int) -> DataFrame:
    """Such pairs with a word longer than ``longer_than``: they share the first or the last half of their letters."""
    half = F.floor(F.col("m") / 2).cast("int")
    keys = words.where(F.length("word") >= longer_than).select(
        "word", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    ).select(
        "word", "m", F.explode(F.array(F.xxhash64(F.lit("head"), F.substring("word", F.lit(1), half)),
                                       F.xxhash64(F.lit("tail"), F.substring("word", -half, half)))).alias("key"),
    )
    a, b = keys.withColumnRenamed("word", "a"), keys.withColumnRenamed("word", "b")
    in_order = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    return (
        a.join(b.hint("merge"), ["m", "key"]).where(in_order & (F.length("b") > longer_than)).select("a", "b").distinct()
        .where(F.levenshtein("a", "b", 1) == 1)
    )


def near_words(words: DataFrame, trie_chars: int = TRIE_CHARS) -> DataFrame:
    """``word, near, near_n``: both directions of every pair of ``words(word, n)`` one letter apart."""
    pairs = _trie_neighbours(words.where(F.length("word") <= trie_chars).select("word")).unionByName(_long_neighbours(words, trie_chars))
    pairs = pairs.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")).hint("merge"), "b")
    pairs = pairs.join(words.select(F.col("word").alias("a"), F.col("n").alias("a_n")).hint("merge"), "a")
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each chain of ``forms(word, form)`` ends, its known part doubling every round."""
    chains = forms.select("word", F.col("form").alias("root"))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if chains.where("next is not null").isEmpty():
            return chains.select("word", "root")
        chains = chains.select("word", "root")


def group_variants(
    docs: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, trie_chars: int = TRIE_CHARS
) -> DataFrame:
    """One row per frequent word: ``word, form, root, n, n_near, form_n``.

    ``n_near`` counts the frequent words one letter apart. ``form`` is the most frequent of them, the
    first in code-point order of equals, if it occurs at least twice as often as the word, and
    ``form_n`` its count; both are null otherwise. ``root`` ends the chain of forms, the word itself if
    it has none. Null and empty texts have no words, and repeated rows count each time.
    """
    words = stored(frequent_words(docs, text_col, min_chars, min_count), "spelling-words")
    best = (
        near_words(words, trie_chars).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    )
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    judged = stored(
        words.join(best.hint("merge"), "word", "left").select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
