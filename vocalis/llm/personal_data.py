"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Everything is a column expression. A pattern's matches and the pieces between them give exact
positions, counted in code points. The patterns are written so that a match can only start where
a greedy search from the left would start it and never backtracks, which keeps very long runs of
digits or letters linear.

Kinds ``email, ip, card, phone`` are reported whenever they validate. ``iban`` needs its mod-97
checksum and ``national_id`` has none, so these also need a score of at least ``MIN_SCORE``,
which words nearby raise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalis.llm.tables import read_table, texts, with_id

MIN_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

BASE_KINDS = ("email", "ip", "card", "phone")

# Length of an IBAN without spaces -> countries.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_SIZED_IBAN = "(?:" + "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
# The country's length ends an IBAN before capitals or digits that follow it. Any other code runs on, up to such an IBAN.
IBAN = (
    rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_SIZED_IBAN}"
    rf"|[A-Z]{{2}}[0-9]{{2}}(?:(?!\x20{_SIZED_IBAN})\x20?[A-Z0-9]){{11,30}}+(?![A-Za-z0-9]))"
)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float  # without any context
    context: str  # words that raise the score when they stand just before the span


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, r"mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.7, r"\bip\b|address|host|server"),
    Kind(
        "card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])", 0.8,
        r"card|visa|credit|karte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|call|tel|mobil"),
    Kind("iban", IBAN, 0.7, r"iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.4, r"ssn|social security|national id|tax id"),
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an IBAN without spaces passes its mod-97 check."""
    moved = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))
    step = lambda rest, c: F.when(F.ascii(c) < 58, (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return found.rlike(rf"^(?:{part}\.){{3}}{part}$")
    if kind == "card":
        return luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    if kind == "iban":
        return mod97(F.replace(found, F.lit(" ")))
    return F.lit(True)


def _spans(kind: Kind, found: Column, between: Column) -> Column:
    """``array<struct<kind, start, end, score>>`` of a pattern's valid matches."""
    none = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    placed = F.aggregate(
        F.arrays_zip(found.alias("hit"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), done["spans"]).otherwise(
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(x["gap"])).alias("start"),
                            (done["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                            x["hit"].alias("text"),
                            F.lower(F.right(x["gap"], F.lit(CONTEXT_CHARS))).alias("before"),
                        )
                    ),
                )
            ).alias("spans"),
        ),
    )["spans"]
    scored = F.transform(
        F.filter(placed, lambda s: _valid(kind.name, s["text"])),
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            (F.lit(kind.score) + F.when(s["before"].rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    return scored if kind.name in BASE_KINDS else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans``: every span with kind, start, end (exclusive) and score, one row per row.

    Spans come by kind, in the order of ``KINDS``, then by start. Null and empty texts have none.
    """
    rows = texts(docs, id_col, text_col)
    rows = rows.select("id", "text", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS])
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = [
        F.when(F.size(k.name) == 0, empty).otherwise(_spans(k, F.col(k.name), F.split("text", k.pattern, -1))) for k in KINDS
    ]
    return with_id(rows.select("id", F.concat(*spans).alias("spans")), id_col)


def personal_data_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Counts per kind and the positions of all personal data in every document."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
