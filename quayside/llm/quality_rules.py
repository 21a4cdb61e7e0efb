"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a text. The counts behind the ratios (words, symbols,
repeated lines, repeated three-word windows, stop words) are built-in Spark functions,
so a document is judged where it is read: no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

WHITE = "\t\n\u000b\f\r "
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as by at from this be are an or a "
    "der die das und ist von nicht ein eine mit für auf zu im den des auch sich dem "
    "le la les et des du un une en dans que qui pour sur de est au "
    "el los las del y por para con una se su lo no es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes while ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.15),
    Rule("capitals", "n_capitals", "word_chars", high=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.04),
)


def _later(array: str, steps: int) -> Column:
    """The array from ``steps`` places on. Neighbours are met by zipping an array with its
    own rest, never by index, which the optimizer could turn into quadratic work."""
    return F.slice(array, steps + 1, F.greatest(F.size(array), F.lit(1)))


def _measured(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules use."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    docs = docs.select(
        "doc_id",
        "text",
        F.array_remove(F.split(F.translate("text", WHITE, " " * len(WHITE)), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.translate(line, WHITE, "") != "").alias("lines"))
    docs = docs.select("*", F.size("words").alias("size"))
    # Three-word windows as 64-bit hashes. Only a text that repeats one has its windows
    # sorted, which makes equal ones neighbours.
    docs = docs.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashed"))
    docs = docs.select("*", F.transform(
        F.slice(F.arrays_zip(F.col("hashed").alias("a"), _later("hashed", 1).alias("b"), _later("hashed", 2).alias("c")),
                1, F.greatest(F.col("size") - 2, F.lit(0))),
        lambda w: F.xxhash64(w.a, w.b, w.c)).alias("hashes"))
    docs = docs.select("*", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.arrays_zip(F.col("hashes").alias("hash"), F.sequence(F.lit(1), F.size("hashes")).alias("at"))),
    ).alias("windows"))
    docs = docs.select("*", F.coalesce(F.filter(
        F.arrays_zip(F.col("windows").alias("x"), _later("windows", 1).alias("y")),
        lambda p: p.x.hash == p.y.hash), F.array()).alias("equal"))
    docs = docs.select("*", F.array_distinct(F.concat(
        F.transform("equal", lambda p: p.x["at"]), F.transform("equal", lambda p: p.y["at"]))).alias("repeated"))
    return docs.select(
        "doc_id",
        F.col("size").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.concat(
            "repeated", F.transform("repeated", lambda i: i + 1), F.transform("repeated", lambda i: i + 2),
        ))).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)])))
        .cast("long").alias("n_stop_words"),
        (F.length("text") - F.length(F.translate("text", ascii_uppercase, ""))).cast("long").alias("n_capitals"))


def _passes(rule: Rule) -> Column:
    ratio = F.col(rule.numerator) / F.greatest(F.col(rule.denominator), F.lit(1))
    return (ratio >= rule.low) & (ratio <= rule.high)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every document (doc_id, text): its counts, ``base_failed`` (too few words, or
    mostly repeated windows), the names of the rules it breaks, and ``kept``.

    A null text is empty; an empty text has too few words. Each row is judged on its own,
    so repeated rows give repeated results; other columns are ignored.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    broken = F.filter(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]), lambda n: n.isNotNull())
    return (_measured(docs)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), broken.alias("broken_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return apply_rules(read_table(spark, source_dir, "documents"))
