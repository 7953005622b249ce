"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression over the whole text, so the
filter runs inside the JVM without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents

#: Characters that separate words, as written inside a regular expression's brackets.
BLANKS = " \\t-\\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "ist", "nicht", "ein", "eine",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "dans",
    "el", "y", "los", "se", "del", "las", "por", "con", "no", "una", "al",
]

#: measure, least, most: a text is kept if every measure lies within its bounds (None: no bound).
THRESHOLDS = [
    ("n_words", 50, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.3),
    ("repeated_word_share", None, 0.5),
]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the thresholds and their ratios are made of.

    Windows of three words are compared by their hashes, of which at least 40 bits count
    in texts of up to 16 million words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, f"[{BLANKS}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id", "words", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # A window's number is its hash with the lowest bits replaced by its position: sorted, equal windows lie
    # side by side, and the low bits give the position back.  ``high`` masks the bits of the hash.
    kept = [c for c in counted.columns if c != "words"]
    masked = counted.select("*", F.expr("shiftleft(-1L, length(bin(n_words)))").alias("high"))
    numbered = masked.select(*kept, "high", F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (w, i) -> (xxhash64(w, get(words, i + 1), get(words, i + 2)) & high) | i))""").alias("windows"))
    repeated = numbered.select(*kept, F.expr("""
        sort_array(transform(
            filter(windows, (x, k) -> (x ^ get(windows, k + 1)) & high = 0 OR (x ^ get(windows, k - 1)) & high = 0),
            x -> x & ~high))""").alias("places"))
    # A repeated window covers three words, or as many as lie before the next repeated window.
    return repeated.select(*kept, F.expr("""
        aggregate(transform(places, (p, k) -> least(3L, coalesce(get(places, k + 1) - p, 3L))),
                  0L, (a, b) -> a + b)""").alias("n_repeat_words"))


def verdict(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """The threshold table as one boolean expression over the columns of ``measured``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
    }
    kept = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            kept &= measures[name] >= least
        if most is not None:
            kept &= measures[name] <= most
    return kept


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    NULL and empty texts have no words and fail; repeated rows are judged each;
    an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(THRESHOLDS)).alias("kept"))
