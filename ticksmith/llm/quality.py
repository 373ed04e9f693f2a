"""Quality rules whose thresholds follow the documents themselves.

Each document gets a few shares (symbols, repeated lines, passages and words,
word length).  Mergeable quantile sketches of them, one per language and source,
give a fence far outside the middle half of that group; sources with few
documents use the merged sketch of their language.  A document beyond any fence
is rejected.  Texts that are too short or mostly repeated are rejected first,
and they don't shape the sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, stored, whole_text

SPACES = "\\x20\\x09-\\x0D"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# For each share: the least width of its group's middle half that is assumed, so
# that a group of near-equal documents doesn't reject small differences.
SHARES = {"symbol_share": 0.02, "repeated_line_share": 0.08, "repeated_word_share": 0.08, "stutter_share": 0.03,
          "mean_word_length": 1.0}
FENCE_WIDTHS = 3.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where body uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside windows of ``window`` words that a text has at least twice.

    Windows are compared by 64-bit hashes.
    """
    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.when(i == 0, F.lit(window)).otherwise(
            F.least(F.lit(window), p - F.get(positions, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (x.h == F.coalesce(F.get(ordered, i - 1).h, F.bitwise_not(x.h)))
                        | (x.h == F.coalesce(F.get(ordered, i + 1).h, F.bitwise_not(x.h))))
        return let(F.sort_array(F.transform(same, lambda x: x.i)), covered)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeats))

    def windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(word_hashes, i, window)))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as ``row`` beside their counts (``m``); a missing text has no words."""
    body = whole_text(text)
    trimmed = F.regexp_replace(body, f"^[{SPACES}]+", "")
    rows = docs.select(F.struct("*").alias("row"), F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACES}]+")).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"))
    # A text that ends in a space splits into one empty last word.
    rows = rows.withColumn("words", F.when(F.try_element_at("words", F.lit(-1)) == "", F.slice(
        "words", 1, F.greatest(F.size("words") - 1, F.lit(0)))).otherwise(F.col("words")))
    return rows.select(
        "row", F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            let(F.col("words"), lambda words: F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1)))).cast(
                "long").alias("n_stutter_words"),
            repeated_words(F.col("words")).alias("n_repeat_words")).alias("m"))


def judged(rows: DataFrame, lang: str = "lang", source: str = "source", min_rows: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows, which must be a table.

    Missing languages and sources are groups of their own.  A group without
    ``min_rows`` documents takes the thresholds of its language.
    """
    m = F.col("m")
    rows = rows.select(
        "row", "m", F.col(f"row.{lang}").alias("lang"), F.col(f"row.{source}").alias("source"),
        ((m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)).alias("base_failed"),
        (m.n_symbols / F.greatest(m.word_chars, F.lit(1))).alias("symbol_share"),
        # A few more lines keep one repeated line of a short text from weighing much.
        (m.n_dup_lines / (m.n_lines + 4)).alias("repeated_line_share"),
        (m.n_stutter_words / F.greatest(m.n_words, F.lit(1))).alias("stutter_share"),
        (m.n_repeat_words / F.greatest(m.n_words, F.lit(1))).alias("repeated_word_share"),
        (m.word_chars / F.greatest(m.n_words, F.lit(1))).alias("mean_word_length"))
    by_source = rows.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(share).alias(share) for share in SHARES))
    by_source = stored(by_source, "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(share).alias(f"lang_{share}") for share in SHARES))

    def fences(share: str, least: float) -> list[Column]:
        sketch = F.when(F.col("n") >= min_rows, F.col(share)).otherwise(F.col(f"lang_{share}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE_WIDTHS * F.greatest(high - low, F.lit(least))
        return [F.round(low - reach, 2).alias(f"{share}_min"), F.round(high + reach, 2).alias(f"{share}_max")]

    limits = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *(fence for share, least in SHARES.items() for fence in fences(share, least)))
    # Stored, as sketches may differ a little when they are made again.
    limits = stored(limits, "quality-limits")
    inside = F.lit(True)
    for share in SHARES:
        inside &= F.col(share).between(F.col(f"{share}_min"), F.col(f"{share}_max"))
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                       & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("row", "m", "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(stored(measured(docs), "measured")).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_documents(spark, data_dir, "doc_id", "lang", "source", "text")
    rows = measured(docs).withColumn("row", F.col("row").dropFields("text"))
    return judged(stored(rows, "measured")).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept")
