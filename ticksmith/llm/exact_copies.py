"""Exact duplicates, found without shuffling documents that have no copy.

The first pass puts the text hashes of all rows into a Bloom filter of fixed
size and notes which of its bits were set more than once.  The second pass looks
every row up there.  Only rows whose bits were all set again are grouped by
their hash; all others are known to be single and pass straight through.

Texts are equal when they are identical after lower-casing A to Z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.tables import read_documents, stored, whole_text

# 2**27 bits take 16 MB.  With far more documents than a tenth of that, more
# rows are grouped than need be, and results stay the same.
FILTER_BITS = 27


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: str = "text") -> Column:
    """SHA-256 of the normalised text, in hexadecimal."""
    return F.sha2(ascii_lower(whole_text(text)), 256)


def _probes(key: Column, bits: int) -> list[Column]:
    hashed = F.xxhash64(key)
    return [F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit((1 << bits) - 1)) for shift in (0, 64 - bits)]


def _word(bit: Column) -> Column:
    return F.shiftright(bit, 6)


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))


def repeated_bits(rows: DataFrame, key: str = "key", bits: int = FILTER_BITS) -> DataFrame:
    """Bits of the Bloom filter that more than one row has set: (word, repeated).

    The table has 2**(bits - 6) rows of two numbers at most.  A word whose bits
    can't be told apart by their parity counts as repeated whole.
    """
    bit = F.explode(F.array(*_probes(F.col(key), bits))).alias("bit")
    words = rows.select(bit).groupBy(_word(F.col("bit")).alias("word")).agg(
        F.count("*").alias("n"), F.bit_or(_mask(F.col("bit"))).alias("any"),
        F.bit_xor(_mask(F.col("bit"))).alias("odd"))
    even = F.col("any").bitwiseAND(F.bitwise_not("odd"))
    extra = F.col("n") - F.bit_count("any")
    return words.select("word", F.when(extra == F.bit_count(even), even).otherwise(F.col("any")).alias("repeated")).where(
        "repeated != 0")


def flagged(rows: DataFrame, filter_words: DataFrame, key: str = "key", bits: int = FILTER_BITS) -> DataFrame:
    """Add ``maybe_copied``: false for rows that certainly have no copy."""
    maybe = F.lit(True)
    columns = rows.columns
    for i, probe in enumerate(_probes(F.col(key), bits)):
        # Bounded by the size of the filter.
        words = F.broadcast(filter_words.select(F.col("word").alias(f"word{i}"), F.col("repeated").alias(f"repeated{i}")))
        rows = rows.join(words, _word(probe) == F.col(f"word{i}"), "left")
        maybe &= F.coalesce(F.col(f"repeated{i}").bitwiseAND(_mask(probe)) != 0, F.lit(False))
    return rows.select(*columns, maybe.alias("maybe_copied"))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its group of equal texts and the row that stays, the one with the largest id.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.  Missing texts
    count as empty, and so as equal.  Of rows that repeat an id, one stays.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("key"),
                              F.monotonically_increasing_id().alias("nth")), "text-keys")
    rows = flagged(rows, repeated_bits(rows))
    groups = rows.where("maybe_copied").groupBy(F.col("key").alias("group_key")).agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "nth")).alias("keep"))
    grouped = rows.where("maybe_copied").join(groups, F.col("key") == F.col("group_key")).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("keep.nth") == F.col("nth")).alias("kept"),
        F.col("key").alias("text_sha256"))
    single = rows.where("not maybe_copied").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.col("key").alias("text_sha256"))
    return single.unionByName(grouped)


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with its own columns; only possible copies move."""
    rows = docs.select(F.struct("*").alias("row"), text_key(text).alias("key"))
    rows = flagged(rows, repeated_bits(rows))
    kept = rows.where("maybe_copied").groupBy("key").agg(F.max_by("row", F.struct(
        f"row.{doc_id}", F.xxhash64("row"))).alias("row"))
    return rows.where("not maybe_copied").select("row.*").unionByName(kept.select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exact copies among all documents."""
    return copy_groups(read_documents(spark, data_dir, "doc_id", "text"))
