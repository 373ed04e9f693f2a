"""Ordered scans per key that do not put a whole key in one task.

Operators such as silence detection, version changes, event frames and gap
fill need the previous or next row of the same key in time order.  A plain
``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of all rows would become a single giant task.  These helpers
partition by ``(key, chunk)`` instead, where ``chunk`` is a coarse time
bucket, and stitch the chunk borders together with a second, tiny window
over one summary row per ``(key, chunk)``.  The result equals the
unpartitioned scan for any chunk width; the width only bounds task size.

This is the classic two-level parallel prefix scan: the per-chunk pass is
distributed, and only the chunk summaries are scanned sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _with_chunk(df: DataFrame, chunk: Column | str) -> DataFrame:
    c = F.col(chunk) if isinstance(chunk, str) else chunk
    return df.withColumn(_CHUNK, c)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column | str,
                 next_cols: Sequence[str] = (), prev_cols: Sequence[str] = (),
                 carry_cols: Sequence[str] = ()) -> DataFrame:
    """Neighbour values and carried values per key in one chunked pass.

    Adds ``next_<c>`` (column ``c`` of the following row of the key) for
    ``next_cols``, ``prev_<c>`` (of the preceding row) for ``prev_cols`` and
    ``carry_<c>`` (the last non-null ``c`` at or before the row) for
    ``carry_cols``.  Rows are ordered by ``order`` within each key; ``chunk``
    must never decrease along that order (a coarse time bucket).

    One window pass over ``(key, chunk)`` computes the in-chunk answers and a
    one-row summary per chunk (first row, last row, closing carried value);
    a small window over the summaries carries them across chunk borders, and
    one join brings them back.  The join's large side is already clustered
    and sorted by ``(key, chunk)``, so only the summaries move.
    """
    keys, order = list(keys), list(order)
    d = _with_chunk(df, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = []
    if next_cols:
        cols.append(F.lead(F.lit(True)).over(w).alias("_has_next"))
    if prev_cols:
        cols.append(F.lag(F.lit(True)).over(w).alias("_has_prev"))
    for c in next_cols:
        cols += [F.lead(c).over(w).alias(f"_in_next_{c}"), F.first(c).over(whole).alias(f"_first_{c}")]
    for c in prev_cols:
        cols += [F.lag(c).over(w).alias(f"_in_prev_{c}"), F.last(c).over(whole).alias(f"_last_{c}")]
    for c in carry_cols:
        cols += [F.last(c, ignorenulls=True).over(running).alias(f"_in_carry_{c}"),
                 F.last(c, ignorenulls=True).over(whole).alias(f"_close_{c}")]
    d = d.select("*", *cols)
    # One summary row per (key, chunk); the input is already clustered that
    # way by the window, so this aggregate adds no exchange.
    summary_cols = ([f"_first_{c}" for c in next_cols] + [f"_last_{c}" for c in prev_cols]
                    + [f"_close_{c}" for c in carry_cols])
    summary = d.groupBy(*keys, _CHUNK).agg(*[F.first(c).alias(c) for c in summary_cols])
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    stitched = summary.select(
        *keys, _CHUNK,
        *[F.lead(f"_first_{c}").over(wc).alias(f"_x_next_{c}") for c in next_cols],
        *[F.lag(f"_last_{c}").over(wc).alias(f"_x_prev_{c}") for c in prev_cols],
        *[F.last(f"_close_{c}", ignorenulls=True).over(before).alias(f"_x_carry_{c}") for c in carry_cols])
    out = d.join(stitched, on=[*keys, _CHUNK], how="left")
    return out.select(
        *df.columns,
        *[F.when(F.col("_has_next"), F.col(f"_in_next_{c}")).otherwise(F.col(f"_x_next_{c}"))
          .alias(f"next_{c}") for c in next_cols],
        *[F.when(F.col("_has_prev"), F.col(f"_in_prev_{c}")).otherwise(F.col(f"_x_prev_{c}"))
          .alias(f"prev_{c}") for c in prev_cols],
        *[F.coalesce(F.col(f"_in_carry_{c}"), F.col(f"_x_carry_{c}")).alias(f"carry_{c}")
          for c in carry_cols])


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column | str,
                   cols: Sequence[str], direction: str = "next",
                   prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><c>``: column ``c`` of the next (or previous) row of the key."""
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    out = ordered_scan(df, keys, order, chunk, next_cols=cols if direction == "next" else (),
                       prev_cols=cols if direction == "prev" else ())
    return out.withColumnsRenamed({f"{direction}_{c}": f"{prefix}{c}" for c in cols})


def with_carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       chunk: Column | str, col: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null value of ``col`` at or before each row."""
    return ordered_scan(df, keys, order, chunk, carry_cols=[col]).withColumnRenamed(f"carry_{col}", out)


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int, chunk: Column | str,
               order: Sequence[str] = (), out: str = "frame_start") -> DataFrame:
    """Add ``out``: the start of the row's session per key, where a session
    ends after a pause longer than ``gap_us`` microseconds.

    One chunked pass: inside a chunk the lag and the running latest session
    start are window functions; the chunk summary (first and last time, the
    latest start after its first row) is all the border needs, so a small
    window over summaries decides whether a chunk's first row starts a
    session and which start carries in, and one join brings that back.
    """
    keys = list(keys)
    order_cols = [ts, *order]
    d = _with_chunk(df, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t_us = F.unix_micros(F.col(ts))
    d = d.select("*", F.row_number().over(w).alias("_rn"), F.lag(t_us).over(w).alias("_prev_us"))
    inner_new = (F.col("_rn") > 1) & (t_us - F.col("_prev_us") > F.lit(gap_us))
    d = d.withColumn("_inner_start", F.max(F.when(inner_new, t_us)).over(running))
    summary = d.groupBy(*keys, _CHUNK).agg(F.min(t_us).alias("_first"), F.max(t_us).alias("_last"),
                                           F.max("_inner_start").alias("_chunk_inner"))
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    prev_last = F.lag("_last").over(wc)
    first_new = prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_us))
    s = summary.select(*keys, _CHUNK, "_first", "_chunk_inner", first_new.alias("_first_new"))
    s = s.withColumn("_chunk_last_start",
                     F.coalesce("_chunk_inner", F.when(F.col("_first_new"), F.col("_first"))))
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    s = s.select(*keys, _CHUNK, "_first", "_first_new",
                 F.last("_chunk_last_start", ignorenulls=True).over(before).alias("_carry_in"))
    res = d.join(s, on=[*keys, _CHUNK], how="left")
    start_us = F.coalesce(F.col("_inner_start"), F.when(F.col("_first_new"), F.col("_first")),
                          F.col("_carry_in"))
    return res.select(*df.columns, F.timestamp_micros(start_us).alias(out))
