"""Tables that a stream extends by closed windows, with the batch operators.

Each micro-batch adds the points that arrive in time to a small state table and
appends the results of the windows that nothing can change any more.  A point is
late, and dropped, if its time lies more than a delay behind the greatest time
that arrived before it.  As the state holds only open windows and what later ones
need, its size doesn't grow with the stream.  All writes are whole commits, so a
batch that is repeated after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.functions.time import parse_iso_local, to_micros, ts_literal, width_micros
from ticksmith.operators.gapfill import fill_limit, gap_fill
from ticksmith.operators.indicators import resolve_metrics
from ticksmith.operators.lateness import arrival_lag
from ticksmith.plans.market import BAR_WIDTH_S, LOOKBACK_S, SERIES
from ticksmith.plans.market_metrics import BAR_METRICS, TRADE_SERIES, metric_rows
from ticksmith.sinks.commits import commit, read_commits
from ticksmith.sources.market import FEED_ZONE, trade_payloads

PROGRESS = "step bigint, part string, seen bigint, closed bigint"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class WindowTable:
    """A result table under ``path``, its open points and its progress.

    ``points`` turns a micro-batch into points with ``ts`` and ``arrival``;
    ``results`` gives the rows of all windows of some points before a time, with
    their own time in ``result_ts``; ``context`` picks the points before a time that
    later windows need.  Times are microseconds.  With ``id_col``, points of a
    message that came before are left out.
    """

    path: str
    point_schema: str
    points: Callable[[DataFrame], DataFrame]
    results: Callable[[DataFrame, int], DataFrame]
    context: Callable[[DataFrame, int], DataFrame]
    delay_s: float
    width_s: float = BAR_WIDTH_S
    result_ts: str = "window_start"
    id_col: str | None = None

    def _progress(self, spark: SparkSession) -> DataFrame:
        return read_commits(spark, f"{self.path}/progress", PROGRESS)

    def _append(self, points: DataFrame, part: str, last: Row | None, until: int | None = None) -> None:
        """Keep ``points`` as the state, and append the windows that close."""
        spark, width = points.sparkSession, width_micros(self.width_s)
        commit(points, f"{self.path}/open", part)
        points = read_commits(spark, f"{self.path}/open", self.point_schema, [part])
        seen = points.agg(F.max(F.unix_micros("ts"))).first()[0]
        seen = max((s for s in (seen, last and last.seen) if s is not None), default=None)
        if seen is None:
            return
        closed = until if until is not None else (seen - width_micros(self.delay_s)) // width * width
        if last:
            closed = max(closed, last.closed)
        rows = self.results(points, closed).where(F.unix_micros(self.result_ts) < closed)
        if last:
            rows = rows.where(F.unix_micros(self.result_ts) >= last.closed)
        commit(rows, f"{self.path}/rows", part)
        step = (last.step + 1 if last else 0, part, seen, closed)
        commit(spark.createDataFrame([step], PROGRESS).coalesce(1), f"{self.path}/progress", part)

    def _open(self, spark: SparkSession, last: Row) -> DataFrame:
        points = read_commits(spark, f"{self.path}/open", self.point_schema, [last.part])
        now = F.unix_micros("ts") >= last.closed
        return points.where(now).unionByName(self.context(points.where(~now), last.closed))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; one that was taken in before changes nothing."""
        spark, part = batch.sparkSession, f"batch-{batch_id}"
        progress = self._progress(spark)
        if not progress.where(F.col("part") == part).isEmpty():
            return
        last = progress.orderBy(F.desc("step")).first()
        points = self.points(batch)
        new = arrival_lag(points, "ts", "arrival", last and last.seen).where(
            F.col("lag_us") <= width_micros(self.delay_s)).drop("lag_us")
        if last:
            old = self._open(spark, last)
            new = new.where(F.unix_micros("ts") >= last.closed)
            if self.id_col:
                new = new.join(old.select(self.id_col).distinct(), self.id_col, "left_anti")
            new = old.unionByName(new)
        self._append(new, part, last)

    def close(self, spark: SparkSession, until: str | datetime | None = None) -> None:
        """At the end of the input: close all windows with points, or all up to a time."""
        last = self._progress(spark).orderBy(F.desc("step")).first()
        if last:
            width = width_micros(self.width_s)
            end = max((last.seen // width + 1) * width, to_micros(until) if until else last.closed)
            self._append(self._open(spark, last), f"end-{end}", last, end)

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows of all closed windows."""
        return read_commits(spark, f"{self.path}/rows", schema)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all that a stream holds now, from where ``checkpoint`` left off."""
        return stream.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ------------------------------------------------------- market indicators

MARKET_METRICS = ("exponential_moving_average", "bollinger_bands_sma", "bollinger_bands_ema", "log_return", "vwap")
MARKET_COLUMNS = ["exponential_moving_average", "bb_middle_band_sma", "bb_upper_band_sma", "bb_bottom_band_sma",
                  "bb_upper_band_ema", "bb_bottom_band_ema", "log_rtn", "vwap"]
TRADE_POINTS = ("message_id bigint, major_key string, minor_key string, ts timestamp, value double, volume double, "
                "arrival timestamp")
MARKET_SCHEMA = "major_key string, window_start timestamp, " + ", ".join(f"{c} double" for c in MARKET_COLUMNS)


def received_trade_prices(messages: DataFrame) -> DataFrame:
    """Trade price points with the time of receipt as ``arrival``; repeated messages count once."""
    trades, _ = trade_payloads(messages.dropDuplicates(["message_id"]))
    trade = F.col("_p.tradeSummary")
    return trades.select(
        F.col("_id").alias("message_id"), F.col("_p.instrument.symbol").alias("major_key"), F.lit(TRADE_SERIES).alias("minor_key"),
        parse_iso_local(F.col("_p.lastUpdateTime"), FEED_ZONE).alias("ts"), F.trim(trade["tradePrice"]).try_cast("double").alias("value"),
        F.trim(trade["tradeQty"]).try_cast("double").alias("volume"), F.col("_recv").alias("arrival"))


def market_metric_table(path: str, metrics: Sequence[str] = MARKET_METRICS, delay_s: float = 3600) -> WindowTable:
    """Metrics of trade prices per closed bar; names are those of :func:`metric_rows`, and unknown ones fail here."""
    resolve_metrics([m for m in metrics if m not in BAR_METRICS])
    return WindowTable(
        path, TRADE_POINTS, received_trade_prices, lambda points, _: metric_rows(points, metrics),
        lambda points, closed: points.where(F.unix_micros("ts") >= closed - width_micros(LOOKBACK_S)), delay_s, id_col="message_id")


# ---------------------------------------------------------------- gap fill

READING_POINTS = "major_key string, minor_key string, ts timestamp, value double, arrival timestamp"
FILLED_SCHEMA = "major_key string, minor_key string, ts timestamp, value double, is_gap_fill boolean"


def gap_fill_table(path: str, day_start: str, day_end: str, ttl_s: float | None = None, stop: str | None = None, hold: bool = True,
                   exclusions: Sequence[tuple[str, str]] = (), start: str | None = None, delay_s: float = 4 * 3600) -> WindowTable:
    """Readings of a time range and fills of empty windows, for ``ttl_s`` seconds or up to ``stop``.

    ``exclusions`` are filled with 0; only rows after ``start`` come out, but a
    value from before it is held.  Without an end for the fills this fails at once.
    """
    fill_limit(BAR_WIDTH_S, ttl_s, stop)

    def points(readings: DataFrame) -> DataFrame:
        real = readings.where("device_id is not null and property_measured is not null and value is not null")
        return real.where((F.col("timestamp") >= ts_literal(day_start)) & (F.col("timestamp") < ts_literal(day_end))).select(
            F.col("device_id").alias("major_key"), F.col("property_measured").alias("minor_key"), F.col("timestamp").alias("ts"),
            "value", F.col("ingest_time").alias("arrival"))

    def results(rows: DataFrame, closed: int) -> DataFrame:
        until = EPOCH + timedelta(microseconds=min(closed, to_micros(stop))) if stop else None
        return gap_fill(rows.drop("arrival"), SERIES, BAR_WIDTH_S, ttl_s=ttl_s, stop=until, hold=hold, exclusions=exclusions, start=start)

    def latest(rows: DataFrame, closed: int) -> DataFrame:
        newest = F.max_by(F.struct("ts", "value", "arrival"), F.struct("ts", "value")).alias("_p")
        return rows.groupBy(*SERIES).agg(newest).select(*SERIES, "_p.*")

    return WindowTable(path, READING_POINTS, points, results, latest, delay_s, result_ts="ts")
