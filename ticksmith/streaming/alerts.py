"""Tables that a stream of gateway messages keeps right, however late readings arrive.

A message is parsed once, and its measurements and threshold alerts are added with
its micro-batch.  Silence and version alerts depend on the order of readings, so they
are stored by the hour that they fall in.  What an hour's alerts depend on is the times
and versions of its own readings and, for each device, the newest reading and version
from before it.  So each micro-batch works out again the hours that its readings touch,
and replaces them; other hours stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.functions.ranges import explode_range
from ticksmith.functions.time import bar_index, to_micros, width_micros
from ticksmith.operators.events import SILENCE_EVENT
from ticksmith.plans.sensor_events import (ALERT_COLUMNS, alert_messages_from, measurement_columns, order_alerts, silence_measurements,
                                           threshold_alerts)
from ticksmith.sinks.commits import commit, commit_log, read_commits, replace_parts
from ticksmith.sources.sensor import explode_properties, payload_readings
from ticksmith.streaming.jobs import ALERT_SCHEMA, MEASUREMENT_SCHEMA

READINGS = ("message_id bigint, device_id string, reading_pos int, timestamp timestamp, device_version string, "
            "properties map<string,string>, hour bigint")
NEWEST = "device_id string, hour bigint, last timestamp, versioned struct<timestamp:timestamp,device_version:string>"
DEAD_LETTERS = "input_data string, error_message string, ts timestamp"
PROGRESS = "part string, now bigint"


def _tasks(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class AlertTable:
    """Alerts under ``path`` with the readings, dead letters and progress behind them.

    ``rules`` are accepted threshold rules.  A silent device gives an alert every
    ``timeout_s`` up to the newest message, and up to ``horizon`` after :meth:`close`.
    """

    path: str
    rules: DataFrame
    horizon: str
    timeout_s: float = 30
    hour_s: float = 3600

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of messages; one that was taken in before changes nothing."""
        spark, part = batch.sparkSession, f"batch-{batch_id}"
        progress = read_commits(spark, f"{self.path}/progress", PROGRESS)
        if not progress.where(F.col("part") == part).isEmpty():
            return
        before = progress.agg(F.max("now")).first()[0]
        newest_message = batch.agg(F.max(F.unix_micros("publish_time"))).first()[0]
        if newest_message is None:
            return
        readings, dead = payload_readings(self._unseen(batch, part))
        commit(dead, f"{self.path}/dead_letters", part)
        readings = readings.withColumn("hour", bar_index("timestamp", self.hour_s)).sortWithinPartitions("hour")
        commit(readings, f"{self.path}/readings", part)
        new = read_commits(spark, f"{self.path}/readings", READINGS, [part])
        versioned = F.when(F.col("device_version").isNotNull(), F.struct("timestamp", "device_version"))
        commit(new.groupBy("device_id", "hour").agg(F.max("timestamp").alias("last"), F.max(versioned).alias("versioned")),
               f"{self.path}/newest", part)
        self._add_measurements(explode_properties(new), part)
        self._refresh(spark, part, before, max(newest_message, before or newest_message))

    def _unseen(self, batch: DataFrame, part: str) -> DataFrame:
        """The messages of a batch, each once, without those of earlier batches."""
        spark, table = batch.sparkSession, f"{self.path}/readings"
        earlier = [p for p in commit_log(spark, table) if p != part]
        # Parsing costs far more than the size of the messages suggests, so the number of tasks is set.
        messages = batch.repartition(_tasks(spark), "message_id").dropDuplicates(["message_id"])
        return messages.join(read_commits(spark, table, READINGS, earlier).select("message_id"), "message_id", "left_anti")

    def _add_measurements(self, measurements: DataFrame, part: str) -> None:
        commit(threshold_alerts(measurements, self.rules), f"{self.path}/alerts", part)

    def close(self, spark: SparkSession) -> None:
        """At the end of the input: give silence alerts up to the horizon."""
        before = read_commits(spark, f"{self.path}/progress", PROGRESS).agg(F.max("now")).first()[0]
        if before is not None:
            self._refresh(spark, "end", before, max(before, to_micros(self.horizon)))

    def _newest(self, spark: SparkSession) -> DataFrame:
        """Per device and hour with readings: the newest reading and version so far, and the hours up to which they count."""
        hours = read_commits(spark, f"{self.path}/newest", NEWEST).groupBy("device_id", "hour").agg(
            F.max("last").alias("last"), F.max("versioned").alias("versioned"))
        order = Window.partitionBy("device_id").orderBy("hour")
        later = order.rowsBetween(1, Window.unboundedFollowing)
        return hours.select(
            "device_id", "hour", "last", F.last("versioned", ignorenulls=True).over(order).alias("versioned"),
            F.lead("hour").over(order).alias("next_hour"),
            F.min(F.when(F.col("versioned").isNotNull(), F.col("hour"))).over(later).alias("next_versioned"))

    def _refresh(self, spark: SparkSession, part: str, before: int | None, now: int) -> None:
        """Work out again all hours that the readings of ``part`` touch, and those since ``before``."""
        width, end = width_micros(self.hour_s), min(now, to_micros(self.horizon))
        newest = self._newest(spark)
        new = read_commits(spark, f"{self.path}/newest", NEWEST, [part]).select("device_id", "hour")
        touched = new.join(newest, ["device_id", "hour"]).groupBy("hour").agg(F.max(
            F.greatest("hour", F.least(F.coalesce("next_versioned", F.lit(end // width)), F.lit(end // width)))).alias("to"))
        hours = {r[0] for r in explode_range(touched, "hour", "to", "h").select("h").distinct().collect()}
        if before is not None:
            hours |= set(range(before // width, end // width + 1))
        if hours:
            self._replace_hours(self._order_alerts(spark, newest, sorted(hours), end), sorted(hours))
        self._finish(spark, part, before, now)
        commit(spark.createDataFrame([(part, now)], PROGRESS).coalesce(1), f"{self.path}/progress", part)

    def _replace_hours(self, alerts: DataFrame, hours: list[int]) -> None:
        replace_parts(alerts, f"{self.path}/alerts", "hour", hours)

    def _finish(self, spark: SparkSession, part: str, before: int | None, now: int) -> None:
        """What else belongs to a batch once its alerts are in the table."""

    def _order_alerts(self, spark: SparkSession, newest: DataFrame, hours: list[int], end: int) -> DataFrame:
        """The silence and version alerts that fall in some hours, silence only up to ``end``."""
        width, step, t = width_micros(self.hour_s), F.lit(width_micros(self.timeout_s)), F.unix_micros("timestamp")
        readings = read_commits(spark, f"{self.path}/readings", READINGS).where(F.col("hour").isin(hours))
        # What each hour takes over from before it, as readings of its own.
        applies = F.filter(F.array(*map(F.lit, hours)), lambda h: (h > F.col("hour")) & (h <= F.coalesce("next_hour", h)))
        earlier = newest.withColumn("hour", F.explode(applies))
        columns = ["device_id", "hour", "timestamp", "device_version"]
        rows = readings.select(*columns).unionByName(
            earlier.select("device_id", "hour", F.col("last").alias("timestamp"), F.lit(None).cast("string").alias("device_version"))).unionByName(
            earlier.where("versioned is not null").select("device_id", "hour", "versioned.*")).repartition(_tasks(spark), "device_id", "hour")

        order = Window.partitionBy("device_id", "hour").orderBy("timestamp")
        times = rows.groupBy("device_id", "hour", "timestamp").agg(F.max("device_version").alias("device_version")).select(
            "device_id", "hour", "timestamp", F.last("device_version", ignorenulls=True).over(order).alias("device_version"),
            F.unix_micros(F.lead("timestamp").over(order)).alias("next"))
        start = F.col("hour") * width
        last = F.least(F.coalesce(F.col("next") - 1, F.lit(end)), F.lit(end), start + width - 1)
        steps = times.withColumns({"from": F.greatest(F.ceil((start - t) / step), F.lit(1)).cast("long"),
                                   "to": F.floor((last - t) / step).cast("long")}).where("from <= to")
        silence = explode_range(steps, "from", "to", "k").select(
            "device_id", F.timestamp_micros(t + F.col("k") * step).alias("timestamp"), "device_version")

        pairs = rows.where("device_version is not null").distinct()
        previous = F.lag("device_version").over(Window.partitionBy("device_id", "hour").orderBy("timestamp", "device_version"))
        changes = pairs.withColumn("old_version", previous).where((F.col("old_version") != F.col("device_version")) & (t >= start)).select(
            "device_id", "timestamp", "old_version", F.col("device_version").alias("new_version"))
        alerts = order_alerts(silence, changes).select(*ALERT_COLUMNS, bar_index("timestamp", self.hour_s).alias("hour"))
        # A few files for each hour, not one from every task.
        return alerts.repartition(_tasks(spark), "hour", F.pmod(F.hash("device_id"), F.lit(4)))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The alerts as they stand."""
        return read_commits(spark, f"{self.path}/alerts", ALERT_SCHEMA)

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        """Messages and readings that could not be read, with a reason."""
        return read_commits(spark, f"{self.path}/dead_letters", DEAD_LETTERS)

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all that a stream holds now, from where ``checkpoint`` left off."""
        return stream.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


@dataclass(frozen=True)
class IngestTables(AlertTable):
    """The alert table with a table of measurements, silence included, and the alerts as JSON messages.

    A message can't be taken back.  Threshold alerts are published with their batch, silence
    and version alerts once the newest message is ``delay_s`` past their hour, or at :meth:`close`.
    """

    delay_s: float = 4 * 3600

    def _add_measurements(self, measurements: DataFrame, part: str) -> None:
        spark = measurements.sparkSession
        commit(measurement_columns(measurements), f"{self.path}/measurements", part)
        super()._add_measurements(measurements, part)
        alerts = read_commits(spark, f"{self.path}/alerts", ALERT_SCHEMA, [part])
        commit(alert_messages_from(alerts), f"{self.path}/messages", part, fmt="text")

    def _replace_hours(self, alerts: DataFrame, hours: list[int]) -> None:
        super()._replace_hours(alerts, hours)
        spark = alerts.sparkSession
        written = read_commits(spark, f"{self.path}/alerts", ALERT_SCHEMA, [str(h) for h in hours])
        silence = silence_measurements(written.where(F.col("event_type") == SILENCE_EVENT))
        replace_parts(silence.withColumn("hour", bar_index("timestamp", self.hour_s)), f"{self.path}/measurements", "hour", hours)

    def _finish(self, spark: SparkSession, part: str, before: int | None, now: int) -> None:
        def first_open(moment: int) -> int:
            return (moment - width_micros(self.delay_s)) // width_micros(self.hour_s)

        hours = [int(p) for p in commit_log(spark, f"{self.path}/alerts") if not p.startswith("batch-")]
        final = [str(h) for h in hours if (before is None or h >= first_open(before)) and (part == "end" or h < first_open(now))]
        alerts = read_commits(spark, f"{self.path}/alerts", ALERT_SCHEMA, final)
        commit(alert_messages_from(alerts), f"{self.path}/messages", f"final-{part}", fmt="text")

    def measurements(self, spark: SparkSession) -> DataFrame:
        """The measurements as they stand, with a row for each silence alert."""
        return read_commits(spark, f"{self.path}/measurements", MEASUREMENT_SCHEMA)

    def messages(self, spark: SparkSession) -> DataFrame:
        """The alerts published so far, each as JSON."""
        return read_commits(spark, f"{self.path}/messages", "message string", fmt="text")
