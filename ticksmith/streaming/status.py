"""A live table with the newest state of every device, fed by readings and alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksmith.sinks.commits import read_commits, replace_parts
from ticksmith.sources.sensor import decode_alerts
from ticksmith.streaming.jobs import _day

READING, VERSION, ALERT = "reading", "version", "alert"
# One row per device and thing known of it: what, when and its value or text.
STATE = "device_id string, kind string, property_measured string, timestamp timestamp, value double, text string"
UPDATE_COLUMNS = [c.split()[0] for c in STATE.split(", ")]


def status_updates(readings: DataFrame, alert_messages: DataFrame, day_start: str | None = None, day_end: str | None = None) -> DataFrame:
    """What readings and alert messages say of each device; works on streams and tables."""
    none = F.lit(None).cast("string")
    usable = readings.where(F.col("property_measured").isNotNull() & F.col("value").isNotNull() & _day("timestamp", day_start, day_end))
    of_reading = F.array(
        F.struct(F.lit(READING).alias("kind"), "property_measured", "value", none.alias("text")),
        F.struct(F.lit(VERSION).alias("kind"), none.alias("property_measured"), F.lit(None).cast("double").alias("value"),
                 F.col("device_version").alias("text")))
    known = usable.select("device_id", "timestamp", F.inline(of_reading)).where(f"kind = '{READING}' or text is not null")
    alerts = decode_alerts(alert_messages)[0].select(
        "device_id", F.lit(ALERT).alias("kind"), none.alias("property_measured"), "timestamp", F.lit(None).cast("double").alias("value"),
        F.col("event_type").alias("text"))
    return known.select(*UPDATE_COLUMNS).unionByName(alerts)


def newest_state(updates: DataFrame) -> DataFrame:
    """The newest update of each device, kind and property.

    At the same time the largest value counts, the greatest version and the first alert type by name.
    """
    keys = ["device_id", "kind", "property_measured"]
    best = updates.groupBy(*keys).agg(F.max(F.struct("timestamp", "value", "text")).alias("last"),
                                      F.min(F.struct(-F.unix_micros("timestamp"), "text")).alias("first"))
    text = F.when(F.col("kind") == ALERT, F.col("first.text")).otherwise(F.col("last.text"))
    return best.select(*keys, "last.timestamp", "last.value", text.alias("text"))


@dataclass(frozen=True)
class DeviceStatusTable:
    """Device states under ``path``, in ``buckets`` parts by device.

    A micro-batch replaces the parts of the devices that it names, all in one
    commit.  Taking a batch in twice changes nothing.
    """

    path: str
    buckets: int = 64

    def add(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("device_id"), F.lit(self.buckets)).alias("bucket")
        touched = sorted(r[0] for r in batch.select(bucket).distinct().collect())
        if touched:
            known = read_commits(batch.sparkSession, self.path, STATE, [str(b) for b in touched])
            replace_parts(newest_state(known.unionByName(batch)).select("*", bucket), self.path, "bucket", touched)

    def rows(self, spark: SparkSession) -> DataFrame:
        """One row per device: its newest value of each property, its version and its last alert."""
        state = read_commits(spark, self.path, STATE)

        def of(kind: str, column: str) -> Column:
            return F.max(F.when(F.col("kind") == kind, F.col(column)))

        readings = F.collect_list(F.when(F.col("kind") == READING, F.struct("property_measured", "timestamp", "value")))
        return state.groupBy("device_id").agg(
            F.array_sort(readings).alias("latest"), of(VERSION, "text").alias("device_version"),
            of(ALERT, "timestamp").alias("last_alert_time"), of(ALERT, "text").alias("last_alert_type"))

    def start(self, updates: DataFrame, checkpoint: str) -> StreamingQuery:
        """Take in all that a stream of updates holds now, from where ``checkpoint`` left off."""
        return updates.writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
