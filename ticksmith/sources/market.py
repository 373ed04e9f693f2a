"""Exchange market feeds: top-of-book quotes and trades to keyed points.

Messages are JSON text.  Each feed is parsed once with ``from_json`` against
its declared schema plus a corrupt-record column, so a wrong shape (a level
given as an object, an instrument given as a list) or truncated text marks
the message invalid.  Required fields are checked with ``forall`` over the
payload array; invalid messages go to dead letters only and yield no
points.  Zone-less feed times are exchange local time (America/Chicago).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.time import epoch_nanos, parse_iso_local

FEED_ZONE = "America/Chicago"

_INSTRUMENT = ("struct<definitionSource:string,exchangeMic:string,id:string,marketSegmentId:string,"
               "periodCode:string,productCode:string,productGroup:string,productType:string,symbol:string>")
_LEVEL = "struct<lastUpdateTime:string,price:string,orderCnt:bigint,qty:bigint>"
_HEADER = "struct<messageType:string,sentTime:string,version:string>"

QUOTE_SCHEMA = (f"header {_HEADER}, payload array<struct<tradingStatus:string,instrument:{_INSTRUMENT},"
                f"askLevel:array<{_LEVEL}>,bidLevel:array<{_LEVEL}>>>, _corrupt string")
TRADE_SCHEMA = (f"header {_HEADER}, payload array<struct<lastUpdateTime:string,"
                "tradeSummary:struct<aggressorSide:string,mdTradeEntryId:string,tradePrice:string,"
                "tradeQty:string,tradeOrderCount:string,tradeUpdateAction:string,"
                f"orderQty:struct<orderId:string,lastOrdQty:string>>,instrument:{_INSTRUMENT}>>, _corrupt string")

# Series per payload.  Numeric series set ``value``; categorical series
# carry their text in ``value_str``.
QUOTE_NUMERIC = ["askPrice", "askQty", "askOrderCnt", "bidPrice", "bidQty", "bidOrderCnt"]
QUOTE_CATEGORICAL = ["tradingStatus", "periodCode", "productCode", "productGroup", "productType"]
TRADE_NUMERIC = ["tradePrice", "tradeQty", "tradeOrderCount"]
TRADE_CATEGORICAL = ["tradeUpdateAction", "periodCode", "productCode", "productGroup", "productType"]

POINT_SCHEMA_COLUMNS = ["major_key", "minor_key", "ts", "value", "value_str", "volume"]


def _parse(messages: DataFrame, body: str, schema: str) -> DataFrame:
    return messages.withColumn("_m", F.from_json(F.col(body), schema,
                                                 {"columnNameOfCorruptRecord": "_corrupt"}))


def _level_ok(level: Column) -> Column:
    return (level.isNotNull() & level["lastUpdateTime"].isNotNull() & level["price"].isNotNull()
            & level["orderCnt"].isNotNull() & level["qty"].isNotNull())


def _last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def _split(parsed: DataFrame, reason: Column, body: str, time_col: str, source: str,
           id_col: str) -> tuple[DataFrame, DataFrame]:
    d = parsed.withColumn("_reason", reason)
    good = d.where(F.col("_reason").isNull())
    bad = d.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), F.col(id_col).alias("message_id"),
        F.col(body).alias("input_data"), F.col("_reason").alias("error_message"),
        F.col(time_col).alias("ts"))
    return good, bad


def _points(payloads: DataFrame, symbol: Column, ts: Column, numeric: dict, categorical: dict,
            volume: dict | None = None, metadata: dict | None = None) -> DataFrame:
    volume = volume or {}
    items = [F.struct(F.lit(name).alias("minor_key"), c.cast("double").alias("value"),
                      F.lit(None).cast("string").alias("value_str"),
                      (volume[name].cast("double") if name in volume else F.lit(None).cast("double")).alias("volume"))
             for name, c in numeric.items()]
    items += [F.struct(F.lit(name).alias("minor_key"), F.lit(None).cast("double").alias("value"),
                       c.cast("string").alias("value_str"), F.lit(None).cast("double").alias("volume"))
              for name, c in categorical.items()]
    extra = []
    if metadata is not None:
        extra = [F.create_map(*(x for name, c in metadata.items() for x in (F.lit(name), c))).alias("metadata")]
    return payloads.select(symbol.alias("major_key"), ts.alias("ts"), *extra, F.inline(F.array(*items))) \
        .select(*POINT_SCHEMA_COLUMNS, *(["metadata"] if extra else []))


def _payloads(good: DataFrame, time_col: str, id_col: str) -> DataFrame:
    return good.select(F.col(id_col).alias("_id"), F.col(time_col).alias("_recv"), F.col("_m.header.sentTime").alias("_sent"),
                       F.explode("_m.payload").alias("_p"))


def quote_payloads(messages: DataFrame, body: str = "body", time_col: str = "received_time",
                   id_col: str = "message_id") -> tuple[DataFrame, DataFrame]:
    """Payloads ``_p`` of valid top-of-book messages with ``_id``, ``_recv`` and ``_sent``, and dead letters."""
    p = _parse(messages, body, QUOTE_SCHEMA)
    payload_ok = F.forall(F.col("_m.payload"), lambda x: _level_ok(_last(x["askLevel"]))
                          & _level_ok(_last(x["bidLevel"]))
                          & parse_iso_local(_last(x["askLevel"])["lastUpdateTime"], FEED_ZONE).isNotNull())
    reason = (F.when(F.col("_m").isNull() | F.col("_m._corrupt").isNotNull(),
                     F.lit("body does not match the top-of-book schema"))
              .when(F.col("_m.payload").isNull(), F.lit("missing payload"))
              .when(~payload_ok, F.lit("ask or bid level missing time, price, order count or quantity")))
    good, bad = _split(p, reason, body, time_col, "quote", id_col)
    return _payloads(good, time_col, id_col), bad


def quote_points(messages: DataFrame, body: str = "body", time_col: str = "received_time",
                 id_col: str = "message_id", use_source_time: bool = False, categorical_series: bool = True,
                 feed_times: bool = False) -> tuple[DataFrame, DataFrame]:
    """Top-of-book messages to (points, dead letters).

    Eleven points per payload: ask and bid price, quantity and order count
    from the last level of each side, plus five categorical series unless
    these are switched off.  All carry the last ask level's time (or the
    message time on request).  ``feed_times`` adds a ``metadata`` map with the
    times of the message and of both levels in epoch nanoseconds.
    """
    pay, bad = quote_payloads(messages, body, time_col, id_col)
    ask, bid = _last(F.col("_p.askLevel")), _last(F.col("_p.bidLevel"))
    ts = F.col("_recv") if use_source_time else parse_iso_local(ask["lastUpdateTime"], FEED_ZONE)
    inst = F.col("_p.instrument")
    numeric = {"askPrice": F.trim(ask["price"]).try_cast("double"), "askQty": ask["qty"],
               "askOrderCnt": ask["orderCnt"], "bidPrice": F.trim(bid["price"]).try_cast("double"),
               "bidQty": bid["qty"], "bidOrderCnt": bid["orderCnt"]}
    categorical = {"tradingStatus": F.col("_p.tradingStatus"), "periodCode": inst["periodCode"],
                   "productCode": inst["productCode"], "productGroup": inst["productGroup"],
                   "productType": inst["productType"]} if categorical_series else {}
    metadata = {name: F.coalesce(epoch_nanos(text, FEED_ZONE), F.lit("null")) for name, text in (
        ("sentTime", F.col("_sent")), ("askLevelLastUpdateTime", ask["lastUpdateTime"]),
        ("bidLevelLastUpdateTime", bid["lastUpdateTime"]))} if feed_times else None
    return _points(pay, inst["symbol"], ts, numeric, categorical, metadata=metadata), bad


def trade_payloads(messages: DataFrame, body: str = "body", time_col: str = "received_time",
                   id_col: str = "message_id") -> tuple[DataFrame, DataFrame]:
    """Payloads ``_p`` of valid trade messages with ``_id``, ``_recv`` and ``_sent``, and dead letters."""
    p = _parse(messages, body, TRADE_SCHEMA)

    def payload_valid(x: Column) -> Column:
        s = x["tradeSummary"]
        return (s.isNotNull()
                & parse_iso_local(x["lastUpdateTime"], FEED_ZONE).isNotNull()
                & F.trim(s["tradePrice"]).try_cast("double").isNotNull()
                & F.trim(s["tradeQty"]).try_cast("bigint").isNotNull()
                & F.trim(s["tradeOrderCount"]).try_cast("bigint").isNotNull())

    reason = (F.when(F.col("_m").isNull() | F.col("_m._corrupt").isNotNull(),
                     F.lit("body does not match the trade schema"))
              .when(F.col("_m.payload").isNull(), F.lit("missing payload"))
              .when(~F.forall(F.col("_m.payload"), payload_valid),
                    F.lit("trade missing time, price, quantity or order count")))
    good, bad = _split(p, reason, body, time_col, "trade", id_col)
    return _payloads(good, time_col, id_col), bad


def trade_points(messages: DataFrame, body: str = "body", time_col: str = "received_time",
                 id_col: str = "message_id", use_source_time: bool = False, categorical_series: bool = True,
                 feed_times: bool = False) -> tuple[DataFrame, DataFrame]:
    """Trade messages to (points, dead letters).

    Eight points per payload: trade price (with the traded quantity as its
    volume), quantity and order count, plus five categorical series, each
    taken from its own field, unless these are switched off.  ``feed_times``
    adds a ``metadata`` map with the trade's time in epoch nanoseconds and the
    message's time as its text.
    """
    pay, bad = trade_payloads(messages, body, time_col, id_col)
    s, inst = F.col("_p.tradeSummary"), F.col("_p.instrument")
    ts = F.col("_recv") if use_source_time else parse_iso_local(F.col("_p.lastUpdateTime"), FEED_ZONE)
    qty = F.trim(s["tradeQty"]).try_cast("bigint")
    numeric = {"tradePrice": F.trim(s["tradePrice"]).try_cast("double"), "tradeQty": qty,
               "tradeOrderCount": F.trim(s["tradeOrderCount"]).try_cast("bigint")}
    categorical = {"tradeUpdateAction": s["tradeUpdateAction"], "periodCode": inst["periodCode"],
                   "productCode": inst["productCode"], "productGroup": inst["productGroup"],
                   "productType": inst["productType"]} if categorical_series else {}
    metadata = {"lastUpdateTime": epoch_nanos(F.col("_p.lastUpdateTime"), FEED_ZONE),
                "sentTime": F.coalesce("_sent", F.lit("null"))} if feed_times else None
    return _points(pay, inst["symbol"], ts, numeric, categorical, {"tradePrice": qty}, metadata), bad
