"""Secrets in texts: single patterns, and credentials whose parts stand together.

Some values are secrets by their form alone: assigned passwords and tokens,
access ids and long hexadecimal keys.  Others (a login name, a bare 40-character
key, a service address) are reported only where complementary parts lie within
the same scope: a key with a login, access id or address near it, a login with a
secret near it, an address with both.  An interval join over (text, scope)
finds them; of each scope it needs the first and last part of each role only,
so many parts in one text don't multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticksmith.llm.tables import read_documents, stored, whole_text

SCOPE_CHARS = 300
# Kind, pattern, the group whose length counts, that least length, and role in a credential, in the order of reports.
KINDS = [
    ("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8, "secret"),
    ("access", "AKIA[A-Z0-9]+", 0, 16, "login"),
    ("hex", "[0-9a-f]+", 0, 32, "secret"),
    ("key", "(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
     0, 40, "secret"),
    ("login", "(?i:\\b(user(?:name)?|login|account|client_?id))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.@-]+)", 2, 3, "login"),
    ("endpoint", "\\b(https?|jdbc:[a-z]+|postgres|mysql|redis|mongodb|s3)://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+", 0, 10, "endpoint"),
]
BASE_KINDS = ("assign", "access", "hex")
# A cheap test that must hold before a pattern is tried.
HINTS = {"assign": "(?i)password|passwd|secret|token|api_?key", "hex": "[0-9a-f]{32}", "key": "[A-Za-z0-9+/]{40}",
         "access": "AKIA", "login": "(?i)user|login|account|client", "endpoint": "://"}
MARK = "[SECRET]"


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """Of each match, in order: the characters before it since the last one, its own, and those of ``group``."""
    between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda s: F.length(s))
    part = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda s: F.length(s))
    found = F.transform(F.arrays_zip(between.alias("a"), whole.alias("b"), part.alias("c")),
                        lambda m: F.struct(m["a"].alias("before"), m["b"].alias("size"), m["c"].alias("counted")))
    return F.when(text.rlike(HINTS[kind]), F.filter(found, lambda m: m["size"].isNotNull()))


def scanned(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """A table with a number ``nth`` for each row, its columns ``keep`` (all by default) as ``row``, and its matches."""
    return stored(docs.select(
        F.monotonically_increasing_id().alias("nth"), F.struct(*(keep or docs.columns)).alias("row"),
        *(_matches(whole_text(text), kind, pattern, group).alias(kind) for kind, pattern, group, _, _ in KINDS)), "scanned")


def _parts(found: DataFrame) -> DataFrame:
    """All sufficient matches: nth, kind_order, start, stop (in code points, stop excluded)."""
    kinds = F.array(*(F.struct(F.lit(i).alias("kind_order"), F.col(kind).alias("m")) for i, (kind, *_) in enumerate(KINDS)))
    rows = found.select("nth", F.explode(F.filter(kinds, lambda k: F.size(k["m"]) > 0)).alias("k")).select(
        "nth", "k.kind_order", F.posexplode("k.m").alias("i", "m"))
    so_far = Window.partitionBy("nth", "kind_order").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("stop", F.sum(F.col("m.before") + F.col("m.size")).over(so_far))
    least = F.element_at(F.array(*(F.lit(k[3]) for k in KINDS)), F.col("kind_order") + 1)
    return rows.where(F.col("m.counted") >= least).select("nth", "kind_order", (F.col("stop") - F.col("m.size")).alias("start"), "stop")


def secret_spans(found: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Reported spans of each scanned text that has any: nth and ``spans``, sorted by start and kind."""
    parts = stored(_parts(found), "secret-parts")
    role = F.element_at(F.array(*(F.lit(k[4]) for k in KINDS)), F.col("kind_order") + 1)
    weak = F.col("kind_order") >= len(BASE_KINDS)
    scopes = parts.groupBy("nth", F.floor(F.col("start") / scope).alias("scope"), role.alias("near")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    here = F.floor(F.col("start") / scope)
    around = parts.where(weak).withColumn("scope", F.explode(F.array(here - 1, here, here + 1)))
    near = around.join(scopes, ["nth", "scope"]).where(
        (F.abs(F.col("first") - F.col("start")) <= scope) | (F.abs(F.col("last") - F.col("start")) <= scope))
    has = {r: F.max(F.col("near") == r) for r in ("secret", "login", "endpoint")}
    linked = near.groupBy("nth", "kind_order", "start", "stop").agg(*(has[r].alias(r) for r in has))
    order = {kind: i for i, (kind, *_) in enumerate(KINDS)}
    linked = linked.where(
        (F.col("kind_order") == order["key"]) & (F.col("login") | F.col("endpoint"))
        | (F.col("kind_order") == order["login"]) & F.col("secret")
        | (F.col("kind_order") == order["endpoint"]) & F.col("login") & F.col("secret"))
    spans = parts.where(~weak).unionByName(linked.select(*parts.columns))
    before = Window.partitionBy("nth").orderBy("start", "kind_order").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.coalesce(F.max("stop").over(before), F.lit(0)))
    return spans.groupBy("nth").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind_order", "stop", "covered"))).alias("spans"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every reported span replaced by a mark; texts without one stay as they are."""
    found = scanned(docs, text)
    body, spans = F.col(f"row.{text}"), F.col("spans")
    # Spans may overlap: each adds the text since the furthest end so far, and a mark if it begins after that.
    pieces = F.transform(spans, lambda s: F.when(s["start"] >= s["covered"], F.concat(
        F.substring(body, s["covered"].cast("int") + 1, (s["start"] - s["covered"]).cast("int")), F.lit(MARK))).otherwise(""))
    end = F.array_max(F.transform(spans, lambda s: s["stop"])).cast("int")
    clean = F.when(spans.isNull(), body).otherwise(
        F.concat(F.array_join(pieces, ""), F.substring(body, end + 1, F.length(body))))
    joined = found.select("nth", "row").join(secret_spans(found), "nth", "left")
    return joined.select(*((clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind_order"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the single patterns, and all reported spans."""
    found = scanned(read_documents(spark, data_dir, "doc_id", "text"), keep=["doc_id"])
    rows = found.select("nth", "row.doc_id").join(secret_spans(found), "nth", "left")
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s["kind_order"] < len(BASE_KINDS))
    orders = F.transform(spans, lambda s: s["kind_order"])
    counts = [(F.size(spans) - F.size(F.array_remove(orders, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(BASE_KINDS)]
    return rows.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(spans).alias("spans"))
