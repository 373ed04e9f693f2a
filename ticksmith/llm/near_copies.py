"""Documents whose word shingles are at least 75 % the same, by an exact set join.

A text is the set of its distinct five-word shingles.  Equal sets are one node.
Two sets of a and b shingles that are similar enough differ in at most
(a + b) / 7 of them.  All shingles are dealt to m segments by their hash, with m
fixed for a band of set sizes, so at least m - (a + b) / 7 segments are equal.
Each set shows as many segments as it may have differences, and some more: its
rarest ones.  A set of which too few are shown by others has no partner.  In the
band of the smallest sets, where one difference is the most, the whole set and
what is left of it without any one shingle cost less.

The few sets that are left are compared by their rarest shingles.  Where the
rarest one that two sets have in common stands in the order of each limits how
large the other can be.  First each set is compared with the most central one
that shares such a shingle; links join sets to components, and then all pairs
within these limits that are still in different components are compared too, so
no link that matters to the components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.components import components
from ticksmith.llm.tables import column_arrays, read_documents, stored
from ticksmith.llm.textblocks import U64, blocks, mixed, row_ranges, stretch_hashes
from ticksmith.session import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
DELETION_SIZE = 6
BAND_WIDTH = 2
ID_BITS = 27
# Counts of shingles are kept for 2**24 hash values at most (16 MB).
COUNT_BITS = 24


def shingle_sets(texts: list[str | None], k: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a text with fewer words has one."""
    for block in blocks(texts):
        points = block.points
        word = ~((points == 32) | ((points >= 9) & (points <= 13)))
        points = np.where((points >= 65) & (points <= 90), points + 32, points)
        before = np.append(False, word[:-1])
        before[block.starts[:-1][np.diff(block.starts) > 0]] = False
        starts = np.flatnonzero(word & ~before)
        after = np.append(word[1:], False)
        after[block.starts[1:][np.diff(block.starts) > 0] - 1] = False
        ends = np.flatnonzero(word & ~after) + 1
        words = stretch_hashes(block.sums(points), starts, ends)
        bounds = np.searchsorted(starts, block.starts).tolist()
        rolled = np.zeros(max(0, len(words) - k + 1), U64)
        for i in range(k):
            rolled = mixed(rolled ^ words[i: len(words) - k + 1 + i]) + U64(i)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= k:
                yield np.unique(rolled[a: b - k + 1])
            elif b > a:
                short = np.zeros(1, U64)
                for w in words[a:b]:
                    short = mixed(short ^ w) + U64(b - a + 100)
                yield short
            else:
                yield np.zeros(0, U64)


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit number for a set, as a signed one; equal sets have the same."""
    return int(mixed(np.add.reduce(mixed(shingles ^ U64(0x5BD1E995)), keepdims=True) + U64(len(shingles))).view(np.int64)[0])


def differences(a: int, b: int) -> int:
    """The most shingles in one of two similar sets of these sizes but not in both."""
    return (100 - SIMILAR_PERCENT) * (a + b) // (100 + SIMILAR_PERCENT)


def shown_segments(shingles: np.ndarray, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Signatures of a set in each size band, and how many of them a similar but unequal set shows, too.

    ``frequent`` has sorted signatures that several sets are known to show.  They
    come last, so any such table serves, if it is the same for all sets.
    """
    n, top = len(shingles), DELETION_SIZE
    most = 100 * n // SIMILAR_PERCENT
    if 3 <= n <= top:
        whole = np.add.reduce(mixed(shingles))
        yield mixed(np.append(whole, whole - mixed(shingles)) + U64(1)), 1
    while n >= 3 and top < most:
        low, top = top, top * BAND_WIDTH
        if n > top:
            continue
        # Pairs whose larger set is in this band: low < size <= top.
        # More segments than needed leave room for empty and frequent ones.
        limit = differences(top, top)
        m, need = 3 * limit // 2 + 2, 1 + limit // 8
        show = differences(n, min(most, top)) + need
        segment = ((shingles >> U64(32)) * U64(m) >> U64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        signatures = mixed(np.add.reduceat(mixed(shingles), first) ^ mixed(segment[first].astype(U64) + U64(top << 20)))
        if len(signatures) >= show:
            yield signatures[np.lexsort((signatures, among(signatures, frequent)))[:show]], need
        else:
            # Too many segments are empty, and two such sets could be equal in empty ones alone.
            # Of all their shingles in hash order, similar sets share one of the first few.
            yield np.append(signatures, mixed(shingles[:prefix_size(n)] + U64(top))), 1


def among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def prefix_size(n: int) -> int:
    """Of ``n`` shingles in any fixed order, a similar set has one of this many first ones."""
    return n - -(-SIMILAR_PERCENT * n // 100) + 1


def _per_set(docs: DataFrame, schema: str, rows, only: np.ndarray | None = None) -> DataFrame:
    """``rows(ids, nodes, sets)`` for some documents of ``docs`` (doc_id, text) at a time.

    ``only`` is a bitmap of ids; documents whose id isn't in it are left out.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    shared = docs.sparkSession.sparkContext.broadcast(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if shared.value is not None:
                at = batch["doc_id"].to_numpy() & ((1 << ID_BITS) - 1)
                batch = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
            for a, b in row_ranges(batch["text"]):
                some = batch.slice(a, b - a)
                sets = list(shingle_sets(some["text"].to_pylist()))
                nodes = np.fromiter((node_of(s) if len(s) else 0 for s in sets), np.int64, len(sets))
                yield pa.RecordBatch.from_arrays(rows(some["doc_id"], nodes, sets), names)

    return docs.mapInArrow(run, schema)


def _signatures(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(signature, node, need) of all sets; ``need`` says how many of a node's rows must be shared for it to have a partner.

    Known frequent signatures are counted at once and don't become rows.  A node
    that needs no more than these has one row with ``need`` 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(_, nodes, sets):
        found, of, needs = [np.zeros(0, U64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int16)]
        for i in np.unique(nodes, return_index=True)[1].tolist():
            for signatures, need in shown_segments(sets[i], shared.value):
                known = among(signatures, shared.value)
                need = max(0, need - int(known.sum()))
                signatures = signatures[~known] if need else nodes[i: i + 1].view(U64)
                found.append(signatures)
                of.append(np.full(len(signatures), nodes[i]))
                needs.append(np.full(len(signatures), need, np.int16))
        return [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(of)), pa.array(np.concatenate(needs))]

    return _per_set(docs, "signature bigint, node bigint, need smallint", rows)


def frequent_signatures(docs: DataFrame, sample_rows: int, most: int = 500_000) -> np.ndarray:
    """Signatures that several sets of a sample show, sorted; they only decide which segments are left out."""
    share = min(1_000_000, -(-sample_rows * 1_000_000 // max(1, docs.count())))
    sample = docs.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share)
    found = _signatures(sample, np.zeros(0, U64)).groupBy("signature").agg(F.count("*").alias("n"), F.min("node").alias("x"), F.max("node").alias("y")).where(
        "n > 2 and x < y").orderBy(F.desc("n"), "signature").limit(most).select("signature")
    return np.sort(column_arrays(found, np.int64)[0].view(U64))


def _likely(signatures: DataFrame) -> DataFrame:
    """Nodes of which enough signatures are shown by other nodes, too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            signature, node, need = (np.append(a, b) for a, b in zip(last, (batch[c].to_numpy() for c in batch.schema.names)))
            if not len(node):
                continue
            # Rows are in order of signatures, so every node of a shared one stands beside another node at least once.
            shared = np.append((signature[1:] == signature[:-1]) & (node[1:] != node[:-1]), False)
            keep = shared | np.append(False, shared[:-1]) | (need == 0)
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(need[keep].astype(np.int16))], ["node", "need"])
            # The last row is looked at again with the next one.
            last = [signature[-1:], node[-1:], need[-1:]]

    shared = signatures.repartition("signature").sortWithinPartitions("signature").mapInArrow(run, "node bigint, need smallint")
    return shared.groupBy("node", "need").count().where("count >= need").select("node").distinct()


def _bitmap(ids: DataFrame) -> np.ndarray:
    """The last bits of all ``doc_id`` as a bitmap of fixed size (16 MB)."""
    bit = F.col("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)) + 1
    parts = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toPandas()
    bitmap = np.zeros((1 << ID_BITS) // 8, np.uint8)
    for bucket, bits in zip(parts["bucket"], parts["bits"]):
        bitmap[(bucket - 1) * 4096: bucket * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, on a scale of logarithms, by their first bits; 0 for those in one set only.

    Shingles with the same first bits are counted together.
    """
    total = sets.agg(F.sum(F.size("shingles").cast("long"))).first()[0] or 0
    bits = min(COUNT_BITS, max(16, (2 * total).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = np.unique(batch["shingles"].flatten().to_numpy().view(U64) >> U64(64 - bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(n)], ["place", "n"])

    found = sets.select("shingles").mapInArrow(run, "place int, n bigint").groupBy("place").agg(F.sum("n").alias("n")).where(
        "n > 1").select("place", F.least(F.lit(255), F.floor(8 * F.log2("n"))).cast("short").alias("level"))
    levels = np.zeros(1 << bits, np.uint8)
    place, level = column_arrays(found, np.int32, np.uint8)
    levels[place] = level
    return levels


def _rarest_shingles(sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """(shingle, node, n, most, central): rows by which similar sets meet.

    A set of ``n`` shingles can have this one as the rarest in common only with
    sets of at most ``most``.  Of edited copies, the one nearest to the original
    is the most ``central``.
    """
    shared = sets.sparkSession.sparkContext.broadcast(levels)
    shift = U64(65 - len(levels).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((5, 0), np.int64)]
            flat, offsets = batch["shingles"].values.to_numpy(), batch["shingles"].offsets.to_numpy()
            for node, a, b in zip(batch["node"].to_numpy(), offsets, offsets[1:]):
                shingles, n = flat[a:b], int(b - a)
                level = shared.value[(shingles.view(U64) >> shift).astype(np.int64)]
                if 100 * np.count_nonzero(level) < SIMILAR_PERCENT * n:
                    continue
                first = np.lexsort((shingles, level))[: prefix_size(n)]
                most = (100 + SIMILAR_PERCENT) * (n - np.arange(len(first))) // SIMILAR_PERCENT - n
                rows = np.stack([shingles[first], np.full(len(first), node), np.full(len(first), n), most,
                                 np.full(len(first), int(1000 * level.mean()))])
                out.append(rows[:, level[first] > 0])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], ["shingle", "node", "n", "most", "central"])

    return sets.mapInArrow(run, "shingle bigint, node bigint, n bigint, most bigint, central bigint")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stored(pairs.where(100 * common >= SIMILAR_PERCENT * union).select("a", "b"), "similar-pairs")


def _distinct_pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def _still_apart(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) that could be similar by ``_rarest_shingles`` but are in different components."""
    rows = stored(rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "apart")
    several = rows.groupBy("shingle").agg(F.max_by("component", F.struct("central", "node")).alias("main"), F.min("component").alias(
        "x"), F.max("component").alias("y")).where("x < y").select("shingle", "main")
    # Sets outside the component of the most central one are few, and only they are held against all others.
    outside = rows.join(several, "shingle").where("component <> main").select(
        "shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "component", "n", "most")))
    return _distinct_pairs(outside.join(rows, "shingle").where(
        (F.col("component_a") != F.col("component")) & (F.col("n_a") <= F.col("most")) & (F.col("n") <= F.col("most_a"))), "node_a", "node")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """Groups of near copies: doc_id, n_shingles and component_id, the smallest id of the group.

    A document without words has no shingle and is a group of its own.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = stored(_per_set(docs, "doc_id bigint, n_shingles bigint, node bigint", lambda ids, nodes, sets: [
        ids, pa.array(np.fromiter(map(len, sets), np.int64, len(sets))), pa.array(nodes)]), "shingle-sets")
    leads = stored(members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "leads")
    likely = _likely(_signatures(docs, frequent_signatures(docs, sample_rows)))
    sets = stored(_per_set(docs, "node bigint, shingles array<bigint>", lambda _, nodes, sets: [
        pa.array(nodes), _lists(sets)], _bitmap(likely.join(leads, "node").select("doc_id"))), "likely-sets")
    rows = stored(_rarest_shingles(sets, _shingle_counts(sets)), "rarest-shingles")
    central = rows.groupBy("shingle").agg(F.max_by("node", F.struct("central", "node")).alias("lead"))
    links = _similar(_distinct_pairs(rows.join(central, "shingle"), "node", "lead"), sets)
    links = links.unionByName(_similar(_still_apart(rows, components(links)), sets))
    lead = leads.join(components(links), "node", "left").select(
        "node", F.col("doc_id").alias("lead"), F.coalesce("component", "node").alias("component"))
    least = lead.groupBy("component").agg(F.min("lead").alias("component_id"))
    named = lead.join(least, "component").select(F.col("node").alias("of"), "component_id")
    return members.join(named, (F.col("node") == F.col("of")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, U64)]).view(np.int64)))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group of near copies, with its own columns."""
    gone = near_copy_groups(docs, doc_id, text).where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(gone, doc_id, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(read_documents(spark, data_dir, "doc_id", "text"))
