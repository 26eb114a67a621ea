"""Shards of nearly equal bytes by k-d tree partitioning.

Documents are points whose dimensions are metadata of the text: its size and its checksum. The tree is
grown level by level. Every node that stands for several shards is split along its widest dimension, at
the weighted median (for an odd number of shards the matching quantile), until each leaf is one shard of
the target size.

The quantiles of all nodes of a level are found together, from small histograms that narrow in on them;
no row moves for it. Equal texts are one point and stay together, unless their group is too large for
equal shards: then its rows are dealt out by a hash of their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.numbering import numbered
from tallyflow.llm.storage import stored
from tallyflow.session import read_table

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Bins of a histogram.
BINS = 2048
#: Rows of one bin stay on one side of a split while they hold less than this share of a shard.
TOGETHER = 0.002


def _points(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every document with its size, its checksum and its coordinates, all from 0 to 1. The size is spread
    by its logarithm, and texts of one size are told apart by their checksums."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    checksum = F.col("text_crc32") / float(1 << 32)
    return rows.select("*", (F.log2(F.col("size") + checksum) / 40).alias("x0"), checksum.alias("x1"),
                       (F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / float(1 << 40)).alias("dealt"), F.lit(0).alias("shard"))


def _of_node(values: dict[int, float], shards: int) -> Column:
    """The value for a row's node. Nodes are named by their first shard, so there are few."""
    return F.get(F.array(*(F.lit(float(values.get(node, 0.0))) for node in range(shards))), F.col("shard"))


def _narrowed(points: DataFrame, value: Column, low: dict[int, float], high: dict[int, float],
              before: dict[int, float], goal: dict[int, float], shards: int) -> tuple[dict, dict, dict, dict]:
    """For each node, the bin between ``low`` and ``high`` that the goal falls into: its bounds, the bytes
    before it and its own."""
    start, end = _of_node(low, shards), _of_node(high, shards)
    inside = points.select("shard", "size", value.alias("value"), start.alias("start"), end.alias("end")).where(
        F.col("shard").isin(*low) & (F.col("value") >= F.col("start")) & (F.col("value") < F.col("end")))
    place = F.floor((F.col("value") - F.col("start")) / (F.col("end") - F.col("start")) * BINS).cast("int")
    bins = inside.groupBy("shard", F.least(place, F.lit(BINS - 1)).alias("bin")).agg(
        F.sum("size").alias("bytes"), F.min("value").alias("least"), F.max("value").alias("most"))
    new_low, new_high, own = dict(low), dict(high), dict.fromkeys(low, 0)
    before, done = dict(before), set()
    for node, _, size, least, most in sorted(bins.collect()):
        if node in done:
            continue
        new_low[node], new_high[node], own[node] = least, most * (1 + 1e-15) + 1e-300, size
        if before[node] + size >= goal[node]:
            done.add(node)
        else:
            before[node] += size
            new_low[node] = new_high[node]
            own[node] = 0
    return new_low, new_high, before, own


def _split(points: DataFrame, nodes: dict[int, int], shards: int, shard_bytes: float) -> DataFrame:
    """Split every node of several shards in two."""
    found = points.where(F.col("shard").isin(*nodes)).groupBy("shard").agg(
        F.sum("size").alias("bytes"), *(f(f"x{k}").alias(f"{f.__name__}{k}") for k in (0, 1) for f in (F.min, F.max))).collect()
    widest, low, high, goal = {}, {}, {}, {}
    for row in found:
        node = row["shard"]
        axis = max((0, 1), key=lambda k: row[f"max{k}"] - row[f"min{k}"])
        widest[node], low[node], high[node] = axis, row[f"min{axis}"], row[f"max{axis}"] + 1e-9
        goal[node] = row["bytes"] * (nodes[node] // 2) / nodes[node]
    if not found:
        return points
    value = F.when(_of_node(widest, shards) == 0, F.col("x0")).otherwise(F.col("x1"))
    before = dict.fromkeys(low, 0)
    for _ in range(2):
        low, high, before, own = _narrowed(points, value, low, high, before, goal, shards)

    # Rows of the last bin go to the nearer side together; many bytes of equal texts are dealt out.
    cut, large = {}, [node for node in low if own[node] > TOGETHER * shard_bytes]
    for node in low:
        cut[node] = 1.0 if before[node] + own[node] / 2 <= goal[node] else 0.0
    if large:
        within = points.where((value >= _of_node(low, shards)) & (value < _of_node(high, shards)))
        dealt_low, dealt_high, dealt_before, dealt_own = _narrowed(
            within, F.col("dealt"), dict.fromkeys(large, 0.0), dict.fromkeys(large, 1.0), {n: before[n] for n in large}, goal, shards)
        for node in large:
            take = dealt_before[node] + dealt_own[node] / 2 <= goal[node]
            cut[node] = dealt_high[node] if take else dealt_low[node]
    left = (value < _of_node(low, shards)) | ((value < _of_node(high, shards)) & (F.col("dealt") < _of_node(cut, shards)))
    right = _of_node({node: nodes[node] // 2 for node in low}, shards).cast("int")
    return points.withColumn("shard", F.when(left, F.col("shard")).otherwise(F.col("shard") + right))


def balanced_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``: shards 0 to ``shards`` - 1 of nearly
    equal bytes, or as many as ``target_bytes`` asks for, and gapless places in them. A null text is empty."""
    points = stored(_points(docs, id_column, text_column), "points")
    rows, total = points.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, -(-total // target_bytes))
    nodes = {0: shards}
    while any(count > 1 for count in nodes.values()):
        open_nodes = {node: count for node, count in nodes.items() if count > 1}
        # Written at every level: the next one reads each row's node many times.
        points = stored(_split(points, open_nodes, shards, total / shards), "points")
        for node, count in open_nodes.items():
            nodes[node], nodes[node + count // 2] = count // 2, count - count // 2
    placed = stored(points.select("id", "size", "text_crc32", "shard"), "shards")
    return numbered(placed, "shard", ["id", "text_crc32"], "slot", rows).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
