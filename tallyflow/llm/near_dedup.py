"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Each hash permutation gives two values of the set, its
minimum and its maximum, so 126 permutations give 252 values. Six values make a band; two sets that
agree in any of the 42 bands meet in a bucket. Sets with a Jaccard similarity of 0.8 meet with a
probability of 1 - 3e-6, more similar ones more surely.

Buckets only propose. A link counts when the full sets of both documents confirm it. Equal sets are
one set from the start, and linked documents become one component early, so the pairs within a group
of copies are never listed:

1. Every set is compared with one head: the smallest document of its buckets that it meets most often.
2. What is still apart in some bucket is compared component by component: each document of the smaller
   component with all documents of the larger one, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import key_filter, matching, with_membership, words_for
from tallyflow.llm.components import connected_components
from tallyflow.llm.shingles import shingle_sets
from tallyflow.llm.storage import TEXT_ROWS, stored
from tallyflow.llm.textarrays import mixed, text_slices
from tallyflow.session import read_table

PERMUTATIONS, BAND_VALUES = 126, 6
BANDS = 2 * PERMUTATIONS // BAND_VALUES
#: Sketches keep one bit of each value. Sets with a similarity of 0.8 differ in 25 bits of 252 on
#: average; in more than this many with a probability of about 2e-6, as rare as a missed bucket.
SKETCH_DIFFERENCE = 49
#: Documents of one side of a comparison that a task holds at once.
BLOCK = 256

_random = np.random.default_rng(64)
_FACTORS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)

_SIGNATURE = "id bigint, size bigint, key1 bigint, key2 bigint, bands array<bigint>, sketch array<bigint>"


def _min_max_values(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum and maximum of each set under each permutation, one row a set."""
    codes = mixed(shingles + np.uint64(1)).astype(np.uint32)
    values = np.empty((len(starts), 2, PERMUTATIONS), np.uint32)
    for k in range(PERMUTATIONS):
        permuted = codes * _FACTORS[k]
        permuted += _TERMS[k]
        values[:, 0, k] = np.minimum.reduceat(permuted, starts)
        # A band holds minima and maxima of different permutations.
        values[:, 1, (k + BAND_VALUES // 2) % PERMUTATIONS] = np.maximum.reduceat(permuted, starts)
    half = BAND_VALUES // 2
    return values.reshape(len(starts), 2, BANDS, half).transpose(0, 2, 1, 3).reshape(len(starts), -1)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a two-dimensional array as lists of signed 64-bit numbers."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).view(np.int64).ravel())


def _signatures(size: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                shingles, found = shingle_sets(data, offsets, size)
                sizes = np.diff(found)
                full = np.flatnonzero(sizes)
                keys = np.zeros((2, len(sizes)), np.uint64)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                sketch = np.zeros((len(sizes), 4), np.uint64)
                if len(full):
                    starts = found[full]
                    keys[0, full] = np.add.reduceat(mixed(shingles + np.uint64(2)), starts)
                    keys[1, full] = np.add.reduceat(mixed(shingles + np.uint64(3)), starts)
                    values = _min_max_values(shingles, starts)
                    hashes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
                    for k in range(BAND_VALUES):
                        hashes = mixed(hashes + values[:, k::BAND_VALUES])
                    bands[full] = hashes
                    bits = np.zeros((len(full), 256), np.uint8)
                    bits[:, :values.shape[1]] = (values * np.uint32(0x9E3779B1)) >> np.uint32(31)
                    sketch[full] = np.packbits(bits, axis=1).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes.astype(np.int64)),
                     *(pa.array(key.view(np.int64)) for key in keys), _lists(bands), _lists(sketch)],
                    names=["id", "size", "key1", "key2", "bands", "sketch"])
    return of_batches


def _sets(size: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                shingles, found = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1),
                     pa.ListArray.from_arrays(found.astype(np.int32), shingles.view(np.int64))],
                    names=["id", "shingles"])
    return of_batches


def _confirmed(percent: int):
    """Pairs of a query and a target of one block whose full sets are alike enough."""
    def of_block(block: pa.Table) -> pa.Table:
        asks = block.column("asks")
        few, many = sorted((block.filter(asks), block.filter(pc.invert(asks))), key=len)
        pairs = []
        lists = many.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) and len(many) else lists
        if len(few) and len(many):
            values, ids = lists.flatten().to_numpy(), many.column("id").to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            for one, shingles in zip(few.column("id").to_pylist(), few.column("shingles"), strict=True):
                own = shingles.values.to_numpy()
                at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                common = np.add.reduceat((own[at] == values).astype(np.int64), starts)
                alike = 100 * common >= percent * (sizes + len(own) - common)
                pairs += [(one, other) for other in ids[alike].tolist() if other != one]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()),
                         "b": pa.array([b for _, b in pairs], pa.int64())})
    return of_block


def _links(queries: DataFrame, targets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between ``queries`` (id, team) and the ``targets`` (id, team) of the same team.
    Teams of any size are compared in blocks of about BLOCK by BLOCK documents."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    sizes = stored(parts(queries, "q_parts").join(parts(targets, "t_parts"), "team"), "teams")

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "team").select(
            "id", "team", F.lit(own == "q").alias("asks"),
            F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other))

    return (placed(queries, "q", "t").unionByName(placed(targets, "t", "q")).join(sets, "id")
            .groupBy("team", "q", "t").applyInArrow(_confirmed(percent), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, the number of its distinct shingles, the smallest id of its
    group of near duplicates, and whether it is that one.

    Documents are linked when their sets have at least ``percent`` hundredths of their union in common,
    and a group is all that links reach. Texts without words (null, empty, white space) are linked with
    nothing. Rows without an id are their own group, with a null ``component_id``, and are kept. Ids
    should be unique; rows that repeat an id are judged by their own texts.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signatures = stored(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures", TEXT_ROWS)
    full = signatures.where("size > 0 and id is not null")
    groups = _components(texts, full, shingle_words, percent)

    same = full.groupBy("key1", "key2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    same = stored(same.join(groups, same["first"] == groups["id"], "left")
                  .where("copies > 1 or component is not null")
                  .select("key1", "key2", F.coalesce("component", "first").alias("component")), "classes")
    linked = signatures.select("id", "size", "key1", "key2").join(same, ["key1", "key2"], "left")
    component = F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.coalesce("component", "id")).otherwise(F.col("id"))
    return linked.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                         component.alias("component_id"),
                         F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _components(texts: DataFrame, full: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(id, component) of the linked sets, each named by its smallest document."""
    buckets = full.select(F.explode("bands").alias("bucket"), "id", "size", "key1", "key2", "sketch")
    shared = stored(buckets.groupBy("bucket").agg(F.min("key1").alias("low"), F.max("key1").alias("high"))
                    .where("low <> high").select("bucket"), "buckets")
    words = words_for(shared.count())
    met = with_membership(buckets, "bucket", key_filter(shared, "bucket", words), words, "met").where("met")
    members = stored(met.groupBy("bucket", "key1", "key2").agg(
        F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("sketch").alias("sketch"))
        .select("bucket", "id", "size", "sketch"), "members")

    ids = members.select("id").distinct().select(F.xxhash64("id").alias("hash"))
    words = words_for(ids.count())
    texts = with_membership(texts.withColumn("hash", F.xxhash64("id")), "hash",
                            key_filter(ids, "hash", words), words, "needed").where("needed")
    sets = stored(texts.select("id", "text").mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>"),
                  "sets", TEXT_ROWS)

    heads = stored(members.groupBy("bucket").agg(F.min("id").alias("head")), "heads")
    stars = stored(members.join(heads, "bucket").where("id <> head").groupBy("id", "head").count()
                   .groupBy("id").agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("team")), "stars")
    links = stored(_links(stars, stars.select(F.col("team").alias("id"), "team").distinct(), sets, percent), "links")
    first = stored(connected_components(links), "components")

    apart = _meetings_between_components(members, first)
    teams = apart.select("team").distinct()
    everyone = members.select("id").distinct().join(first, "id", "left").select(
        "id", F.coalesce("component", "id").alias("team")).join(teams, "team", "left_semi")
    more = _links(apart, everyone, sets, percent)
    return connected_components(first.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def _meetings_between_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """(id, team): documents and the other, larger components that they meet in a bucket. Where the
    other is a single document, sketches and sizes must allow a link with it."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("weight"))
    named = components.join(sizes, "component").select("id", "component", "weight")
    members = stored(members.join(named, "id", "left").select(
        "bucket", "id", "size", "sketch", F.coalesce("component", "id").alias("team"),
        F.coalesce("weight", F.lit(1)).alias("weight")), "members")
    teams = members.groupBy("bucket", "team").agg(
        F.any_value("weight").alias("other_weight"), F.any_value("sketch").alias("other_sketch"),
        F.min("size").alias("least"), F.max("size").alias("most")).withColumnRenamed("team", "other")
    mixed_buckets = teams.groupBy("bucket").agg(F.count(F.lit(1)).alias("teams")).where("teams > 1").select("bucket")
    teams = stored(teams.join(mixed_buckets, "bucket"), "teams")
    differing = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("other_sketch")[k])) for k in range(4)), F.lit(0))
    meets = members.join(teams, "bucket").where(
        (F.struct("weight", "team") < F.struct("other_weight", "other"))
        & (F.col("size") * 5 >= F.col("least") * 4) & (F.col("most") * 5 >= F.col("size") * 4)
        & ((F.col("other_weight") > 1) | (differing <= SKETCH_DIFFERENCE)))
    return stored(meets.select("id", F.col("other").alias("team")).distinct(), "meetings")


def documents_by_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and which one of each stays."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=2)


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are near duplicates of a document with a smaller id. Only
    rows that may go are moved. An id that is repeated stays if any of its rows is to stay."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, percent)
    gone = stored(groups.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("gone"))
                  .agg(F.bool_or("kept").alias("kept")).where("not kept").select("gone"), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("gone"))
    near, others = matching(rows, gone, ["gone"])
    return others.unionByName(near.join(gone, "gone", "left_anti")).select("row.*")
