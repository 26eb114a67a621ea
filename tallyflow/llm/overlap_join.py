"""Documents whose sets of word n-grams overlap, by an exact join on prefixes and token combinations.

With a Jaccard similarity of 80 % or more, a set of ``size`` tokens lacks at most ``d = size / 5`` of them
in its partner. So if its tokens are put in one order for all sets, rarest first, and ``d + 1`` of them make
its prefix, the partner has one of these in its own prefix. Rare tokens say much and are indexed singly. A
frequent one, like those of a notice that many texts quote, says little. Frequent tokens are dealt by hash
over small classes and indexed in pairs within a class; as one token of each class may then be shared
without a pair, the prefix is extended by one for each class.

1. Most documents resemble no other. They are found from a part of the tokens: more than ``d`` of these
   occur in no other set.
2. For the others, all tokens are counted and the index is built.
3. Sets that meet in it are compared in full. First each is compared with one set of its index entries,
   the one with the fewest tokens of its own; then only those that are still apart are. Of these, most
   pairs are ruled out by a sketch: each token flips one of its bits, so two sketches never differ in more
   bits than the sets differ in tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import key_filter, matching, with_membership, words_for
from tallyflow.llm.components import connected_components
from tallyflow.llm.shingles import shingle_sets
from tallyflow.llm.storage import stored
from tallyflow.llm.textarrays import mixed, text_slices
from tallyflow.session import read_table

#: The part of all tokens that the first step looks at.
FIRST_PART = 0.3
#: Sets that must hold a token for it to be frequent.
FREQUENT = 32
#: Frequent tokens of a prefix in one class, roughly.
CLASS_TOKENS = 4

#: 64-bit words of a sketch.
SKETCH_WORDS = 8

_TOKEN_BITS = 54
_FIRST_TOKENS = int(FIRST_PART * (1 << _TOKEN_BITS))


def _sets(words: int):
    """(id, size, key, first, tokens) of each text: ``key`` is the same for equal sets only, and ``first``
    the number of tokens in the first part."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                tokens, found = shingle_sets(data, offsets, words)
                sizes = np.diff(found)
                full = np.flatnonzero(sizes)
                keys = np.zeros(len(sizes), np.uint64)
                if len(full):
                    keys[full] = mixed(np.add.reduceat(mixed(tokens + np.uint64(5)), found[full]) + sizes[full].astype(np.uint64))
                below = np.concatenate([[0], np.cumsum(tokens < _FIRST_TOKENS)])
                yield batch.column(0).slice(row, len(sizes)), sizes, keys.view(np.int64), below[found[1:]] - below[found[:-1]], tokens, found
    return of_batches


def _described(words: int):
    def of_batches(batches):
        for ids, sizes, keys, first, _, _ in _sets(words)(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), pa.array(keys), pa.array(first.astype(np.int64))],
                                             names=["id", "size", "key", "first"])
    return of_batches


def _first_tokens(words: int):
    def of_batches(batches):
        for ids, _, _, first, tokens, _ in _sets(words)(batches):
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(first)), first))),
                 pa.array(tokens[tokens < _FIRST_TOKENS].view(np.int64))], names=["id", "token"])
    return of_batches


def _sketches(tokens: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which of the bits of each set are flipped by an odd number of its tokens."""
    bits, sets = 64 * SKETCH_WORDS, len(found) - 1
    places = np.repeat(np.arange(sets), np.diff(found)) * bits + (tokens % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(places, minlength=sets * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(sets, bits), axis=1).view(np.int64)


def _token_lists(words: int):
    def of_batches(batches):
        for ids, _, keys, _, tokens, found in _sets(words)(batches):
            sketches = _sketches(tokens, found)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(keys), pa.ListArray.from_arrays(found.astype(np.int32), tokens.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * SKETCH_WORDS, sketches.ravel())],
                names=["id", "key", "tokens", "sketch"])
    return of_batches


def most_missing(size, percent: int):
    """Tokens of a set of ``size`` that may be missing in a similar one."""
    return size - (percent * size + 99) // 100


def _levels(percent: int) -> np.ndarray:
    """Bounds of levels of sizes. The sizes of similar sets are on one level or on neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(100 * bounds[-1] // percent + 1)
    return np.array(bounds)


def _entries(counts: np.ndarray, tokens: np.ndarray, size: int, level: int, classes: int, percent: int) -> np.ndarray:
    """Index entries of a set on one level: its tokens that other sets hold, too, in order of rarity."""
    needed = most_missing(size, percent) + 1 - (size - len(tokens))
    if needed <= 0 or size < 2:
        return np.zeros(0, np.uint64)
    frequent = np.flatnonzero(counts >= FREQUENT)
    own_class = tokens[frequent] % np.uint64(classes)
    gains = np.ones(len(tokens), np.int64)
    gains[frequent[np.unique(own_class, return_index=True)[1]]] = 0
    end = int(np.searchsorted(np.cumsum(gains), needed)) + 1
    within = frequent < end
    rare = tokens[:end][counts[:end] < FREQUENT]
    order = np.argsort(own_class[within], kind="stable")
    own_class, often = own_class[within][order], tokens[frequent[within]][order]
    entries, apart = [mixed(rare)], 1
    while apart < len(often) and (same := own_class[apart:] == own_class[:-apart]).any():
        entries.append(mixed(mixed(often[:-apart][same]) + often[apart:][same]))
        apart += 1
    return mixed(np.concatenate(entries) + np.uint64(level))


def _indexed(percent: int):
    bounds = _levels(percent)
    classes = np.maximum(1, most_missing(bounds, percent) // CLASS_TOKENS)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, owners, entries = batch.column(0).to_numpy(), [], []
            for row, (size, shared) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                counts = shared.values.field("count").to_numpy()
                tokens = shared.values.field("token").to_numpy().view(np.uint64)
                order = np.lexsort((tokens, counts))
                level = int(np.searchsorted(bounds, size, "right"))
                for one in (level, level + 1):
                    found = _entries(counts[order], tokens[order], size, one, int(classes[one - 1]), percent)
                    owners.append(np.full(len(found), row))
                    entries.append(found)
            owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[owners]), pa.array(np.concatenate(entries).view(np.int64) if entries else [], pa.int64())],
                names=["node", "entry"])
    return of_batches


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    either = F.size("tokens_a") + F.size("tokens_b") - common
    return pairs.where(100 * common >= percent * either).select("a", "b")


def _may_be_similar(percent: int) -> Column:
    """False only where sizes or sketches show that two sets differ in too many tokens."""
    differing = sum((F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("other_sketch")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    differing = F.greatest(differing, F.abs(F.col("size") - F.col("other_size")))
    return differing * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("other_size"))


def _candidates(texts: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, id, key, tokens) of the sets that may be similar to another one, one of each equal ones."""
    unlike = described.groupBy("key").agg(F.min("id").alias("id"), F.any_value("size").alias("size"),
                                          F.any_value("first").alias("first"))
    unlike = stored(unlike, "unlike")

    def of_ids(ids: DataFrame) -> DataFrame:
        hashes = ids.select(F.xxhash64("id").alias("hash"))
        size = words_for(hashes.count())
        return with_membership(texts.withColumn("hash", F.xxhash64("id")), "hash",
                               key_filter(hashes, "hash", size), size, "wanted").where("wanted").select("id", "text")

    tokens = of_ids(unlike).mapInArrow(_first_tokens(words), "id bigint, token bigint")
    shared = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("token"), "shared")
    may_be, _ = matching(tokens, shared, ["token"])
    shared_first = may_be.join(shared, "token", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
    own = F.col("first") - F.coalesce("shared", F.lit(0))
    left = stored(unlike.join(shared_first, "id", "left").where(100 * (F.col("size") - own) >= percent * F.col("size"))
                  .select("id", "key"), "left")
    sets = of_ids(left).mapInArrow(_token_lists(words), "id bigint, key bigint, tokens array<bigint>, sketch array<bigint>")
    return stored(sets.join(left, ["id", "key"], "left_semi").withColumn("node", F.monotonically_increasing_id()), "sets")


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """(id, component) for the nodes of ``sets`` that are linked."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    shared = tokens.join(counts, "token").groupBy("node").agg(F.collect_list(F.struct("count", "token")).alias("shared"))
    shared = shared.join(sets.select("node", F.size("tokens").alias("size")), "node")
    index = stored(shared.select("node", "size", "shared").mapInArrow(_indexed(percent), "node bigint, entry bigint")
                   .join(shared.select("node", (F.col("size") - F.size("shared")).alias("own")), "node"), "index")
    heads = index.groupBy("entry").agg(F.min(F.struct("own", "node")).alias("head"), F.count(F.lit(1)).alias("sets"))
    index = stored(index.join(heads.where("sets > 1").select("entry", F.col("head.node").alias("head")), "entry")
                   .select("entry", "node", "head"), "meetings")

    stars = index.where("node <> head").groupBy("node", "head").count().groupBy("node").agg(
        F.max_by("head", F.struct("count", -F.col("head"))).alias("b")).select(F.col("node").alias("a"), "b")
    links = stored(_confirmed(stars, sets, percent), "links")
    first = stored(connected_components(links), "components")

    members = index.join(first.withColumnRenamed("id", "node"), "node", "left").select(
        "entry", "node", F.coalesce("component", "node").alias("component"))
    split = members.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    traits = sets.select("node", F.size("tokens").alias("size"), "sketch")
    members = stored(members.join(split, "entry").join(traits, "node").select(
        "entry", "node", "component", "size", "sketch"), "apart")
    others = members.select("entry", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "size", "sketch")))
    pairs = members.join(others, "entry").where((F.col("component") < F.col("other_component")) & _may_be_similar(percent))
    pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    return connected_components(links.unionByName(_confirmed(stored(pairs, "pairs"), sets, percent)))


def overlapping_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct n-grams of ``shingle_words`` words) and
    ``component_id``, the smallest id that it reaches by links.

    Documents are linked if at least ``percent`` hundredths (60 or more) of the n-grams of either are in
    both. A text with fewer words has one n-gram, all its words; one without words, or null, has none and
    is linked with nothing. Rows without an id are linked with nothing and have a null ``component_id``.
    Rows that repeat an id are judged by their own texts. Other columns are ignored.
    """
    if not 60 <= percent <= 100:
        raise ValueError(f"percent must be 60 to 100, not {percent}")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(_described(shingle_words), "id bigint, size bigint, key bigint, first bigint"), "described")
    full = described.where("size > 0 and id is not null")
    sets = _candidates(texts.where("id is not null"), full, shingle_words, percent)
    linked = _linked(sets, percent)
    groups = sets.select("key", "id", "node").join(linked.withColumnRenamed("id", "node"), "node")
    least = groups.groupBy("component").agg(F.min("id").alias("least"))
    groups = groups.join(least, "component").select("key", "least").distinct()
    same = full.groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    same = stored(same.join(groups, "key", "left").where("copies > 1 or least is not null")
                  .select("key", F.coalesce("least", "first_id").alias("component")), "groups")
    rows = described.join(same, "key", "left")
    component = F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.coalesce("component", "id")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"))


def documents_by_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 80 % common sequences of five words."""
    return overlapping_documents(read_table(spark, tables_dir, "documents"))
