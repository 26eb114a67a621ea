"""Remove passages that an earlier document already has, found by bucket-pointer refinement.

Every place of a text starts in the bucket of its 8 bytes. A bucket is refined by the buckets that lie
behind it: 8 bytes and the 8 after them name a bucket of 16 bytes, and so on up to the length of a
passage. Names are 64-bit hashes, so that all tasks give equal strings the same name without a sort.

Only few places travel. Passages are put together in runs of neighbours whose least inner bucket is the
same, and three rounds narrow them down:

1. The inner buckets that only one document has are dropped; a Bloom filter of the others is broadcast.
2. Runs that are equal as a whole belong to the earliest document that has them.
3. Where different runs share an inner bucket, at the edges of a repeated passage, their passages are
   compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import matching
from tallyflow.llm.storage import stored
from tallyflow.llm.textarrays import mixed, text_slices
from tallyflow.session import read_table

#: Bytes of a passage, and of the inner strings whose buckets bring equal passages together.
PASSAGE, INNER = 50, 25
#: Passages of one run at most: those that can share one inner string.
_RUN = PASSAGE - INNER + 1
#: Stands for a missing id: such rows come after all others.
_LAST = (1 << 63) - 1


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from those of their beginnings and of their ends ``offset`` later."""
    count = max(0, len(buckets) - offset)
    return mixed(mixed(buckets[:count] + np.uint64(offset)) + buckets[offset:])


def _inner_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the inner string at each place."""
    buckets = data.astype(np.uint64)
    for width in (1, 2, 4):
        buckets = buckets[:-width] | (buckets[width:] << np.uint64(8 * width))
    return _refined(_refined(buckets, 8), INNER - 16)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first passage, number of passages, inner bucket, name) of all runs of a slice."""
    if len(data) < PASSAGE:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    inner = _inner_buckets(data)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(data) - PASSAGE + 1]
    at = np.flatnonzero(np.arange(len(texts)) + PASSAGE <= offsets[texts + 1])
    bucket, owner = _least(inner, _RUN)[at], texts[at]
    new = np.ones(len(at), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))) % _RUN == 0
    begins = np.flatnonzero(new)
    counts = np.diff(np.append(begins, len(at)))
    first = at[begins]
    passages = _refined(inner, PASSAGE - INNER)
    names = mixed(mixed(passages[first] + counts.astype(np.uint64)) + passages[first + counts - 1])
    return owner[begins], first, counts, bucket[begins], names


def _buckets_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct inner buckets of each text."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            owner, _, _, bucket, _ = _runs(data, offsets)
            order = np.lexsort((bucket, owner))
            owner, bucket = owner[order], bucket[order]
            new = np.ones(len(order), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (bucket[1:] != bucket[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(bucket[new].view(np.int64))], names=["bucket"])


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, data, offsets in text_slices(batch.column(2)):
            owner, first, counts, bucket, names = _runs(data, offsets)
            rows = pa.array(owner + first_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((first - offsets[owner]).astype(np.int32)),
                 pa.array((counts + PASSAGE - 1).astype(np.int32)), pa.array(bucket.view(np.int64)), pa.array(names.view(np.int64))],
                names=["id", "key", "start", "length", "bucket", "name"])


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, found.values.field("start").to_numpy(), 1)
            np.add.at(change, found.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["row", "n_removed", "n_spans", "kept"])


def _with_content(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, key, start, content) of ``runs``: their bytes are cut out of the texts, which are read again."""
    of_text = stored(runs.groupBy("id", "key").agg(F.collect_set(F.struct("start", "length")).alias("runs")), "edge-places")
    # A row has one text, and the runs in it are no longer than a few times its bytes.
    content = F.transform("runs", lambda run: F.struct(
        run["start"].alias("start"), F.substring("text", run["start"] + 1, run["length"]).alias("content")))
    found = matching(texts.select("id", "key", "text"), of_text, ["id", "key"])[0].join(of_text, ["id", "key"])
    return found.select("id", "key", F.explode(content).alias("run")).select("id", "key", "run.*")


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, key, start, end) of the passages that a text with a smaller id has, too. Spans overlap."""
    shared = stored(texts.select("text").mapInArrow(_buckets_of_texts, "bucket bigint").groupBy("bucket")
                    .agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("bucket"), "shared-buckets")
    runs = texts.select("id", "key", "text").mapInArrow(
        _runs_of_texts, "id bigint, key bigint, start int, length int, bucket bigint, name bigint")
    runs = stored(matching(runs, shared, ["bucket"])[0], "runs")
    owners = stored(runs.groupBy("bucket", "name").agg(F.min("id").alias("owner")), "owners")
    whole = runs.join(owners, ["bucket", "name"]).where("id > owner").select(
        "id", "key", "start", (F.col("start") + F.col("length")).alias("end"))

    several = stored(owners.groupBy("bucket").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("bucket"), "several")
    unsettled = stored(matching(owners, several, ["bucket"])[0].join(several, "bucket"), "unsettled")
    edges = matching(runs, unsettled, ["bucket", "name"])[0].join(unsettled, ["bucket", "name"]).where("id = owner")
    edges = stored(_with_content(edges.select("id", "key", "start", "length"), texts), "edges")
    places = edges.select("id", "key", "start", "content", F.explode(
        F.sequence(F.lit(0), F.length("content") - PASSAGE)).alias("at"))
    places = places.select("id", "key", (F.col("start") + F.col("at")).alias("start"),
                           F.xxhash64(F.substring("content", F.col("at") + 1, F.lit(PASSAGE))).alias("passage"))
    repeated = stored(places.groupBy("passage").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("passage"),
                      "repeated")
    passages = stored(matching(places, repeated, ["passage"])[0], "passages")
    firsts = stored(passages.groupBy("passage").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
                    .where("owner < last").select("passage", "owner"), "firsts")
    single = matching(passages, firsts, ["passage"])[0].join(firsts, "passage").where("id > owner").select(
        "id", "key", "start", (F.col("start") + PASSAGE).alias("end"))
    return whole.unionByName(single)


def _text_key(text: Column) -> Column:
    return F.xxhash64(text, F.crc32(text))


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8, how many of them are removed
    (``n_removed``) in how many separate spans (``n_spans``), and the bytes that stay (``kept``).

    A byte goes if it lies in a passage of 50 bytes that also starts in a document with a smaller id. A
    null text is empty. Rows without an id come after all others; rows of one id take nothing from each
    other. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(_LAST)).alias("id"), text.alias("text"))
    rows = rows.withColumn("key", _text_key(F.col("text")))

    # A copy of an earlier text goes as a whole; passages are looked for in the other texts.
    keys = stored(rows.where(F.length("text") >= PASSAGE).select("id", "key"), "text-keys")
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(keys.join(firsts, "key").where("id > first").select("id", "key").distinct(), "copies")
    maybe, others = matching(rows, copies, ["id", "key"])
    texts = others.unionByName(maybe.join(copies, ["id", "key"], "left_anti").select(*others.columns))
    copied = maybe.join(copies, ["id", "key"]).select(
        "id", F.length("text").cast("bigint").alias("n_bytes"), F.length("text").cast("bigint").alias("n_removed"),
        F.lit(1).cast("bigint").alias("n_spans"), F.lit("").cast("binary").alias("kept"))

    found = _repeated_spans(texts).groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = stored(found, "spans")
    touched, whole = matching(texts, found, ["id", "key"])
    cut = touched.join(found, ["id", "key"], "left").select(
        F.struct("id", F.length("text").cast("bigint").alias("n_bytes")).alias("row"), "text",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
    cut = cut.mapInArrow(_without_spans, "row struct<id: bigint, n_bytes: bigint>, n_removed bigint, n_spans bigint, kept binary")
    whole = whole.select("id", F.length("text").cast("bigint").alias("n_bytes"), F.lit(0).cast("bigint").alias("n_removed"),
                         F.lit(0).cast("bigint").alias("n_spans"), F.col("text").alias("kept"))
    return whole.unionByName(copied).unionByName(cut.select("row.*", "n_removed", "n_spans", "kept")).select(
        F.when(F.col("id") < _LAST, F.col("id")).alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed, as a digest."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
