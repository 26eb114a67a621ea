"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of an n-gram in the text. Its value is the naive Bayes log-count ratio: how
much likelier the n-gram is in a toxic text than in another. A logistic regression then weighs these
values. N-grams of four to six bytes cover insults in any language and spelling variants of them.

The classifier is fitted on a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.ngrams import hashed_ngrams
from tallyflow.llm.storage import stored
from tallyflow.llm.textarrays import text_slices
from tallyflow.session import read_table

LENGTHS = (4, 5, 6)
HASH_BITS = 18
#: Labelled rows that the classifier learns from, at most.
SAMPLE_ROWS = 20_000
#: N-grams that get a weight: those whose presence says most about the label.
FEATURES = 3_000
#: Texts are worked on in slices of about this many bytes: each byte begins an n-gram of every length, and
#: all n-grams of a slice are in memory at once.
SLICE_BYTES = 250_000
#: A text with this score or more is toxic.
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hashed n-grams (regression weight times log-count ratio) and the intercept."""

    weights: np.ndarray
    intercept: float


def _present(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs of a slice, of the wanted features only."""
    texts = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    found = []
    for features, whole in hashed_ngrams(data, offsets, LENGTHS, HASH_BITS):
        at = np.flatnonzero(whole & wanted[features] if wanted is not None else whole)
        found.append((texts[at] << HASH_BITS) | features[at])
    pairs = np.concatenate(found)
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=np.int32(-1)) > 0]
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
            texts, features = _present(data, offsets)
            labels = toxic[first + texts]
            for label in (0, 1):
                counts[label] += np.bincount(features[labels == label], minlength=1 << HASH_BITS)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row[seen]) for row in counts)],
                                     names=["feature", "clean", "toxic"])


def _chosen_features(wanted: np.ndarray):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                texts, features = _present(data, offsets, wanted)
                ends = np.searchsorted(texts, np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, features.astype(np.int64)), batch.column(1).slice(first, len(offsets) - 1)],
                    names=["features", "toxic"])
    return of_batches


def fit(texts: DataFrame, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from a bounded table of texts and their labels (1 toxic, 0 not). Without examples of both
    classes every score is the share of toxic rows."""
    rows = texts.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = dict(rows.groupBy("toxic").count().collect())
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if not clean or not toxic:
        return ToxicityModel(weights, 20.0 * (toxic > 0) - 10.0)
    counted = rows.mapInArrow(_class_counts, "feature bigint, clean bigint, toxic bigint")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    feature, in_clean, in_toxic = (counted.column(name).to_numpy() for name in ("feature", "clean", "toxic"))
    ratio = np.log((in_toxic + 0.5) / (toxic + 1)) - np.log((in_clean + 0.5) / (clean + 1))
    gain = np.abs(in_toxic / toxic - in_clean / clean) / np.sqrt((in_toxic + in_clean + 1) / (toxic + clean))
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    ratios = np.zeros(1 << HASH_BITS)
    ratios[feature[best]] = ratio[best]
    table = rows.mapInArrow(_chosen_features(ratios != 0), "features array<bigint>, toxic int").toArrow()
    lists = table.column("features").combine_chunks()
    values = lists.flatten().to_numpy()
    owners = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    learned, intercept = _logistic(owners, values, ratios, table.column("toxic").to_numpy().astype(float))
    return ToxicityModel((learned * ratios).astype(np.float32), float(intercept))


def _logistic(owners: np.ndarray, features: np.ndarray, scale: np.ndarray, labels: np.ndarray,
              penalty: float = 3.0, turns: int = 400) -> tuple[np.ndarray, float]:
    """Regularised logistic regression on sparse rows, by gradient steps of adapted size."""
    weights, intercept = np.zeros(len(scale)), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    values = scale[features]
    squares, square = np.full(len(scale), 1e-8), 1e-8
    for _ in range(turns):
        margin = np.bincount(owners, weights[features] * values, len(labels)) + intercept
        error = (1 / (1 + np.exp(-margin)) - labels) / len(labels)
        slope = np.bincount(features, error[owners] * values, len(scale)) + penalty / len(labels) * weights
        squares += slope ** 2
        square += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(squares)
        intercept -= 0.1 * error.sum() / np.sqrt(square)
    return weights, intercept


def _scores(model: ToxicityModel, text_column: str, columns: list[str]):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = model.weights != 0
        for batch in batches:
            rows = batch.column(0)
            kept = pa.StructArray.from_arrays([rows.field(name) for name in columns], columns)
            for first, data, offsets in text_slices(rows.field(text_column), SLICE_BYTES):
                texts, features = _present(data, offsets, wanted)
                margin = np.bincount(texts, model.weights[features], len(offsets) - 1) + model.intercept
                yield pa.RecordBatch.from_arrays(
                    [kept.slice(first, len(offsets) - 1), pa.array(1 / (1 + np.exp(-margin)))],
                    names=["row", "score"])
    return of_batches


def scored(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
           columns: list[str] | None = None) -> DataFrame:
    """The ``columns`` of ``docs`` (all by default) as the struct ``row``, and the ``score`` of the whole
    text, from 0 to 1. Null and empty texts get the score of a text without known n-grams."""
    columns = columns or docs.columns
    schema = docs.select(F.struct(*columns).alias("row"), F.lit(0.0).alias("score")).schema
    return docs.select(F.struct("*").alias("row")).mapInArrow(_scores(model, text_column, columns), schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` documents that satisfy ``learn_from``, evenly spread."""
    chosen = (labels.where(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def documents_by_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document. Labels of every fourth document are held out of the
    training, so that the scores of those rows show how well the classifier does."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(labelled_sample(docs, read_table(spark, tables_dir, "labels"), ~_held_out()))
    return scored(docs.select("doc_id", "text"), model, columns=["doc_id"]).select(
        "row.doc_id", _held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic_documents(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` whose text isn't toxic, with the columns they came with. The classifier
    learns from ``labels`` and the texts of ``labelled_docs``, by default those of ``docs``."""
    model = fit(labelled_sample(docs if labelled_docs is None else labelled_docs, labels, F.lit(True)))
    return scored(docs, model).where(F.col("score") < THRESHOLD).select("row.*")
