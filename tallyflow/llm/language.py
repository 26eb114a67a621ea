"""Language identification in two steps: the family first, then the language within it.

A text is the distribution of its letter n-grams of one to three bytes. Linear support vector machines,
one for each pair, vote for a family and then for a language of that family, so that closely related
languages are told apart by machines that have seen only those.

The machines are fitted on a bounded sample for each language; every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.ngrams import hashed_ngrams
from tallyflow.llm.storage import stored
from tallyflow.llm.textarrays import text_slices
from tallyflow.session import read_table

LENGTHS = (1, 2, 3)
HASH_BITS = 11
#: Texts that the machines learn from: so many of each language, and so many in all.
SAMPLE_PER_LANGUAGE, SAMPLE_ROWS = 1_000, 6_000
UNKNOWN = "und"

#: ISO 639-1 codes of common languages by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "gu", "pa"),
    "semitic": ("ar", "he", "am"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}

#: Letters stay, with A-Z in lower case; every other ASCII byte becomes a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class PairwiseMachines:
    """A linear machine for each pair of classes; a positive margin is a vote for the first."""

    classes: list[str]
    weights: np.ndarray
    intercepts: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the winning class and how sure its machines are on average, from 0 to 1."""
        votes = np.zeros((len(features), len(self.classes)))
        sure = np.zeros_like(votes)
        margins = features @ self.weights.T + self.intercepts
        for k, (one, other) in enumerate(combinations(range(len(self.classes)), 2)):
            votes[:, one] += margins[:, k] > 0
            votes[:, other] += margins[:, k] <= 0
            chance = 1 / (1 + np.exp(-3 * margins[:, k]))
            sure[:, one] += chance
            sure[:, other] += 1 - chance
        rivals = max(1, len(self.classes) - 1)
        best = np.argmax(votes + sure / (2 * rivals), axis=1)
        return best, sure[np.arange(len(best)), best] / rivals if len(self.classes) > 1 else np.ones(len(best))


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseMachines
    languages: list[PairwiseMachines]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the square roots of the shares of its n-grams, for each length."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    size, parts = 1 << HASH_BITS, []
    for features, whole in hashed_ngrams(data, offsets, LENGTHS, HASH_BITS, _LETTERS):
        at = np.flatnonzero(whole)
        counts = np.bincount((texts[at] << HASH_BITS) | features[at], minlength=(len(offsets) - 1) * size)
        counts = counts.reshape(-1, size).astype(np.float32)
        parts.append(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    return np.sqrt(sum(parts) / len(parts))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(0)):
            features = text_features(data, offsets)
            ends = np.arange(len(features) + 1, dtype=np.int32) * features.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, features.ravel()), batch.column(1).slice(first, len(features))],
                names=["features", "lang"])


def _machine(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, turns: int = 300) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; both classes weigh the same."""
    weights, momentum = np.zeros(features.shape[1] + 1, np.float32), np.zeros(features.shape[1] + 1, np.float32)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    for _ in range(turns):
        ahead = weights + 0.9 * momentum
        slack = np.maximum(0, 1 - signs * (features @ ahead[:-1] + ahead[-1])) * signs * share
        slope = penalty * ahead - 2 * np.append(slack @ features, slack.sum())
        momentum = 0.9 * momentum - 0.25 * slope.astype(np.float32)
        weights = weights + momentum
    return weights[:-1], float(weights[-1])


def _machines(features: np.ndarray, labels: np.ndarray) -> PairwiseMachines:
    classes = sorted(set(labels.tolist()))
    fitted = []
    for one, other in combinations(classes, 2):
        rows = (labels == one) | (labels == other)
        fitted.append(_machine(features[rows], np.where(labels[rows] == one, 1, -1).astype(np.float32)))
    return PairwiseMachines(classes, np.array([w for w, _ in fitted], np.float32).reshape(-1, features.shape[1]),
                            np.array([b for _, b in fitted], np.float32))


def fit(texts: DataFrame) -> LanguageModel | None:
    """Learn from a bounded table (text, lang). None if it has no row."""
    table = texts.mapInArrow(_feature_rows, "features array<float>, lang string").toArrow()
    if not len(table):
        return None
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    languages = np.array(table.column("lang").to_pylist())
    families = np.array([_FAMILY.get(code, code) for code in languages])
    return LanguageModel(_machines(features, families), [
        _machines(features[families == family], languages[families == family]) for family in sorted(set(families))])


def _predictions(model: LanguageModel):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                features = text_features(data, offsets)
                family, family_score = model.families.vote(features)
                found, scores = np.full(len(features), UNKNOWN, object), family_score.astype(float)
                for number, machines in enumerate(model.languages):
                    rows = np.flatnonzero(family == number)
                    language, score = machines.vote(features[rows])
                    found[rows] = np.array(machines.classes, object)[language]
                    scores[rows] *= score
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(features)), pa.array(found, pa.string()), pa.array(scores)],
                    names=["row", "lang_pred", "score"])
    return of_batches


def identified(docs: DataFrame, model: LanguageModel | None, columns: list[str], text_column: str = "text") -> DataFrame:
    """The ``columns`` of ``docs`` as the struct ``row``, the language of the whole text and a score from
    0 to 1. A text that is null or has no letter is ``und`` with score 0, and so is every text without
    a model."""
    text = F.col(text_column)
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(F.struct(*columns).alias("row"), readable.alias("readable")).alias("row"), text.alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    found = rows.mapInArrow(_predictions(model), schema) if model else rows.select(
        "row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("row.row", F.when(F.col("row.readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("row.readable"), F.col("score")).otherwise(0.0).alias("score"))


def language_sample(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Texts with their language: evenly spread rows that satisfy ``learn_from``, at most
    SAMPLE_PER_LANGUAGE of a language and SAMPLE_ROWS in all."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    chosen = (docs.where(learn_from & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
              .orderBy("place", "lang").limit(SAMPLE_ROWS).select("doc_id", F.col("lang").alias("learned")))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .where(F.col("text").rlike(r"\p{L}")).select("text", F.col("learned").alias("lang")), "languages")


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. The labels of every third document are held out of the
    training, so that those rows show how well the machines do."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(language_sample(docs, ~_held_out()))
    return identified(docs, model, ["doc_id"]).select(
        "row.doc_id", _held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
