"""Phrases whose words occur together far more often than apart, found best-first.

The score of a phrase is ``1000 * a * n / (l * r)``, rounded down, for the cut into two parts where it is
lowest: ``a``, ``l`` and ``r`` are the occurrences of the phrase and its parts, ``n`` those of all words of
the language. As ``a`` never exceeds ``l`` or ``r``, no phrase that begins or ends with a word of ``f``
occurrences scores above ``1000 * n / f``.

The frontier is the list of frequent words, in order of that bound. Each turn takes the best words and
grows phrases from them, word by word: a phrase is only counted if what it extends is frequent. A language
is settled once its last wanted phrase scores above the bound of all words that are left. In a large corpus
that is after the rarest of the frequent words, and most of the text is never expanded into phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.storage import stored
from tallyflow.llm.textarrays import RollingHash, mixed
from tallyflow.session import read_table

LONGEST_PHRASE = 5
#: Words that a turn takes from the frontier.
TURN_WORDS = 50_000
#: Phrases that a task may hold to see what can be extended. With more of them, all are extended.
MOST_PREFIXES = 2_000_000
_SLICE_BYTES = 3_000_000

_PHRASES = "lang string, phrase string, count bigint"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True


class _Words:
    """The words of consecutive texts: strings, hashes, and how many words follow in the same piece."""

    def __init__(self, texts: pa.Array):
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        offsets -= offsets[0]
        inside = ~_ENDS_WORD[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        bounds = offsets[(offsets > 0) & (offsets < len(data))]
        opens[bounds] = inside[bounds]
        starts = np.flatnonzero(opens)
        letters = np.concatenate([[0], np.cumsum(inside)])
        spans = np.append(letters[starts], letters[-1]).astype(np.int32)
        self.strings = pa.StringArray.from_buffers(len(starts), pa.py_buffer(spans),
                                                   pa.py_buffer(_LOWER[data[inside]]))
        self.text = np.searchsorted(offsets, starts, "right") - 1
        coded = self.strings.dictionary_encode()
        _, ends, known = coded.dictionary.buffers()
        ends = np.frombuffer(ends, np.int32)[:len(coded.dictionary) + 1]
        known = np.frombuffer(known, np.uint8) if known is not None else np.zeros(0, np.uint8)
        self._known = mixed(RollingHash(known).between(ends[:-1], ends[1:]))
        self._codes = coded.indices.to_numpy()
        self.hashes = self._known[self._codes]
        pieces = np.cumsum(_ENDS_PIECE[data])[starts] if len(starts) else starts
        last = np.ones(len(starts), bool)
        last[:-1] = (pieces[1:] != pieces[:-1]) | (self.text[1:] != self.text[:-1])
        ends = np.flatnonzero(last)
        self.following = ends[np.searchsorted(ends, np.arange(len(starts)))] - np.arange(len(starts))

    def among(self, words: np.ndarray) -> np.ndarray:
        """Which words have their hash in the sorted array ``words``."""
        return _among(self._known, words)[self._codes]

    def phrase_hashes(self, places: np.ndarray, size: int) -> np.ndarray:
        hashes = self.hashes[places]
        for k in range(1, size):
            hashes = mixed(hashes * np.uint64(3) + self.hashes[places + k])
        return hashes


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _phrases(size: int, words: np.ndarray | None, shorter: np.ndarray | None):
    """Phrases of ``size`` words with their occurrences, slice by slice. With ``words``, only those that
    begin or end with one; with ``shorter``, only those where the part that does so too is among these."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for first, texts in _slices(pc.fill_null(batch.column(1), "")):
                found = _Words(texts)
                at = np.flatnonzero(found.following >= size - 1)
                if words is not None:
                    taken = found.among(words)
                    begins, ends = taken[at], taken[at + size - 1]
                    chosen = begins | ends
                    at, begins, ends = at[chosen], begins[chosen], ends[chosen]
                if shorter is not None:
                    chosen = ~begins | _among(found.phrase_hashes(at, size - 1), shorter)
                    at, ends = at[chosen], ends[chosen]
                    at = at[~ends | _among(found.phrase_hashes(at + 1, size - 1), shorter)]
                lang = langs.indices.to_numpy()[first + found.text[at]]
                keys = mixed(found.phrase_hashes(at, size) + lang.astype(np.uint64))
                _, where, counts = np.unique(keys, return_index=True, return_counts=True)
                parts = [found.strings.take(pa.array(at[where] + k)) for k in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[where])),
                     pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0],
                     pa.array(counts, pa.int64())], names=["lang", "phrase", "count"])
    return of_batches


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def _hashes(phrases: list[str], size: int) -> np.ndarray:
    words = _Words(pa.array(phrases, pa.string()))
    return np.unique(words.phrase_hashes(np.flatnonzero(words.following == size - 1), size))


def _counted(texts: DataFrame, size: int, words: np.ndarray | None = None, shorter: np.ndarray | None = None) -> DataFrame:
    return texts.mapInArrow(_phrases(size, words, shorter), _PHRASES).groupBy("lang", "phrase").agg(
        F.sum("count").alias("count"))


def _grown(texts: DataFrame, words: list[str], least: int) -> DataFrame:
    """Frequent phrases of two and more words that begin or end with one of ``words``."""
    wanted, shorter, levels = _hashes(words, 1), None, []
    for size in range(2, LONGEST_PHRASE + 1):
        level = stored(_counted(texts, size, wanted, shorter).where(F.col("count") >= least), f"phrases-{size}")
        levels.append(level.withColumn("size", F.lit(size)))
        prefixes = level.select("phrase").distinct().limit(MOST_PREFIXES + 1).toPandas()["phrase"].tolist()
        if not prefixes:
            break
        shorter = _hashes(prefixes, size) if len(prefixes) <= MOST_PREFIXES else None
    grown = levels[0]
    for level in levels[1:]:
        grown = grown.unionByName(level)
    return grown


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _scored(counted: DataFrame, totals: DataFrame, done: DataFrame) -> DataFrame:
    """Scores of the phrases that begin and end with words of ``done`` and that no longer phrase with as
    many occurrences contains. ``counted`` (lang, phrase, count, size) has all of their parts."""
    words = F.split("phrase", " ")
    longer = counted.where("size > 2").withColumn("words", words)
    covered = longer.select("lang", "count", F.explode(F.array(
        _joined(F.slice("words", 1, F.col("size") - 1)), _joined(F.slice("words", 2, F.col("size") - 1)))).alias("phrase"))
    phrases = counted.where("size > 1").withColumn("words", words)
    for place in (F.element_at("words", 1), F.element_at("words", -1)):
        phrases = phrases.withColumn("word", place).join(done, ["lang", "word"], "left_semi").drop("word")
    phrases = phrases.join(covered, ["lang", "phrase", "count"], "left_anti")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k", _joined(F.slice("words", 1, F.col("k"))).alias("left"),
        _joined(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("right"))
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("count").alias("times"))
    cuts = (cuts.join(parts.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
            .join(parts.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]).join(totals, "lang"))
    # Products of three counts need more than 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def _best(scored: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, most: int = 2000, least: int = 100, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``most`` best-scored phrases of each language, of two to five words and at least ``least``
    occurrences: lang, rank, phrase, a, l, r, n, score.

    Words are in lower case (A-Z) and end at a space or tab; phrases don't cross ``.,;:!?`` or line breaks.
    All occurrences count, also overlapping ones. A phrase is left out if a longer one contains it and
    occurs as often. Equal scores are ordered by occurrences, then by the phrase. A null language is
    ``und``; a null text is empty. Languages without such phrases have no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    all_words = stored(_counted(texts, 1), "words")
    totals = stored(all_words.groupBy("lang").agg(F.sum("count").alias("n")), "totals")
    frontier = stored(all_words.where(F.col("count") >= least).join(totals, "lang"), "frontier")
    bound = F.expr("(1000 * n) div count")
    order = F.struct("count", "phrase")

    spark = docs.sparkSession
    counted = frontier.select("lang", "phrase", "count", F.lit(1).alias("size"))
    reached = {row["lang"]: (0, "") for row in totals.collect()}
    settled: set[str] = set()
    best = None
    while True:
        seen = spark.createDataFrame([(lang, *last, lang in settled) for lang, last in reached.items()],
                                     "lang string, last_count bigint, last_phrase string, settled boolean")
        ahead = frontier.join(seen, "lang").where(~F.col("settled") & (order > F.struct("last_count", "last_phrase")))
        turn = ahead.orderBy(bound.desc(), "lang", "count", "phrase").limit(TURN_WORDS).select(
            "lang", "phrase", "count").collect()
        if not turn:
            break
        for row in turn:
            reached[row["lang"]] = max(reached[row["lang"]], (row["count"], row["phrase"]))
        grown = _grown(texts.where(F.col("lang").isin(list({row["lang"] for row in turn}))),
                       list({row["phrase"] for row in turn}), least)
        counted = stored(counted.unionByName(grown).distinct(), "counted")
        seen = spark.createDataFrame([(lang, *last) for lang, last in reached.items()],
                                     "lang string, last_count bigint, last_phrase string")
        taken = order <= F.struct("last_count", "last_phrase")
        done = frontier.join(seen, "lang").where(taken).select("lang", F.col("phrase").alias("word"))
        best = stored(_best(_scored(counted, totals, done), most), "best")
        last = best.where(F.col("rank") == most).select("lang", F.col("score").alias("last_score"))
        next_bound = frontier.join(seen, "lang").where(~taken).groupBy("lang").agg(F.max(bound).alias("bound"))
        settled = {row["lang"] for row in next_bound.join(last, "lang").where("last_score > bound").collect()}
    if best is None:
        best = _best(_scored(counted, totals, counted.select("lang", F.col("phrase").alias("word"))), most)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
