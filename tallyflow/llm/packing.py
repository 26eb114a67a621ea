"""Best-fit packing of tokenised documents into training sequences.

A sequence has a capacity of tokens and may also have one of documents and one of attention cost (the
sum of squared lengths). Pieces are taken from the longest to the shortest; each goes to the sequence
that it leaves with the smallest residual, the norm of what remains of every capacity.

Pieces of one length are alike, and so are sequences with the same residuals. The plan therefore is made
from the number of pieces of each length, at most one for each token of capacity, and places whole runs
of pieces at once. Its size depends on the capacity, not on the number of documents. The documents then
find their places side by side, by their number among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyflow.llm.numbering import numbered
from tallyflow.llm.storage import TEXT_ROWS, stored
from tallyflow.session import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a worker process remembers from one slice of text to the next.
_REMEMBERED_WORDS = 300_000
#: Words that the tokenizer takes at once; it needs about a kilobyte for each of them meanwhile.
_ENCODED_WORDS = 5_000
_SLICE_BYTES = 2_000_000

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of many texts. Words between ASCII white space are encoded once and looked up after
    that; the tokenizer drops white space, merges nothing across it and has lower case only."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        # Each known word has a number; the ids of word n are ids[ends[n]:ends[n + 1]].
        self._numbers: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int32)
        self._slices_with = np.zeros(0, np.int32)

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._numbers.update(zip(words, range(len(self._numbers), len(self._numbers) + len(words)), strict=True))
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths, dtype=np.int32)])
        self._slices_with = np.concatenate([self._slices_with, np.zeros(len(words), np.int32)])

    def _forget(self) -> None:
        """Keep the words that came up in several slices; if these are too many, start anew."""
        kept = np.flatnonzero(self._slices_with > 1)
        if len(kept) > _REMEMBERED_WORDS // 2:
            kept = kept[:0]
        words = np.array(list(self._numbers), object)[kept].tolist()
        ids, lengths = self._ids_of(kept)
        self._numbers, self._ids, self._ends = {}, self._ids[:0], self._ends[:1]
        self._slices_with = self._slices_with[:0]
        self._add(words, ids, lengths)

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words side by side, and how many each word has."""
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        ends = np.cumsum(lengths, dtype=np.int32)
        return self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum(), dtype=np.int32)], lengths

    def _learn(self, words: list[str]) -> None:
        """Encode words of letters in one go: each ends with its first token that ends a word. Where that
        doesn't hold, and for all other words, encode them one by one."""
        plain, rest = [], []
        for word in words:
            (plain if word.isalpha() else rest).append(word)
        if plain:
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(plain) and ends[-1] == len(ids):
                self._add(plain, ids, np.diff(ends, prepend=0))
            else:
                rest = words
        found = [encoding.ids for encoding in self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self._add(rest, np.array(list(chain.from_iterable(found)), np.int64), np.array([len(ids) for ids in found], np.int64))

    def _numbers_of(self, words: list[str]) -> np.ndarray:
        """Numbers of distinct words. Letters and the full stops and commas after them are separate tokens."""
        known = self._numbers
        numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        if not len(unknown):
            return numbers
        whole, joined, stems, tails = [], [], [], []
        for word in (words[place] for place in unknown.tolist()):
            stem = word.rstrip(".,")
            if len(stem) < len(word) and stem.isalpha():
                joined.append(word)
                stems.append(stem)
                tails.append(word[len(stem):])
            else:
                whole.append(word)
        new = list(dict.fromkeys(chain(whole, (part for part in chain(stems, tails) if part not in known))))
        for start in range(0, len(new), _ENCODED_WORDS):
            self._learn(new[start:start + _ENCODED_WORDS])
        if joined:
            parts = np.empty(2 * len(joined), np.int64)
            parts[::2] = np.fromiter(map(known.get, stems), np.int64, len(joined))
            parts[1::2] = np.fromiter(map(known.get, tails), np.int64, len(joined))
            ids, lengths = self._ids_of(parts)
            self._add(joined, ids, lengths.reshape(-1, 2).sum(axis=1))
        return np.fromiter(map(known.get, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts side by side, and the offsets of the texts among them."""
        if len(self._numbers) > _REMEMBERED_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        numbers = self._numbers_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        self._slices_with[numbers] += 1
        tokens, counts = self._ids_of(numbers[coded.indices.to_numpy()])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return tokens, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process: the words that it knows need no encoding."""
    return WordTokenizer(tokenizer_json)


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def _pieces(tokenizer_json: str, capacity: int, with_ids: bool):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                tokens, ends = tokenizer.encode(texts)
                rows = []
                for k in range(len(texts)):
                    ids = np.append(tokens[ends[k]:ends[k + 1]], END_OF_DOCUMENT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((first + k, piece, start, len(part), zlib.crc32(part.tobytes()), part))
                owners, *numbers, parts = zip(*rows, strict=True)
                columns = [batch.column(0).take(pa.array(owners)), pa.array(numbers[0], pa.int32()),
                           *(pa.array(x, pa.int64()) for x in numbers[1:])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)
        pa.default_memory_pool().release_unused()
    return of_batches


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with id 0, and cut those longer than ``capacity``. A null text is
    empty and has the closing id only."""
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_pieces(tokenizer_json, capacity, with_ids), _PIECE + ", ids array<int>" * with_ids)


def packing_plan(counts: dict[int, int], capacity: int, most_documents: int | None = None,
                 most_attention: int | None = None) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length. A row (length, first, sequences, each, sequence,
    offset) puts pieces ``first``, ``first + 1``, ... of that length, ``each`` of them to a sequence,
    into consecutive sequences from ``sequence`` on, at ``offset``."""
    limits = np.array([capacity, most_documents or 0, most_attention or 0], float)
    if most_attention and max(counts, default=0) ** 2 > most_attention:
        raise ValueError("A single piece exceeds the attention cost of a sequence.")
    bound = limits > 0
    open_runs: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need = np.where(bound, [length, 1, length * length], 0)
        first, left = 0, counts[length]
        while left:
            states = np.array(list(open_runs), float).reshape(-1, 3)
            after = states - need
            norms = np.where((after >= 0).all(axis=1), np.square(after / np.maximum(limits, 1)).sum(axis=1), np.inf)
            if len(norms) and norms.min() < np.inf:
                state = tuple(int(x) for x in states[np.argmin(norms)])
                start, free = open_runs[state].pop()
                if not open_runs[state]:
                    del open_runs[state]
            else:
                state, start, free = tuple(int(x) for x in limits), sequences, None
            each = min(int(have // take) for have, take in zip(state, need, strict=True) if take)
            each = min(each, left)
            used = left // each if free is None else min(free, left // each)
            if free is None:
                sequences += used
            elif used < free:
                open_runs.setdefault(state, []).append((start + used, free - used))
            plan.append((length, first, used, each, start, capacity - state[0]))
            rest = tuple(int(x) for x in np.array(state) - each * need)
            if rest[0] and (rest[1] or not bound[1]) and (rest[2] or not bound[2]):
                open_runs.setdefault(rest, []).append((start, used))
            first += used * each
            left -= used * each
    return np.array(plan, np.int64).reshape(-1, 6)


def _places(plan: np.ndarray):
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0].astype(np.uint64) << np.uint64(44)) | plan[:, 1].astype(np.uint64)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "number"))
            key = (length.astype(np.uint64) << np.uint64(44)) | number.astype(np.uint64)
            run = plan[np.searchsorted(keys, key, "right") - 1] if len(plan) else np.zeros((0, 6), np.int64)
            sequence, place = np.divmod(number - run[:, 1], np.maximum(run[:, 3], 1))
            names = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(run[:, 4] + sequence),
                 pa.array(run[:, 5] + place * length)], names=[*names, "sequence_id", "offset"])
    return of_batches


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, most_documents: int | None = None,
           most_attention: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see :func:`token_pieces`)."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity, most_documents, most_attention)
    ranked = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number", sum(counts.values()))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*pieces.columns, "number").mapInArrow(_places(plan), schema)


def packed_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the training sequences. A sequence is full when its tokens,
    its documents or their attention cost are; the latter two allow all that its tokens do."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return packed(stored(token_pieces(docs, tokenizer_json, with_ids=with_ids), "pieces", TEXT_ROWS),
                  SEQUENCE_TOKENS, SEQUENCE_TOKENS, SEQUENCE_TOKENS ** 2)


def documents_in_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents. The tokenizer's folder is taken from TOKENIZER_DIR."""
    return packed_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
