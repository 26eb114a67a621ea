"""Packing under tight limits against a plan that places pieces one by one. Lengths are made up for the test."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm import packing
from tallyflow.llm.packing import packing_plan


def placed_one_by_one(counts, limits):
    """Sequences needed when each piece, longest first, goes where it leaves the smallest residual."""
    free = []
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        for _ in range(counts[length]):
            after = np.array(free).reshape(-1, 3) - need
            norms = np.where((after >= 0).all(axis=1), np.square(after / limits).sum(axis=1), np.inf)
            if len(norms) and norms.min() < np.inf:
                free[int(np.argmin(norms))] = after[np.argmin(norms)]
            else:
                free.append(limits - need)
    return len(free)


@pytest.mark.parametrize("limits", [(64, 64, 64 ** 2), (64, 5, 64 ** 2), (64, 64, 1500), (64, 7, 1600)])
def test_every_capacity_holds(limits):
    chosen = random.Random(8)
    counts = Counter(min(36, 1 + int(chosen.expovariate(0.1))) for _ in range(600))
    held, numbers = defaultdict(list), defaultdict(set)
    for length, first, sequences, each, sequence, offset in packing_plan(counts, *limits).tolist():
        for number in range(first, first + sequences * each):
            at, place = divmod(number - first, each)
            held[sequence + at].append((offset + place * length, length))
            numbers[length].add(number)
    assert {length: len(found) for length, found in numbers.items()} == dict(counts)
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= limits[0] and len(pieces) <= limits[1] and sum(n * n for _, n in pieces) <= limits[2]
    assert len(held) <= placed_one_by_one(counts, np.array(limits, float)) * 1.05 + 1


def test_common_words_stay_known_when_memory_is_full(monkeypatch):
    """Texts are made up for the test: some words are in every slice, the others in one only."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    plain, encoded = tokenizer._tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(word for text in texts for word in text.split())
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizer, "_tokenizer", Recorder())
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 100)
    letters = "abcdefgh"
    for n in range(12):
        rare = " ".join(f"{letters[n % 8]}{letters[n // 8]}{a}{b}q" for a in letters for b in letters[:4])
        texts = [f"The river, the Town. It's 25\u00a0km {rare}", None, "", "river... town!, e\u0301t\u00e9 x.y", "the town"]
        tokens, ends = tokenizer.encode(pa.array(texts))
        expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert [tokens[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == expected
    assert encoded.count("the") <= 2 and encoded.count("town") <= 2
