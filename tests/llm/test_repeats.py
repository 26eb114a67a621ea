"""Removed passages against a search of every passage in all earlier documents."""

import random

from tallyflow.llm.repeats import without_repeated_passages

SCHEMA = "doc_id bigint, text string, id string, key int, start string"


def _expected(rows, width=50):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - width + 1):
            piece = data[at:at + width]
            first[piece] = min(first.get(piece, float("inf")), float("inf") if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - width + 1):
            if first[data[at:at + width]] < (float("inf") if doc_id is None else doc_id):
                gone[at:at + width] = [True] * width
        spans = sum(here and not before for before, here in zip([False, *gone], gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def _found(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)
    return sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in without_repeated_passages(docs).collect()), key=str)


def test_same_bytes_go_as_by_brute_force(spark):
    rng = random.Random(5)
    words = ["alder", "brook", "côte", "delta", "ё", "fjord", "granite", "h"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(12)]
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        parts = [rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.5 else " ".join(rng.choices(words, k=15))
                 for _ in range(rng.randint(0, 6))]
        rows.append((doc_id, rng.choice(["", " ", "\n"]).join(parts)))
    rows += [(2000, "a" * 500), (2001, "b" + "a" * 130 + "c"), (2002, "ab" * 90), (2003, "ba" * 60), (2004, None), (2005, "")]
    rows += [(None, rows[0][1]), (None, "x" * 49), (3, "y" * 60), (3, "y" * 60), (3, "z" * 50), (4, "y" * 49), (5, "y" * 50 + "z" * 50)]
    rows += [(3000 + k, rows[7][1]) for k in range(5)]
    assert _found(spark, rows) == _expected(rows)


def test_empty_table(spark):
    assert _found(spark, []) == []
