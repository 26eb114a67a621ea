"""Links between documents against a comparison of all pairs. The texts are made up for the test."""

import random
import re

import pytest

from tallyflow.llm import overlap_join as module
from tallyflow.llm.overlap_join import overlapping_documents

SCHEMA = "doc_id long, text string"


def ngrams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def compared_one_by_one(rows, size, percent):
    sets = [(number, ngrams(text, size)) for number, text in rows]
    component = {number: number for number, _ in rows}
    for k, (one, own) in enumerate(sets):
        for other, others in sets[:k]:
            if own and others and 100 * len(own & others) >= percent * len(own | others):
                low, high = sorted((component[one], component[other]))
                component = {n: low if c == high else c for n, c in component.items()}
    return sorted((number, len(own), component[number]) for number, own in sets)


def made_up_documents(count, longest):
    """Texts that are new, changed copies of earlier ones, or mostly the same notice."""
    chosen = random.Random(13)
    notice = [f"notice{k}" for k in range(40)]
    texts = []
    for _ in range(count):
        kind = chosen.random()
        if kind < 0.35 or not texts:
            words = [f"w{chosen.randint(0, 300)}" for _ in range(chosen.randint(0, longest))]
        elif kind < 0.75:
            words = list(chosen.choice(texts[:20]))
            for _ in range(chosen.randint(0, 1 + len(words) // 60)):
                words[chosen.randrange(len(words) or 1):][:1] = ["changed"]
                words.insert(chosen.randint(0, len(words)), f"new{chosen.randint(0, 9)}")
        else:
            words = notice[:chosen.randint(25, 40)] + [f"own{chosen.randint(0, 50)}" for _ in range(chosen.randint(0, 6))]
        texts.append(words)
    return [(number * 3 + 1, " ".join(words)) for number, words in enumerate(texts)]


@pytest.mark.parametrize("size, percent, frequent", [(5, 80, 3), (2, 60, 8), (1, 90, 1000)])
def test_links_are_those_of_all_pairs(spark, monkeypatch, size, percent, frequent):
    monkeypatch.setattr(module, "FREQUENT", frequent)
    rows = made_up_documents(220, 150)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(row) for row in overlapping_documents(docs, size, percent).collect())
    assert found == compared_one_by_one(rows, size, percent)


def test_odd_rows(spark):
    long_text = " ".join(f"w{k}" for k in range(100_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (9, "One two"), (5, "one TWO"), (6, "one two three"), (7, long_text),
            (8, long_text + " more"), (None, "one two"), (4, "once"), (4, "one two")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as id", "1 as size", "'x' as key", "2 as component")
    found = sorted((tuple(row) for row in overlapping_documents(docs).collect()), key=str)
    assert found == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (9, 1, 4), (5, 1, 4), (6, 1, 6), (7, 99_996, 7),
                            (8, 99_997, 7), (None, 1, None), (4, 1, 4), (4, 1, 4)], key=str)
    assert overlapping_documents(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        overlapping_documents(docs, percent=50)
