"""Collocations against a plain count of all phrases. The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyflow.llm import collocations as module
from tallyflow.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string"


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text)


def all_collocations(rows, most, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= least and len(phrase) > 1}
        covered = {part for phrase, a in frequent.items() for size in range(2, len(phrase))
                   for k in range(len(phrase) - size + 1)
                   if found[part := phrase[k:k + size]] * 100 <= 100 * a}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in covered:
                cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_documents(count):
    chosen = random.Random(11)
    words = [f"w{k}" for k in range(60)] + ["Über", "été", "ÀB", "x-1", "日本"]
    weights = [1 / (k + 1) for k in range(len(words))]
    sayings = ["once in a blue moon", "Blue moon rising high", "été sans fin", "w3 w3 w3 w3 w3 w3"]
    rows = []
    for number in range(count):
        parts = chosen.choices(words, weights, k=chosen.randint(0, 60)) + chosen.choices(sayings, k=2)
        chosen.shuffle(parts)
        text = "".join(part + chosen.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for part in parts)
        rows.append((number, text, chosen.choice(["en", "fr", None])))
    return rows + [(count, None, "en"), (count + 1, "", None), (count + 2, " . \n\t!", "fr"), (count + 3, "w1 w2 " * 3000, "en")]


@pytest.mark.parametrize("turn_words, most", [(30, 15), (1000, 500)])
def test_phrases_are_those_of_a_full_count(spark, monkeypatch, turn_words, most):
    monkeypatch.setattr(module, "TURN_WORDS", turn_words)
    rows = made_up_documents(300)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as phrase", "2 as count")
    found = sorted(tuple(row) for row in collocations(docs, most, 12).collect())
    assert found == all_collocations(rows, most, 12)


def test_more_prefixes_than_a_task_may_hold(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_PREFIXES", 3)
    rows = made_up_documents(100)
    found = sorted(tuple(row) for row in collocations(spark.createDataFrame(rows, SCHEMA), 50, 10).collect())
    assert found == all_collocations(rows, 50, 10)


def test_no_rows_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], SCHEMA)
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).count() == 0
