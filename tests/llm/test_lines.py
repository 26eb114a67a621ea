"""Repeated lines against a comparison of all pairs of lines."""

import random
from itertools import combinations

from tallyflow.llm import lines

SCHEMA = "doc_id bigint, text string, line string, place int, gone string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _edited(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randint(0, 1):]
    return text


def test_banded_distance_is_the_edit_distance():
    rng = random.Random(3)
    for _ in range(4000):
        a = "".join(rng.choices("abc", k=rng.randint(0, 12)))
        b = _edited(rng, a, rng.randint(0, 4))
        for edits in (0, 1, 2, 3):
            assert lines.within_edits(a, b, edits) == (_distance(a, b) <= edits), (a, b, edits)


def _expected(rows):
    places = [(doc_id is None, doc_id or 0, at, line) for doc_id, text in rows if text is not None
              for at, line in enumerate(text.split("\n")) if line.strip()]
    team = {line: line for *_, line in places}
    for a, b in combinations(team, 2):
        if min(len(a), len(b)) >= lines.LEAST_CHARACTERS and team[a] != team[b] and abs(len(a) - len(b)) <= 2 and _distance(a, b) <= 2:
            old, new = team[a], team[b]
            team = {line: new if other == old else other for line, other in team.items()}
    first = {}
    for place in sorted(places):
        first.setdefault(team[place[3]], place[:3])
    gone = {place[:3] for place in places if first[team[place[3]]] != place[:3]}
    return {doc_id: text if text is None else "\n".join(
        line for at, line in enumerate(text.split("\n")) if (doc_id is None, doc_id or 0, at) not in gone) for doc_id, text in rows}


def test_same_lines_go_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK", 4)
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh é", k=rng.randint(20, 60))) for _ in range(12)]
    rows = [(doc_id, "\n".join(_edited(rng, rng.choice(base), rng.randint(0, 3)) for _ in range(rng.randint(1, 5))))
            for doc_id in rng.sample(range(500), 50)]
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, base[0]), (903, "short\nshort"), (904, "long " * 30_000)]
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)
    found = lines.without_repeated_lines(docs).select("row.*", "n_removed").collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.text for r in found} == _expected(rows)
    assert any(r.n_removed for r in found)


def test_short_lines_go_only_if_they_are_equal(spark):
    rows = [(1, "Contents\n\nOne"), (2, "Contents\n\nTwo\n \t"), (3, "Content\n\nOne\n \t")]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.row.doc_id: (r.row.text, r.n_removed) for r in found} == {
        1: ("Contents\n\nOne", 0), 2: ("\nTwo\n \t", 1), 3: ("Content\n\n \t", 1)}


def test_empty_table(spark):
    assert lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
