"""Repairs against an exhaustive search. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from tallyflow.llm import conversations
from tallyflow.llm.conversations import lightest_repairs, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
_WELL_FORMED = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, inserted=3):
    """Try every edit of (role, text, fault) and every way to insert up to three turns."""
    choices = []
    for role, text, fault in turns:
        extra = 5 if fault == "truncated" else 0
        own = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", (role, text)), (1 + extra, "R", ("user", text)), (1 + extra, "R", ("assistant", text))]
        choices.append(own)
    best = None
    for edits in itertools.product(*choices):
        for count in range(inserted + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
                for roles in itertools.product(("user", "assistant"), repeat=count):
                    steps = []
                    for at in range(len(turns) + 1):
                        steps += [(5, "I", (role, "")) for place, role in zip(places, roles) if place == at]
                        steps += edits[at:at + 1]
                    kept = [row for _, _, row in steps if row]
                    if _WELL_FORMED.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
                        found = (sum(step[0] for step in steps), "".join(step[1] for step in steps), kept)
                        best = min(best or found, found, key=lambda one: one[:2])
    return best


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_up_conversations(count, most_turns):
    chosen = random.Random(5)
    return [[(chosen.choice(["user", "assistant", "user", "assistant", "system", " "]),
              chosen.choice(["Yes.", "No.", "Why?", "cut off", " \t", "Ça va!", f"n{chosen.random()}."]))
             for _ in range(chosen.randint(1, most_turns))] for _ in range(count)]


def repaired_rows(spark, made_up):
    rows = [(n, t, role, text) for n, turns in enumerate(made_up) for t, (role, text) in enumerate(turns)]
    return {row["conv_id"]: row for row in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_repairs_are_the_cheapest_of_all(spark):
    made_up = made_up_conversations(50, 4)
    found = repaired_rows(spark, made_up)
    for number, turns in enumerate(made_up):
        marked = faults_of(turns)
        cost, audit, kept = all_repairs(marked)
        row = found[number]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(one == fault for _, _, one in marked)
        pairs = zip(turns, turns[1:])
        assert row["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in pairs)


def test_blocks_change_nothing(spark, monkeypatch):
    made_up = made_up_conversations(60, 60)
    whole = [lightest_repairs("".join((role[:1]) + {None: "-", "truncated": "t"}.get(fault, "x")
                                      for role, _, fault in faults_of(turns))) for turns in made_up]
    one_block = {n: row.asDict() for n, row in repaired_rows(spark, made_up).items()}
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 3)
    for number, turns in enumerate(made_up):
        reader = conversations._Conversation(number)
        for role, text, fault in faults_of(turns):
            reader.add(role, text, fault)
        _, cost, audit, digest, *_ = reader.result()
        (best,) = whole[number].values()
        assert (cost, audit) == best[:2]
        assert (cost, audit, digest) == tuple(one_block[number][name] for name in ("cost", "audit", "repaired_sha256"))


def test_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, None, None), (1, 9, "assistant", "Hello."),
            (2, None, "system", "Be brief."), (None, 1, "user", "Lost."), (3, 1, "user", "x" * 300_000 + "."),
            (3, 2, "assistant", "Ok."), (3, 2, "assistant", "Ok."), (3, 2, "assistant", "unfinished")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as gaps", "'x' as fault", "'y' as audit")
    found = {row["conv_id"]: row for row in repaired_conversations(turns).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["audit"], found[1]["cost"]) == (4, 1, "KDK", 2)
    assert (found[2]["gaps"], found[2]["audit"], found[2]["repaired_sha256"]) == (0, "D", hashlib.sha256().hexdigest())
    assert (found[3]["duplicate"], found[3]["truncated"], found[3]["audit"]) == (1, 1, "KKDD")
    assert repaired_conversations(turns.limit(0)).count() == 0
