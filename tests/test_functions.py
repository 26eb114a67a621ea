"""Column functions against hand-made rows, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from tallyflow.functions import (
    decode_body, field_at, format_label, hive_fields, hive_int, hive_text, json_field,
    json_is_object, split_tokens, strict_int, to_int, utc_date, utc_hour,
)
from tallyflow.functions.json import parsed_json


def _one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def _java_split(s):
    """Java String.split(" ") semantics, written out directly."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_tokens_follows_java_rules(spark):
    cases = ["a  b", " a", "a b  ", "", " ", "a\tb", "   ", "x", "a b c", "  a  b  ", "\t", "é ü 中", None]
    got = [r[0] for r in _one_col(spark, cases).select(split_tokens("v")).collect()]
    expected = [None if c is None else _java_split(c) for c in cases]
    assert got == expected


def test_split_tokens_can_drop_empty(spark):
    got = _one_col(spark, ["a  b ", ""]).select(split_tokens("v", drop_empty=True)).collect()
    assert [r[0] for r in got] == [["a", "b"], []]


def test_field_at_is_null_out_of_range(spark):
    row = _one_col(spark, ["a b"]).select(field_at(split_tokens("v"), 1), field_at(split_tokens("v"), 2)).first()
    assert tuple(row) == ("b", None)


def test_strict_int(spark):
    cases = {"42": 42, "+7": 7, "-3": -3, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             "2147483648": None, "88.5": None, "absent": None, "": None, " 5": None, "5 ": None,
             "19\r": None, "1e3": None, "٣": None, None: None}
    df = _one_col(spark, list(cases))
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == list(cases.values())


def test_strict_int_strips_tabs_only_when_asked(spark):
    df = _one_col(spark, ["\t88", "88\t", "\t\t9\t"])
    assert [r[0] for r in df.select(strict_int("v", strip="\t")).collect()] == [88, 88, 9]
    assert [r[0] for r in df.select(strict_int("v")).collect()] == [None, None, None]


def test_to_int_fail_raises(spark):
    import pytest
    df = _one_col(spark, ["12", "x"])
    with pytest.raises(Exception):
        df.select(to_int("v", on_malformed="fail")).collect()
    assert [r[0] for r in df.select(to_int("v")).collect()] == [12, None]


def test_format_label_writes_null(spark):
    got = _one_col(spark, ["Ann", None, "", " x "]).select(format_label("Name: ", "v")).collect()
    assert [r[0] for r in got] == ["Name: Ann", "Name: null", "Name: ", "Name:  x "]


def test_decode_body_replaces_invalid_bytes_like_python(spark):
    # Byte strings made up for the test: valid UTF-8, stray and truncated sequences, Latin-1.
    samples = [b"a\xff", b"\xe2\x82", b"ok\xc3\xa9", b"", b"\xe9t\xe9", b"\xf0\x9f\x98\x80!", b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "v binary")
    got = [r[0] for r in df.select(decode_body("v")).collect()]
    assert got == [s.decode("utf-8", errors="replace") for s in samples]


def test_hive_fields(spark):
    lines = ["a\x0118", "b\x01\\N", "c 19", "d\x01x", "\x015", "", "e\x0119\r", "\\N\x017", "f\x01-3\x01extra"]
    fields = hive_fields("v")
    got = [tuple(r) for r in _one_col(spark, lines).select(hive_text(fields, 0), hive_int(fields, 1)).collect()]
    assert got == [("a", 18), ("b", None), ("c 19", None), ("d", None), ("", 5), ("", None), ("e", None),
                   (None, 7), ("f", -3)]


def test_json_fields_keep_json_types(spark):
    docs = ['{"name": "a", "score": 85}', '{"name": "b", "score": "85"}', '{"name": "c", "score": 79.5}',
            '{"name": 5, "score": 1}', '{"name": "d", "score": null}', '{"name": "e"', '[1, 2]', '',
            '{"score": 3000000000, "name": "f"}', '{"name": "O\'Neil", "score": true}', '{"score": -2}']
    doc = parsed_json("v")
    got = [tuple(r) for r in _one_col(spark, docs).select(
        json_is_object(doc), json_field(doc, "name", "string"), json_field(doc, "score", "bigint"),
        json_field(doc, "score", "int")).collect()]
    assert got == [
        (True, "a", 85, 85), (True, "b", None, None), (True, "c", None, None), (True, None, 1, 1),
        (True, "d", None, None), (False, None, None, None), (False, None, None, None),
        (False, None, None, None), (True, "f", 3000000000, None), (True, "O'Neil", None, None),
        (True, None, -2, -2)]


def test_utc_buckets_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 59, 59, 999999)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = df.select(utc_date("t").cast("string"), F.unix_micros(utc_hour("t"))).first()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = df.select(utc_date("t").cast("string"), F.unix_micros(utc_hour("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(expected) == tuple(shifted)
    assert expected[0] == "2026-03-02"


def test_split_tokens_matches_java_rules_on_random_text(spark):
    import random

    rnd = random.Random(5)
    alphabet = [" ", " ", "a", "b", "\t", "é", "　", ","]
    samples = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    got = [r[0] for r in _one_col(spark, samples).select(split_tokens("v")).collect()]
    assert got == [_java_split(s) for s in samples]


def test_strict_int_matches_a_plain_parser_on_random_text(spark):
    import random
    import re

    rnd = random.Random(9)
    alphabet = ["0", "1", "9", "7", "+", "-", " ", "\t", ".", "x"]
    samples = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 11))) for _ in range(400)]
    samples += ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "-0", "00000000000000000012"]

    def expected(s):
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        n = int(s)
        return n if -2**31 <= n < 2**31 else None

    got = [r[0] for r in _one_col(spark, samples).select(strict_int("v")).collect()]
    assert got == [expected(s) for s in samples]


def test_hive_fields_match_a_plain_parser_on_random_lines(spark):
    import random
    import re

    rnd = random.Random(13)
    pieces = ["a", "\x01", "\\N", "5", "-", "\r", " ", "42", "\x01"]
    samples = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 6))) for _ in range(400)]

    def expected(line):
        fields = line.split("\x01")
        name = None if fields[0] == "\\N" else fields[0]
        raw = fields[1] if len(fields) > 1 and fields[1] != "\\N" else None
        value = None
        if raw is not None and re.fullmatch(r"[+-]?[0-9]+", raw) and -2**31 <= int(raw) < 2**31:
            value = int(raw)
        return (name, value)

    fields = hive_fields("v")
    got = [tuple(r) for r in _one_col(spark, samples).select(hive_text(fields, 0), hive_int(fields, 1)).collect()]
    assert got == [expected(s) for s in samples]


def test_json_fields_match_python_json_on_random_documents(spark):
    import json
    import random

    rnd = random.Random(21)
    values = ['"Ann"', '"O\'Neil"', '" padded "', "85", "-3", "79.5", "1e2", '"85"', "true", "null",
              '{"x": 1}', "[1, 2]", "99999999999999999999", "3000000000", '""']

    def document():
        fields = []
        for key in ("name", "score", "note"):
            if rnd.random() < 0.8:
                fields.append(f'"{key}": {rnd.choice(values)}')
        rnd.shuffle(fields)
        text = "{" + ", ".join(fields) + "}"
        if rnd.random() < 0.1:
            text = text[: rnd.randint(0, len(text) - 1)]
        return text

    docs = [document() for _ in range(300)] + ["", "[]", "5", '"text"']

    def expected(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return (False, None, None)
        if not isinstance(parsed, dict):
            return (False, None, None)
        name = parsed.get("name")
        score = parsed.get("score")
        name = name if isinstance(name, str) else None
        ok_int = isinstance(score, int) and not isinstance(score, bool) and -2**63 <= score < 2**63
        return (True, name, score if ok_int else None)

    doc = parsed_json("v")
    got = [tuple(r) for r in _one_col(spark, docs).select(
        json_is_object(doc), json_field(doc, "name", "string"), json_field(doc, "score", "bigint")).collect()]
    assert got == [expected(d) for d in docs]
