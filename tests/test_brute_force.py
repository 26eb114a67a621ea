"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

import os
from collections import Counter

import pyarrow.parquet as pq

from tallyflow.plans import students
from tallyflow.streaming import jobs as streams


def _java_split(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _epoch_us(ts):
    import datetime as dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _event_bodies(folder):
    return pq.read_table(os.path.join(folder, "event_bodies.parquet"),
                         columns=["event_id", "received_at", "body"]).to_pylist()


def test_decoded_bodies_match_python_decoding(spark, tables_dir):
    expected = Counter((r["event_id"], r["body"].decode("utf-8", errors="replace")) for r in _event_bodies(tables_dir))
    got = Counter((r.event_id, r.line) for r in streams.stream_decoded_bodies_from_tables(spark, tables_dir).collect())
    assert got == expected


def test_event_word_count_matches_python(spark, odd_dir):
    expected = Counter()
    for r in _event_bodies(odd_dir):
        start = _epoch_us(r["received_at"]) // 5_000_000 * 5_000_000
        for word in _java_split(r["body"].decode("utf-8", errors="replace")):
            expected[(start, word)] += 1
    got = {(_epoch_us(r.batch_start), r.word): r["count"]
           for r in streams.stream_event_word_count_from_tables(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_schema_inference_reads_every_record(spark, tmp_path):
    # JSON lines made up for the test: mixed score types, a nested object, a truncated line.
    lines = ['{"name": "Ann", "score": 72}', '{"name": "Bo", "score": "85", "note": {"x": 1}}',
             '{"name": "Cy", "score": 79.5}', '{"name": "Di"']
    path = tmp_path / "scores.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = students.infer_json_lines(spark, str(path))
    assert {"name", "score", "note", "_corrupt_record"} <= set(df.columns)
    assert df.count() == len(lines)
    assert dict(df.dtypes)["score"] == "string"
