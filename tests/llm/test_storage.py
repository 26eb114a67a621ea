"""Intermediate tables on rows made up for the tests."""

import pyarrow as pa

from tallyflow.llm import packing
from tallyflow.llm.storage import TEXT_ROWS, stored


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["id"])


def test_python_workers_get_small_batches_of_texts(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = stored(spark.range(0, 2500, 1, 1).mapInArrow(batch_sizes, "id bigint"), "sizes", TEXT_ROWS)
    assert sorted(row["id"] for row in sizes.collect()) == [500, 1000, 1000]
    assert spark.conf.get(name) == before


def test_packing_bounds_the_texts_in_memory(spark, tmp_path, monkeypatch):
    """Each piece tells how many texts the worker got with it."""
    def pieces(docs, *_, **__):
        rows = docs.repartition(1).select("doc_id").mapInArrow(batch_sizes, "id bigint")
        return rows.selectExpr("id AS doc_id", "0 AS piece", "0L AS start", "1L AS length", "0L AS ids_crc32")

    monkeypatch.setattr(packing, "token_pieces", pieces)
    (tmp_path / "tokenizer.json").write_text("{}")
    docs = spark.range(2500).selectExpr("id AS doc_id", "'a' AS text")
    found = packing.packed_documents(docs, str(tmp_path / "tokenizer.json"))
    assert max(row["doc_id"] for row in found.collect()) == TEXT_ROWS
