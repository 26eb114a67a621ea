"""Licence notices in texts made up for the tests."""

import pytest

from tallyflow.llm.licenses import NOTICES, fit, license_notices

SCHEMA = "doc_id bigint, text string, family string, paragraph int, pairs string"


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 9, "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def model(spark, tables_dir):
    return fit(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def test_notices_are_found_within_texts(spark, model):
    rows = [
        (1, "First we walk to the lake.\nLicensed under the Apache License, Version 2.0.\nThen home."),
        (2, "Released under the\nMIT License"),
        (3, "You need a license to drive under the age of twenty.\nThe general public likes version 3."),
        (4, "Copyright 2020. " + "Plain words without end " * 20_000 + "\n\nLicensed under CC BY-NC 4.0."),
        (5, None), (6, ""), (7, "\n\n"), (8, "word"),
        (None, "This work is licensed under the GNU General Public License, version 3."),
        (2, "Released under the MIT License."), (2, "Released under the MIT License."),
    ]
    found = [(r.doc_id, r.paragraph, r.family) for r in license_notices(_docs(spark, rows), model).where("confirmed").collect()]
    assert sorted(found, key=str) == sorted([(1, 1, "Apache-2.0"), (2, 0, "MIT"), (2, 0, "MIT"), (2, 0, "MIT"),
                                             (4, 1, "CC-BY-NC"), (None, 0, "GPL")], key=str)


def test_known_wordings_get_their_family(spark, model):
    texts = [(family, text) for family, group in NOTICES.items() for text in group]
    docs = _docs(spark, [(at, text) for at, (_, text) in enumerate(texts)])
    right = sum(texts[r.doc_id][0] == r.family for r in license_notices(docs, model).where("confirmed").collect())
    assert right >= 0.9 * len(texts)


def test_reserved_rights_and_less_common_licences(spark, model):
    texts = {"all rights reserved": "All rights reserved.", "EPL": "Licensed under the Eclipse Public License.",
             "ISC": "Released under the ISC License.", "CC-BY-ND": "Licensed under CC BY-ND 4.0."}
    found = license_notices(_docs(spark, list(enumerate(texts.values()))), model).where("confirmed").collect()
    assert {r.doc_id: r.family for r in found} == dict(enumerate(texts))


def test_planted_notices_are_found_and_nothing_else(spark, model, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = {r.doc_id for r in license_notices(docs, model).where("confirmed").select("doc_id").collect()}
    assert found == {r.doc_id for r in docs.where("text ilike '%licensed under%' or text ilike '%MIT License%' or text ilike '%all rights reserved%'").collect()}


def test_empty_table(spark):
    docs = _docs(spark, [])
    assert license_notices(docs, fit(docs)).count() == 0
