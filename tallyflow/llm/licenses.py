"""Find licence notices in documents and name the family of each licence.

A document is scanned paragraph by paragraph. A sparse logistic regression over pairs of neighbouring
words gives each paragraph a margin for every licence family and for the class ``unknown``. The lead of
the best family over ``unknown`` is calibrated on rows that the regression did not learn from, so that
the reported probability means what it says. A notice is confirmed when it also shares enough word pairs
with a known wording of the predicted family.

The regression learns from the wordings below and from a bounded sample of paragraphs of the corpus.
Most word pairs get no weight. A paragraph without any weighted pair is unknown, so nothing but the
scan touches it. Scanning is one pass of DataFrame functions without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.storage import stored
from tallyflow.session import read_table

UNKNOWN = "unknown"
#: Documents whose paragraphs stand for the class unknown in the training, about this many.
SAMPLE_DOCUMENTS = 1_000
#: Paragraphs of that sample that the regression learns from, at most.
SAMPLE_PARAGRAPHS = 5_000
#: A notice needs this probability.
LEAST_PROBABILITY = 0.5
#: A notice with this share of the word pairs of a known wording is confirmed.
LEAST_SHARE = 0.6
#: Longer wordings are also learned in overlapping parts of this many words.
PART_WORDS = 16

#: Usual wordings of licence notices by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License.",
        "Released under the GNU GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "MPL-2.0": (
        "Released under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This article is available under the Creative Commons Attribution License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This article is available under the Creative Commons Attribution-NonCommercial License.",
    ),
    "public domain": (
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "Released under CC0 1.0 Universal, with no rights reserved.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "This article is available under the Creative Commons Attribution-NoDerivatives License.",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "This program is made available under the terms of the Eclipse Public License 2.0.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "This project is licensed under the terms of the ISC license.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "all rights reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Copyright by the authors. All rights reserved.",
    ),
}
#: Sentences that speak of licences and grant none.
NO_NOTICES = (
    "You need a driving license to rent a car in this country.",
    "The council may license new taxis under the terms of the local act.",
    "Her license was withdrawn by the general assembly of the public health service.",
    "The software is sold with a license for one year and a copy of the handbook.",
    "Permission is required to enter the site, and no rights are granted to visitors.",
    "The foundation published version 3 of the report and a later version 4.0.",
    "Creative people in common spaces share attribution for their work.",
    "The public library lends a copy of this work to any person free of charge.",
)


@dataclass(frozen=True)
class LicenseModel:
    """How far each family leads over ``unknown``: an intercept for every family of NOTICES, and what each
    weighted word pair adds. Slope and shift turn the largest lead into a probability. The wordings are the
    word pairs of known notices of each family."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    wordings: dict[str, list[list[str]]]
    slope: float
    shift: float


def _paragraphs(text: Column) -> Column:
    """Parts of a text between blank lines, or between line ends that also end a sentence."""
    return F.split(text, r"(?<=[.!?:;])[ \t\r]*\n|\n[ \t\r]*\n")


def _word_pairs(text: Column) -> Column:
    """Neighbouring words in lower case, without punctuation. The last entry is null."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.zip_with(words, F.slice(words, 2, 2**30), lambda word, after: F.concat(word, F.lit(" "), after))


def _distinct_pairs(text: Column) -> Column:
    return F.array_distinct(F.array_compact(_word_pairs(text)))


def _constant(value: object, schema: str) -> Column:
    """A nested constant, computed once for the whole query."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _wording_pairs(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The word pairs of every wording in NOTICES, by family."""
    rows = spark.createDataFrame(list(NOTICES.items()), "family string, texts array<string>")
    return dict(rows.select("family", F.transform("texts", _distinct_pairs)).collect())


def _wording_share(pairs: Column, wordings: Column) -> Column:
    """The largest share of the word pairs of a wording that ``pairs`` holds."""
    # The pairs go through a one-element array, so that they are computed once for a text.
    shares = F.transform(F.array(pairs), lambda held: F.array_max(F.transform(
        wordings, lambda wording: F.size(F.array_intersect(wording, held)) / F.size(wording))))
    return F.get(shares, F.lit(0))


def _labelled_wordings(spark: SparkSession) -> DataFrame:
    """(label, text, held_out) of notices, parts of long ones, and sentences that are none (label 0).
    Every third one is held out."""
    rows = [(0, text, at % 3 == 2) for at, text in enumerate(NO_NOTICES)]
    for label, texts in enumerate(NOTICES.values(), 1):
        for at, text in enumerate(texts):
            words = text.split()
            starts = range(0, len(words) - PART_WORDS, PART_WORDS // 2)
            parts = [text, *(" ".join(words[start:start + PART_WORDS]) for start in starts)]
            rows += [(label, part, at % 3 == 2) for part in parts]
    return spark.createDataFrame(rows, "label int, text string, held_out boolean")


def fit(docs: DataFrame, text_column: str = "text") -> LicenseModel:
    """Learn from the known wordings and a bounded sample of ``docs``. Paragraphs of the sample stand for
    ``unknown`` unless they hold most of a known wording."""
    wordings = _wording_pairs(docs.sparkSession)
    every_wording = _constant([pairs for family in wordings.values() for pairs in family], "array<array<string>>")
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    sample = docs.sample(share, seed=7).select(F.explode(_paragraphs(F.col(text_column))).alias("text")).limit(SAMPLE_PARAGRAPHS)
    unlike = sample.where(_wording_share(_word_pairs(F.col("text")), every_wording) < LEAST_SHARE).select(
        F.lit(0).alias("label"), "text", (F.pmod(F.xxhash64("text"), F.lit(3)) == 2).alias("held_out"))
    rows = stored(_labelled_wordings(docs.sparkSession).unionByName(unlike).select(
        "label", "held_out", _distinct_pairs(F.col("text")).alias("pairs")).coalesce(1), "wordings")

    best = _best_family(*_regression(rows.where("not held_out")), F.col("pairs"))
    family = F.get(F.array(F.lit(UNKNOWN), *map(F.lit, NOTICES)), F.col("label"))
    leads = rows.where("held_out").select(array_to_vector(F.array(best["lead"])).alias("features"),
                                          (best["family"] == family).cast("int").alias("label"))
    scale = LogisticRegression(regParam=0.001).fit(leads)
    return LicenseModel(*_regression(rows), wordings, float(scale.coefficients[0]), float(scale.intercept))


def _regression(rows: DataFrame) -> tuple[dict[str, list[float]], list[float]]:
    """Weights and intercepts learned from (label, pairs). Every label counts as much as any other."""
    balance = rows.groupBy("label").agg((1 / F.count(F.lit(1))).alias("balance"))
    rows = rows.join(F.broadcast(balance), "label")
    features = CountVectorizer(inputCol="pairs", outputCol="features", binary=True).fit(rows.where("label > 0"))
    model = LogisticRegression(family="multinomial", weightCol="balance", regParam=0.0005, elasticNetParam=1.0,
                               standardization=False, maxIter=60).fit(features.transform(rows))
    matrix, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    leads = (matrix[1:] - matrix[0]).T.round(4)
    weights = {pair: row.tolist() for pair, row in zip(features.vocabulary, leads, strict=True) if row.any()}
    return weights, (intercepts[1:] - intercepts[0]).round(4).tolist()


def _weighted(weights: dict[str, list[float]], pairs: Column) -> Column:
    return F.filter(pairs, lambda pair: pair.isin(*weights))


def _best_family(weights: dict[str, list[float]], intercepts: list[float], pairs: Column) -> Column:
    """The family with the largest lead over ``unknown``, as a struct of ``lead`` and ``family``."""
    added = _constant(weights, "map<string, array<double>>")
    leads = F.aggregate(F.array_distinct(_weighted(weights, pairs)), _constant(intercepts, "array<double>"),
                        lambda sums, pair: F.zip_with(sums, F.element_at(added, pair), lambda a, b: a + b))
    return F.array_max(F.zip_with(leads, F.array(*map(F.lit, NOTICES)),
                                  lambda lead, family: F.struct(lead.alias("lead"), family.alias("family"))))


def license_notices(docs: DataFrame, model: LicenseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per paragraph of ``docs`` that the classifier takes for a licence notice: the document's id,
    the number of the paragraph from 0, the family, its probability, the share of a known wording that the
    paragraph holds, and whether that confirms it.

    Null and empty texts have no notice. Rows that repeat an id are scanned each by itself, and a null id
    stays null.
    """
    paragraphs = docs.select(F.col(id_column), F.posexplode(_paragraphs(F.col(text_column))).alias("paragraph", "text"))
    near = paragraphs.where(F.size(_weighted(model.weights, _word_pairs(F.col("text")))) > 0)
    pairs = _word_pairs(F.col("text"))
    wordings = F.element_at(_constant(model.wordings, "map<string, array<array<string>>>"), F.col("best.family"))
    best = near.select(id_column, "paragraph", "text", _best_family(model.weights, model.intercepts, pairs).alias("best"))
    probability = 1 / (1 + F.exp(-(F.col("best.lead") * model.slope + model.shift)))
    return (best.where(probability >= LEAST_PROBABILITY)
            .select(id_column, "paragraph", F.col("best.family").alias("family"), probability.alias("probability"),
                    _wording_share(pairs, wordings).alias("wording_share"))
            .withColumn("confirmed", F.col("wording_share") >= LEAST_SHARE))


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents, to find texts that must not be used or need attribution."""
    docs = read_table(spark, tables_dir, "documents")
    return license_notices(docs, fit(docs))
