"""Finds licence notices in texts and names the licence family.

A multinomial logistic regression over hashed words and word pairs reads each
paragraph that speaks of licences, permissions, copyright or warranties. It is
trained on the notices below: full texts, and short forms with each licence's
names. Notices of other licences teach it an ``unknown`` class, and a cut-off set
on such notices turns doubtful answers into unknown ones. An answer is confirmed
if the paragraph shares most of its word pairs with a template of that family.
"""

from __future__ import annotations

import functools
import itertools
import json
import operator

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Names of each licence family, as notices write them.
NAMES = {
    "MIT": ["MIT License", "MIT license", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL": ["GNU Lesser General Public License", "LGPL v2.1", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0", "MPL-2.0"],
    "CC0": ["Creative Commons Zero", "CC0 1.0 Universal", "CC0"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC BY-SA 3.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC-SA 4.0"],
    UNKNOWN: ["Example Community License", "Acme Commercial License", "terms of the publisher", "house license of the author", "Open Sample License 1.0",
              "license in the accompanying file", "vendor agreement", "Sunrise Content License, Version 4", "School License 2.0", "Public Garden License"],
}
#: How notices put a name.
FORMS = [
    "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "This work is licensed under {}.",
    "Distributed under the terms of the {}. See the file LICENSE for details.", "This program is free software: you can use it under the {}.", "License: {}",
]
#: Opening clauses of well-known notices.
TEXTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": ["You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work and dedicated it to the public domain."],
    UNKNOWN: ["All rights reserved.", "Copyright by the author. No part of this text may be reproduced without written permission.", "Permission to enter the building is granted by the office.",
              "The warranty covers repairs for two years after purchase.", "He lost his driving license last year.", "A fishing license is required at the lake.",
              "Used with permission of the photographer.", "This product comes without warranty.", "The public domain of the park is open to all."],
}
#: Most paragraphs that speak of licensing have one of these.
STEMS = ("licen", "copyright", "permission", "permitted", "warrant", "public domain", "creative commons", "gpl", "cc by", "cc0", "apache.org", "source code form")


def find_marks() -> tuple[str, ...]:
    """Lower-case strings of which every notice above has one, hyphens read as spaces: the stems, and the names and texts without a stem."""
    wanted = [name.lower().replace("-", " ") for names in NAMES.values() for name in names]
    # "BSD 2-Clause" is as clear without the word "License" after it; a bare "MIT" or "BSD" is not.
    wanted += [short for name in wanted if (short := name.removesuffix(" license")) != name and any(map(str.isdigit, short))]
    wanted += [text.lower().replace("-", " ").rstrip(".") for texts in TEXTS.values() for text in texts]
    return *STEMS, *sorted({w for w in wanted if not any(stem in w for stem in STEMS)})


MARKS = find_marks()
FEATURES = 1 << 14
#: Share of unknown notices that the cut-off may let through.
LET_THROUGH = 0.05
#: Share of word pairs that a confirmed paragraph has in common with a template.
CONFIRMED = 0.6


def word_pairs(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(
        " ", F.element_at(words, i), F.element_at(words, i + 1)))).otherwise(words)


def read_words(df: DataFrame) -> DataFrame:
    """Adds ``words`` and ``pairs`` of the lower-case ``text``, and their hashed counts as ``features``."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1)
    df = df.withColumn("words", words).withColumn("pairs", word_pairs(F.col("words"))).withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(df).drop("terms")


def notices(spark: SparkSession) -> DataFrame:
    """Training notices: ``family`` and ``text``; every fourth has ``kept_back`` true."""
    rows = [(family, form.format(name)) for family, names in NAMES.items() for name, form in itertools.product(names, FORMS)]
    rows += [(family, text) for family, texts in TEXTS.items() for text in texts for _ in range(4)]
    table = json.dumps([{"family": f, "text": t, "kept_back": i % 4 == 3} for i, (f, t) in enumerate(rows)])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(table), "array<struct<family:string,text:string,kept_back:boolean>>")))


class LicenceClassifier:
    """Fitted on :func:`notices`; ``cut_off`` is the probability below which a paragraph's licence is unknown."""

    def __init__(self, spark: SparkSession) -> None:
        self.families = sorted(NAMES)
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")).cast("double") - 1
        known = read_words(notices(spark)).withColumn("label", label)
        self.model = LogisticRegression(maxIter=60, regParam=0.002, family="multinomial", probabilityCol="chances").fit(known.where("not kept_back"))
        self.cut_off = 0.0
        doubtful = self.guess(known.where("kept_back")).where(F.col("family") == UNKNOWN).where(F.col("guess") != UNKNOWN)
        self.cut_off = max(0.5, doubtful.agg(F.percentile("chance", 1 - LET_THROUGH).alias("p")).first().p or 0.0)

    def guess(self, df: DataFrame) -> DataFrame:
        """Adds the likeliest family as ``guess`` and its probability as ``chance``."""
        chances = vector_to_array("chances")
        df = self.model.transform(df).withColumn("chance", F.array_max(chances))
        best = F.element_at(F.array(*map(F.lit, self.families)), F.array_position(chances, F.col("chance")).cast("int"))
        return df.withColumn("guess", F.when(F.col("chance") < self.cut_off, F.lit(UNKNOWN)).otherwise(best)).drop("chances", "rawPrediction", "prediction")


def speaks(text: Column) -> Column:
    """Whether a text speaks of licensing."""
    # As an array's only element, the lower-case text is computed once and not again for each mark.
    text = F.array(F.replace(F.lower(text), F.lit("-"), F.lit(" ")))
    return F.exists(text, lambda t: functools.reduce(operator.or_, [F.contains(t, F.lit(mark)) for mark in MARKS]))


def scan_licences(docs: DataFrame, classifier: LicenceClassifier | None = None) -> DataFrame:
    """One row per paragraph of ``docs`` that speaks of licensing.

    Returns ``doc_id``, ``paragraph`` (its line in the text, from 0), ``family``,
    ``probability``, ``similarity`` to the family's nearest template, ``confirmed``
    and the ``notice`` itself. Paragraphs end at line ends. Documents without such
    a paragraph, with a null or an empty text have no rows; rows that repeat a
    document repeat its findings.
    """
    spark = docs.sparkSession
    classifier = classifier or LicenceClassifier(spark)

    lines = docs.where(speaks(F.col("text"))).select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", r"\r?\n")).alias("paragraph", "text"))
    read = classifier.guess(read_words(lines.where(speaks(F.col("text")))))
    # One row per family with the word pairs of each of its templates; a fixed number of rows.
    templates = read_words(notices(spark)).groupBy("family").agg(F.collect_set("pairs").alias("templates"))
    alike = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.least(F.size(F.array_distinct(t)), F.size(F.array_distinct("pairs")))))
    return read.join(F.broadcast(templates), read["guess"] == templates["family"]).select(
        "doc_id", "paragraph", "guess", F.col("chance").alias("probability"), F.coalesce(alike, F.lit(0.0)).alias("similarity"), F.col("text").alias("notice")).select(
        "doc_id", "paragraph", F.col("guess").alias("family"), "probability", "similarity", ((F.col("guess") != UNKNOWN) & (F.col("similarity") >= CONFIRMED)).alias("confirmed"), "notice")
