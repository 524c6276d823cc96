"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word pairs and words names the licence family of
each paragraph, or none. It learns from short notices of each family in
many wordings, from the standard texts and file headers, from notices of licences it has no family for, and from plain
paragraphs of the corpus. A paragraph is a single line, or several that are wrapped: the lines between two blank ones. A prediction counts when its chance passes a bound
calibrated on held-out notices and the family's own notice confirms it;
otherwise the notice is reported as ``unknown``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.llm import tables

NONE, UNKNOWN = "none", "unknown"

# Short notices by licence family, as projects and authors write them.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "This project is licensed under the terms of the Apache 2.0 license",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT license",
        "This software is distributed under the terms of the MIT License",
    ),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU GPL version 3 or later",
        "This program is free software under the GNU General Public License v3.0",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "This library is distributed under the GNU LGPL version 2.1",
    ),
    "agpl-3.0": (
        "Licensed under the GNU Affero General Public License, version 3",
        "Released under the GNU AGPL version 3",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD license",
        "Use of this source code is governed by a BSD-style license",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc0": ("Released under CC0 1.0 Universal", "Dedicated to the public domain under CC0"),
    "all-rights-reserved": ("All rights reserved", "Copyright by the authors. All rights reserved"),
    UNKNOWN: (
        "Licensed under the Zope Public License", "Released under the Artistic License", "Licensed under the PostgreSQL license",
        "This work is licensed under terms that you find in the file LICENSE", "See the license for permitted use",
        "Distributed under the Eclipse Public License", "Licensed under the Open Font License", "Copyright notice and permission notice",
    ),
}
# Paragraphs of the standard licence texts, and the headers that files under a licence carry.
STANDARD_TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "agpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}
KNOWN = {family: (*notices, *STANDARD_TEXTS.get(family, ())) for family, notices in NOTICES.items()}
# What a paragraph of licence terms says at least once.
SPEAKS_OF_TERMS = "(?i)licen[cs]|copyright|all rights reserved"
# Parts of words of which every standard text has one; looked for in whole documents, so without a pattern.
TELLTALES = ("icens", "ICENS", "ermission", "PERMISSION", "edistribut", "EDISTRIBUT")

# Words around a notice, so that the classifier learns the notice and not its place.
BEFORE = ("", "Copyright 2021 the authors. ", "This file is part of the project. ", "Note: ")
AFTER = ("", " See the file for details.", " You may obtain a copy on request.", " For more information write to us.")

PLAIN_PARAGRAPHS = 4_000  # of the corpus, to learn from; every paragraph is judged
LEAST_OVERLAP = 0.6
ROOM = 5
HELD_OUT = 5  # every fifth notice calibrates the bound


def terms(text: Column) -> Column:
    """Lower-case words and pairs of neighbouring words."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def training_notices(spark: SparkSession) -> DataFrame:
    """Every notice in every surrounding: family, text."""
    rows = [(family, b + notice + a) for family, notices in KNOWN.items() for notice in notices for b in BEFORE for a in (".", *AFTER)]
    return spark.createDataFrame(rows, "family string, text string").withColumn("terms", terms(F.col("text")))


class LicenseModel:
    """Vocabulary, classifier and calibrated bound."""

    def __init__(self, vocabulary: CountVectorizerModel, classifier: LogisticRegressionModel, families: list[str], bound: float = 0.0):
        self.vocabulary, self.classifier, self.families, self.bound = vocabulary, classifier, families, bound

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``family`` and its ``chance`` to rows with ``terms``."""
        scored = self.classifier.transform(self.vocabulary.transform(rows))
        names = F.lit(self.families)
        return scored.withColumns({
            "family": F.get(names, F.col("prediction").cast("int")), "chance": F.array_max(vector_to_array("probability")),
        }).drop("counts", "rawPrediction", "probability", "prediction")


def train(notices: DataFrame, plain: DataFrame) -> LicenseModel:
    """Fit on notices and plain paragraphs, and calibrate the bound on held-out notices.

    The bound allows ``ROOM`` times the doubt that 99 % of the right answers stay within.
    """
    vocabulary = CountVectorizer(inputCol="terms", outputCol="counts", binary=True, minDF=2.0).fit(notices)
    families = [NONE, *NOTICES]
    number = F.array_position(F.lit(families), F.col("family")).cast("double") - 1
    labelled = notices.select("family", "text", "terms").unionByName(plain.select(F.lit(NONE).alias("family"), "text", "terms")).withColumn("label", number)
    held = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    # Iterations read the few training rows again and again from one partition.
    fitted = tables.stable(vocabulary.transform(labelled.where(~held)).select("counts", "label").coalesce(1))
    classifier = LogisticRegression(featuresCol="counts", regParam=1e-3, maxIter=60, family="multinomial").fit(fitted)
    model = LicenseModel(vocabulary, classifier, families)
    right = model.predict(labelled.where(held & (F.col("family") != NONE)).withColumnRenamed("family", "truth")).where("family = truth")
    doubt = 1 - (right.agg(F.percentile("chance", 0.01)).first()[0] or 0.5)
    model.bound = max(0.5, 1 - ROOM * doubt)
    return model


def wrapped_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of several lines in documents that speak of licence terms: ``doc_id, row, paragraph`` (first line), ``last, notice``."""
    told = reduce(Column.__or__, [F.contains("text", F.lit(part)) for part in TELLTALES])
    lines = docs.where(told & F.contains("text", F.lit("\n"))).select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    blank = F.col("words").rlike(r"^\s*$")
    so_far = Window.partitionBy("doc_id", "row").orderBy("line")
    blocks = lines.withColumn("block", F.count_if(blank).over(so_far)).where(~blank).groupBy("doc_id", "row", "block").agg(
        F.min("line").alias("paragraph"), F.max("line").alias("last"), F.array_sort(F.collect_set(F.struct("line", "words"))).alias("lines")
    )
    return blocks.where("last > paragraph").select("doc_id", "row", "paragraph", "last", F.array_join("lines.words", "\n").alias("notice"))


def plain_paragraphs(docs: DataFrame) -> DataFrame:
    """Lines of the corpus that speak of no licence, drawn by hashes, so that a rerun learns the same."""
    share = min(1.0, 2 * PLAIN_PARAGRAPHS / max(1, docs.count()))
    some = docs.where(F.pmod("row", F.lit(1 << 20)) <= F.lit(int(share * (1 << 20)))).select(F.explode(F.split("text", "\n")).alias("text"))
    drawn = some.where(~F.col("text").rlike(SPEAKS_OF_TERMS) & (F.length("text") > 10)).orderBy(F.xxhash64("text")).limit(PLAIN_PARAGRAPHS)
    return drawn.withColumn("terms", terms(F.col("text")))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the paragraphs that state a licence.

    Returns a row per notice: ``doc_id``, ``paragraph`` (its first line, from 0), ``family``, ``chance``, ``overlap`` (share of the
    nearest known notice of that family that the paragraph holds) and ``notice``. The family is
    ``unknown`` when the chance is under the bound or no known notice
    confirms it. Lines that name a licence are reported as such; otherwise the wrapped paragraph around them is, if it names one.
    Null and empty texts have no paragraphs; of repeated rows, wrapped paragraphs are reported once and lines each time.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    lines = texts.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice")).withColumn("last", F.col("paragraph"))
    rows = lines.unionByName(wrapped_paragraphs(texts)).withColumn("terms", terms(F.col("notice")))
    model = train(training_notices(docs.sparkSession), plain_paragraphs(texts))
    found = model.predict(rows.where(F.size("terms") > 0)).where(F.col("family") != NONE)
    templates = F.create_map(*[
        x for family, texts in KNOWN.items() for x in (F.lit(family), F.array(*[terms(F.lit(t)) for t in texts]))
    ])
    overlap = F.array_max(F.transform(templates[F.col("family")], lambda t: F.size(F.array_intersect("terms", t)) / F.size(F.array_distinct(t))))
    confirmed = (F.col("chance") >= model.bound) & (F.col("overlap") >= LEAST_OVERLAP) & (F.col("family") != UNKNOWN)
    # What neither speaks of licence terms nor resembles a notice is plain text that shares a few words.
    notices = tables.stable(
        found.withColumn("overlap", overlap).withColumn("named", confirmed).where(F.col("named") | F.col("notice").rlike(SPEAKS_OF_TERMS))
        .select("doc_id", "row", "paragraph", "last", F.when(F.col("named"), F.col("family")).otherwise(UNKNOWN).alias("family"), "chance", "overlap", "notice", "named")
    )
    single, wrapped = notices.where("paragraph = last"), notices.where("paragraph < last AND named")
    inside = F.col("l.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("l.row") == F.col("w.row")) & F.col("l.paragraph").between(F.col("w.paragraph"), F.col("w.last"))
    wrapped = wrapped.alias("w").join(single.where("named").alias("l"), inside, "left_anti")
    single = single.alias("l").join(wrapped.alias("w"), inside, "left_anti")
    return single.unionByName(wrapped).drop("row", "last", "named")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(tables.read(spark, tables_dir, "documents"))
