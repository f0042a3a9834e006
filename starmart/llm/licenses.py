"""Licence families of paragraphs, by a trained classifier.

A logistic regression over words and word pairs learns from statements of each family,
each also with any one word left out, and from ordinary text as the class ``unknown``.
An L1 penalty leaves few n-grams with a weight. A family is named only above a probability
that held-out statements reach and held-out ordinary text does not; the paragraph is then
compared with the family's own statements to confirm it. Everything runs as DataFrame
operations on the JVM.
"""

from __future__ import annotations

import math
import re
from itertools import chain

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.session import new_run_dir

UNKNOWN = "unknown"
# Statements by which works name their licence.
STATEMENTS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "This file is distributed under the terms of the Apache License 2.0.",
                   "Released under Apache-2.0.",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without",
                     "Use of this source code is governed by a BSD-style license.",
                     "Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:",
                     "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                     "the following disclaimer.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission.",
                     "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0.",
              "This text is available under CC BY 4.0."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License.",
                 "This text is available under CC BY-NC 4.0."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "Text is available under the Creative Commons Attribution-ShareAlike License.",
                 "This text is available under CC BY-SA 4.0."],
    "CC0": ["Released into the public domain under CC0 1.0.", "Licensed under CC0 1.0 Universal.",
            "This text is available under CC0."],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.",
                "Distributed under the GPL v2 license.",
                "Distributed under the terms of the GPLv2.",
                "SPDX-License-Identifier: GPL-2.0-only",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Distributed under the GPL v3 license.",
                "Distributed under the terms of the GPLv3.",
                "SPDX-License-Identifier: GPL-3.0-only",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."],
    "LGPL": ["Licensed under the GNU Lesser General Public License.", "Distributed under the LGPL license."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy", "Released under the MIT License.", "Licensed under the MIT license.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the MPL 2.0 license.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Proprietary": ["Copyright. All rights reserved.", "All rights reserved. No license is granted."],
}
# Sentences with the same words that name no licence.
OTHER_USES = [
    "A driving license must be shown on request.", "The license fee is due every year.",
    "The patent was licensed to another company.", "She lost her fishing license.",
    "The public library is open to the general public.", "Version 3 of the program was released.",
    "Restaurants need a license to serve wine.", "The copyright office is closed on Monday.",
]
# Paragraphs with one of these speak of licences or rights, even if no family is sure.
MENTION = r"(?i)licen[sc]e|copyright|public domain|rights reserved|\bSPDX\b"
# Words of the statements that ordinary text is full of.
COMMON = r"^(a|the|this|is|of|to|by|under|file|work|program|text|terms|Licensed|Released|Distributed|\W*)$"
PARAGRAPH_END = r"\n|(?<=[.!?])[ \t]+(?=\p{Lu})"
# Documents whose paragraphs serve as ordinary text for training.
ORDINARY_DOCS = 300
# Share of the words of one statement that a paragraph must have to be confirmed.
LEAST_OVERLAP = 0.6
N_FEATURES = 1 << 13


def license_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of ``docs`` (``doc_id``, ``text``) that speak of licences or rights.

    The classifier judges every paragraph that could be returned. Returned are those that it names with a confirmed
    family, whatever their words, and those with a word of ``MENTION``: ``doc_id``,
    ``paragraph``, ``family`` (``unknown`` if none is sure enough), ``probability`` (of the
    likeliest family), ``overlap`` with that family's closest statement and ``confirmed``.
    Equal paragraphs of a document have a row each. NULL and empty texts have none.
    """
    model, least = _fit(docs)
    families = F.array(*map(F.lit, [UNKNOWN, *STATEMENTS]))
    chances = F.slice(vector_to_array("probability"), 2, len(STATEMENTS))
    could_be = F.lit(f"{MENTION}|{_telling_words()}")
    paragraphs = (docs.where(F.regexp_like("text", could_be))
                  .select("doc_id", F.explode(F.split("text", PARAGRAPH_END)).alias("paragraph"))
                  .where(F.regexp_like("paragraph", could_be)))
    judged = (model.transform(_features(paragraphs)).select("doc_id", "paragraph", "words", chances.alias("chances"))
              .withColumn("chance", F.array_max("chances"))
              .withColumn("mention", F.col("paragraph").rlike(MENTION))
              .where((F.col("chance") >= least) | F.col("mention"))
              .withColumn("likeliest", F.element_at(families, F.array_position("chances", F.col("chance")).cast("int") + 1))
              .withColumn("overlap", _overlap("words", "likeliest")))
    sure = F.col("chance") >= least
    confirmed = sure & (F.col("overlap") >= LEAST_OVERLAP)
    return judged.where(F.col("mention") | confirmed).select(
        "doc_id", "paragraph", F.when(sure, F.col("likeliest")).otherwise(UNKNOWN).alias("family"),
        F.col("chance").alias("probability"), "overlap", confirmed.alias("confirmed"))


def _telling_words() -> str:
    """A pattern that every paragraph matches which overlaps enough with a statement to be confirmed.

    Of each statement it has so many words, the common ones last, that a paragraph without
    any of them lacks too large a share of the statement.
    """
    telling = set()
    for statement in chain.from_iterable(STATEMENTS.values()):
        words = sorted(set(re.findall(r"[^\W_]+(?:[-.][^\W_]+)*", statement.lower())),
                       key=lambda word: (bool(re.match(COMMON, word, re.IGNORECASE)), -len(word), word))
        telling.update(words[:math.floor((1 - LEAST_OVERLAP) * len(words) + 1e-9) + 1])
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, sorted(telling))) + r")(?![\p{L}\p{N}])"


def _words(text: str | Column) -> Column:
    """Lower-case words, numbers and hyphenated names."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def _features(paragraphs: DataFrame) -> DataFrame:
    """Hashed words and word pairs of ``paragraph``, kept beside its ``words``."""
    pairs = F.zip_with(F.col("words"), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b))
    terms = paragraphs.withColumn("words", _words("paragraph")).withColumn(
        "terms", F.concat("words", F.filter(pairs, lambda pair: pair.contains(" "))))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True).transform(terms)


def _share(words: str | Column, family: str) -> Column:
    """Largest share of a statement's words that the paragraph has, over the family's statements."""
    return F.greatest(*[F.size(F.array_intersect(words, own)) / F.size(F.array_distinct(own))
                        for own in (_words(F.lit(statement)) for statement in STATEMENTS[family])])


def _overlap(words: str, family: str) -> Column:
    """The share (see ``_share``) for the family named in a column."""
    out = F.lit(0.0)
    for name in STATEMENTS:
        out = F.when(F.col(family) == name, _share(words, name)).otherwise(out)
    return out


def _fit(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the least probability at which it names a family."""
    spark = docs.sparkSession
    rows = [(float(k + 1), text) for k, texts in enumerate(STATEMENTS.values()) for text in texts]
    rows += [(0.0, text) for text in OTHER_USES]
    given = spark.createDataFrame(rows, "label double, statement string")
    parts = F.split("statement", " ")
    # Each statement whole, and with each word but the naming ones left out once.
    shortened = given.select("label", F.posexplode(parts).alias("gone", "word"), parts.alias("parts")).select(
        "label", F.array_join(F.filter("parts", lambda word, k: k != F.col("gone")), " ").alias("paragraph"), "gone",
        F.col("word").rlike(COMMON).alias("spare"))
    ordinary = (docs.where("text IS NOT NULL").select("doc_id", "text")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY_DOCS)
                .select(F.lit(0.0).alias("label"), F.explode(F.split("text", PARAGRAPH_END)).alias("paragraph"))
                .where(~F.col("paragraph").rlike(MENTION)).distinct()
                # A notice is no ordinary text: it has all words of a statement.
                .withColumn("words", _words("paragraph"))
                .where(F.greatest(*[_share("words", family) for family in STATEMENTS]) < 1).drop("words")
                .orderBy(F.xxhash64("paragraph"), "paragraph").limit(4 * ORDINARY_DOCS))
    examples = stored(_features(
        given.select("label", F.col("statement").alias("paragraph"), F.lit(False).alias("held_out"))
        .union(shortened.where("spare").select("label", "paragraph", F.col("gone") % 4 == 1))
        .union(ordinary.select("label", "paragraph", F.crc32(F.col("paragraph")) % 4 == 1))), "license-examples")
    fitted = LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=1.0, maxIter=60).fit(
        examples.where("NOT held_out").coalesce(1))  # about a thousand short rows
    # Read back, the model has no training summary, which may hold what tasks cannot take along.
    folder = new_run_dir(spark, "license-model")
    fitted.write().save(folder)
    model = LogisticRegressionModel.load(folder)
    chances = vector_to_array("probability")
    own = F.element_at(chances, F.col("label").cast("int") + 1)
    other = F.array_max(F.slice(chances, 2, len(STATEMENTS)))
    low, high = model.transform(examples.where("held_out")).agg(
        F.min(F.when(F.col("label") > 0, own)), F.max(F.when(F.col("label") == 0, other))).first()
    low, high = (0.5 if x is None else x for x in (low, high))
    return model, max(0.3, min(low, (low + high) / 2))
