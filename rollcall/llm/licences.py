"""Licence notices in documents, found by a trained classifier of passages.

A passage is a sentence, or a stretch of a long one. Names of licences are brought to one spelling; versions
and filling words are left out. The word pairs that a passage shares with known notices are hashed into a
sparse vector, so words around a notice do not outweigh it, and a logistic regression tells the licence
family, or that there is none. It learns from pieces of known notices and from passages of the corpus itself;
the odds it must reach are set on examples that a trial run has not learnt from. A prediction counts only if
the passage also holds most of a known notice of that family, or is itself most of one.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

#: Notices by family: the first class is text without a licence.
FAMILIES = ("none", "apache", "bsd", "cc-by", "cc-by-nc", "cc-by-sa", "gpl", "mit", "mpl", "reserved")
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Released under the BSD License."),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("mit", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright. All rights reserved. No part of this publication may be reproduced without written permission."),
)

#: Short wordings, for every licence that has a name.
NAMES = (("apache", "apache"), ("bsd", "bsd"), ("cc-by", "ccby"), ("cc-by-nc", "ccbync"), ("cc-by-sa", "ccbysa"), ("gpl", "gpl"), ("mit", "mit"), ("mpl", "mpl"))
WORDINGS = ("licensed under {}", "under {} license", "license identifier {}")
KNOWN = NOTICES + tuple((family, wording.format(name)) for family, name in NAMES for wording in WORDINGS)

#: Patterns in lower-case text and what they become, in this order.
SPELLINGS = (
    ("licenc", "licens"),
    ("general public license", "gpl license"),
    ("mozilla public license", "mpl license"),
    ("apache software license", "apache license"),
    ("terms and conditions", "terms"),
    ("[al]gpl|gplv", "gpl"),
    (r"(?:creative commons|\bcc)[ _-]+(?:attribution|by)\b", "ccby"),
    (r"ccby[ _-]+(?:non[ -]?commercial|nc)\b", "ccbync"),
    (r"ccbync[ _-]+(?:share[ -]?alike|sa)\b", "ccbync"),
    (r"ccby[ _-]+(?:share[ -]?alike|sa)\b", "ccbysa"),
    ("(?:released|distributed|published|available|provided|offered|issued) under", "licensed under"),
)
FILLING = ("", "a", "an", "affero", "clause", "generic", "gnu", "international", "lesser", "modified", "new", "of", "revised", "simplified", "terms", "the", "unported", "v", "version")

#: Longer sentences are read in stretches of this many words that overlap by half; any known notice fits in a half.
STRETCH = 80
#: The share of held-out notices that the bar lets through, and of lines without one that it keeps out if it can.
RECALL, KEPT_OUT = 0.99, 0.99
#: Documents whose passages show the regression what text without a licence looks like, picked by a hash.
SAMPLE_DOCUMENTS = 400
FEATURES = 1 << 13
#: The share of word pairs that a passage and a notice must have in common.
CONFIRMED = 0.8
#: Odds for a licence are not asked to be lower than this, unless notices would be lost.
LEAST_CHANCE = 0.5


def spelt(text: Column) -> Column:
    """Lower-case text with one spelling for each licence."""
    text = F.lower(text)
    for pattern, name in SPELLINGS:
        text = F.regexp_replace(text, pattern, name)
    return text


def words(text: Column) -> Column:
    """Runs of letters but for filling words; digits and signs part them."""
    return F.filter(F.split(text, r"[^\p{L}]+"), lambda w: ~w.isin(*FILLING))


def pairs(words: Column) -> Column:
    """Neighbouring words, joined; a single word gives none."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def likeness(own: Column, family: Column | None = None) -> Column:
    """How much of the nearest notice (of the family, if given) word pairs hold, or are held by it: 0 to 1."""
    own, shares = F.array_distinct(own), []
    for of, notice in KNOWN:
        known = notice_pairs(notice)
        share = F.size(F.array_intersect(own, F.array(*map(F.lit, known))))
        least = F.greatest(F.least(F.size(own), F.lit(len(known))), F.lit(min(3, len(known))))
        shares.append(share / least if family is None else F.when(family == of, share / least).otherwise(0.0))
    return F.greatest(*shares)


def notice_pairs(notice: str) -> list[str]:
    notice = notice.lower()
    for pattern, name in SPELLINGS:
        notice = re.sub(pattern, name, notice)
    own = [w for w in re.split("[^a-z]+", notice) if w not in FILLING]
    return sorted({f"{a} {b}" for a, b in zip(own, own[1:])})


def evidence(pairs: Column) -> Column:
    """The word pairs that some known notice holds too."""
    return F.array_intersect(pairs, F.array(*map(F.lit, sorted({p for _, notice in KNOWN for p in notice_pairs(notice)}))))


def passages(docs: DataFrame, shared: int = 0) -> DataFrame:
    """``doc_id, paragraph, words, pairs`` for each passage; ``paragraph`` is its line, counted from 0.

    Sentences with fewer than ``shared`` word pairs of known notices are left out.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    sentences = lines.select("doc_id", "paragraph", F.explode(F.split(spelt(F.col("line")), r"[.!?]\s+")).alias("sentence"))
    sentences = sentences.select("doc_id", "paragraph", words(F.col("sentence")).alias("all")).where(F.size("all") > 0)
    if shared:
        sentences = sentences.where(F.size(evidence(pairs(F.col("all")))) >= shared)
    last = F.greatest(F.size("all") - STRETCH, F.lit(0))
    begins = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(STRETCH // 2)), F.array(last)))
    stretches = sentences.select("*", F.explode(begins).alias("begin"))
    stretches = stretches.select("doc_id", "paragraph", F.slice("all", F.col("begin") + 1, STRETCH).alias("words"))
    return stretches.withColumn("pairs", pairs(F.col("words")))


def examples(docs: DataFrame) -> DataFrame:
    """``label, words, pairs, held_out``: pieces of notices, and passages of a bounded sample of documents."""
    notices = docs.sparkSession.createDataFrame([(FAMILIES.index(f), n) for f, n in KNOWN], "label int, notice string")
    notices = notices.select("label", words(spelt(F.col("notice"))).alias("w"))
    begin, size = F.col("begin"), F.size("w")
    pieces = notices.withColumn("begin", F.explode(F.sequence(F.lit(0), F.greatest(size - 3, F.lit(0)))))
    pieces = pieces.withColumn("end", F.explode(F.sequence(F.least(begin + F.greatest(F.lit(3), size * 2 / 3).cast("int"), size), size)))
    pieces = pieces.select("label", F.slice("w", begin + 1, F.col("end") - begin).alias("words")).distinct()
    pieces = pieces.withColumn("pairs", pairs(F.col("words")))

    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)
    plain = passages(sample).where(likeness(F.col("pairs")) < CONFIRMED / 2)
    plain = plain.select(F.lit(0).alias("label"), "words", "pairs")
    return pieces.unionByName(plain).withColumn("held_out", F.pmod(F.xxhash64("words"), F.lit(3)) == 0)


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the chance of a licence above which it is believed.

    A trial run without the held-out examples sets that bar: high enough for nearly all passages without a
    licence, but never so high that more than a few of the notices fall below it.
    """
    known = examples(docs).withColumn("evidence", evidence(F.col("pairs")))
    known = stored(known.coalesce(1))  # bounded by the notices and the sample
    sizes = known.groupBy("label").agg((1 / F.count(F.lit(1))).alias("weight"))
    known = known.join(sizes, "label")
    stages = [
        HashingTF(inputCol="evidence", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=40),
    ]
    trial = Pipeline(stages=stages).fit(known.where(~F.col("held_out"))).transform(known.where("held_out"))
    chance, licensed = 1 - vector_to_array("probability")[0], F.col("label") > 0
    bars = trial.agg(
        F.percentile(F.when(licensed, chance), F.lit(1 - RECALL)), F.percentile(F.when(~licensed, chance), F.lit(KEPT_OUT))
    ).first()
    return Pipeline(stages=stages).fit(known), min(bars[0], max(LEAST_CHANCE, bars[1] or 0.0))


def find_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, chance, likeness`` for every licence notice and its line."""
    model, least = train(docs)
    found = passages(docs, 2).withColumn("evidence", evidence(F.col("pairs")))  # fewer never confirm a notice
    told = model.transform(found).withColumn("chances", vector_to_array("probability"))
    told = told.select("doc_id", "paragraph", "pairs", (1 - F.col("chances")[0]).alias("chance"), F.slice("chances", 2, len(FAMILIES)).alias("chances"))
    told = told.where(F.col("chance") >= least)
    best = F.array_position("chances", F.array_max("chances")).cast("int")
    told = told.withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES[1:])), best))
    told = told.withColumn("likeness", likeness(F.col("pairs"), F.col("family")))
    told = told.where(F.col("likeness") >= CONFIRMED).groupBy("doc_id", "paragraph", "family")
    return told.agg(F.max("chance").alias("chance"), F.max("likeness").alias("likeness"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, families, notices`` for every document: licence families by name, and each notice by line.

    Both are empty for a document without a notice, such as one with a null or empty text. Rows that share a
    ``doc_id``, or have none, are returned as often as they come, each with the notices of all of them.
    Other columns are ignored.
    """
    notice = F.struct("paragraph", "family", "chance", "likeness")
    found = find_notices(docs).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    scanned = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    notices = F.coalesce("notices", F.array().cast(found.schema["notices"].dataType))
    return scanned.select("doc_id", F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["family"]))).alias("families"), notices.alias("notices"))


def document_licences(spark, sf_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
