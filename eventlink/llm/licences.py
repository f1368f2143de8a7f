"""Licence scans by a positional index of rare words.

Each licence template is the notice that files carry, with key phrases that must
stand in it word for word. Of the words of its key phrases, the index keeps the
few that are rarest in the scanned texts (of highest inverse document
frequency), each with its position in the notice. Every such word found in a
text says where the notice would start; the starts on which all rare words of a
template agree are its candidates. A candidate counts if all key phrases stand
where the notice has them. Its score is the share of the notice's words found
there, weighted by rarity.
"""

from __future__ import annotations

import functools
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice in lower case, and the phrases in it that must match exactly."""

    label: str
    notice: str
    phrases: tuple[str, ...]


# The short names by which texts state their licence.
NAMES = [
    Template("mit", "mit license", ("mit license",)),
    Template("apache-2", "apache license version 2", ("apache license version 2",)),
    Template("cc-by-nc", "cc by nc", ("cc by nc",)),
]

# The notices of well-known licences, as they stand in file headers and licence texts.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
             ("permission is hereby granted free of charge", "a copy of this software")),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
             ("licensed under the apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
             ("redistribution and use", "source and binary forms")),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
             ("gnu general public license as published by", "either version 3 of the license")),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
             ("gnu general public license as published by", "either version 2 of the license")),
    Template("agpl", "under the terms of the gnu affero general public license", ("gnu affero general public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Template("epl-2", "made available under the terms of the eclipse public license v 2 0", ("eclipse public license v 2 0",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             ("permission to use copy modify", "with or without fee is hereby granted")),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
             ("without any express or implied warranty", "will the authors be held liable")),
    Template("boost", "distributed under the boost software license version 1 0", ("boost software license version 1 0",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license", ("creative commons attribution sharealike",)),
    Template("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
]

# Rare words of a template that the index keeps.
RARE_WORDS = 2


def _places(template: Template) -> list[tuple[int, list[str]]]:
    """Position of each key phrase in the notice, with its words."""
    notice = template.notice.split()
    found = []
    for phrase in template.phrases:
        words = phrase.split()
        found.append((next(i for i in range(len(notice)) if notice[i : i + len(words)] == words), words))
    return found


def words_of(text: Column) -> Column:
    """Words of a text: runs of letters, digits and characters beyond ASCII. Only A to Z are put in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def rarity(texts: DataFrame, templates: list[Template], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all texts, of every word of the key phrases."""
    vocabulary = sorted({w for t in templates for p in t.phrases for w in p.split()})
    held = F.array_intersect(words_of(F.col(text)), F.lit(vocabulary))
    counts = texts.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count().collect()
    found = {r["word"]: r["count"] for r in counts}  # the empty word stands for all texts
    return {w: math.log((found.get("", 0) + 1) / (found.get(w, 0) + 0.5)) for w in vocabulary}


def scan(df: DataFrame, templates: list[Template], idf: dict[str, float], text: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``licences``: every place of every template, ordered by start.

    A place has ``start`` (in words, from 0), ``template`` (its number in the
    list), ``label`` and ``score``. Null and empty texts have none. Columns with
    these names are replaced. Repeated rows are scanned each by itself.
    Everything is worked out within the row, so long texts or frequent notices
    gather no rows in one task.
    """
    rare = []  # of each template: its rarest words and their positions in the notice
    for template in templates:
        held = [(-idf[w], at + i, w) for at, phrase in _places(template) for i, w in enumerate(phrase)]
        rare.append([(at, w) for _, at, w in sorted(held)[:RARE_WORDS]])
    vocabulary = sorted({w for found in rare for _, w in found})

    def hits(words: Column) -> Column:
        """Where the text holds words of the index."""
        found = F.transform(words, lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at"))))
        return F.filter(found, lambda x: x.isNotNull())

    def starts_by(at: int, word: str) -> Column:
        """Where the notice would start if ``word`` is its word number ``at``."""
        return F.transform(F.filter("_hits", lambda x: x["word"] == word), lambda x: x["at"] - at)

    def places(number: int) -> Column:
        """The starts at which all key phrases stand, with their scores."""
        template, words = templates[number], F.col("_words")
        notice = template.notice.split()
        weights = [idf.get(w, 1.0) for w in notice]
        starts = functools.reduce(F.array_intersect, [starts_by(at, word) for at, word in rare[number]])

        def whole(start: Column) -> Column:
            here = start + _places(template)[0][0] >= 0
            for at, phrase in _places(template):
                here = here & (F.slice(words, start + at + 1, len(phrase)) == F.lit(phrase))
            return here

        def place(start: Column) -> Column:
            parts = F.transform(F.lit(notice), lambda w, i: F.when(F.get(words, start + i) == w, F.get(F.lit(weights), i)).otherwise(0.0))
            score = F.least(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / sum(weights), F.lit(1.0))
            return F.struct(start.alias("start"), F.lit(number).alias("template"), F.lit(template.label).alias("label"), score.alias("score"))

        return F.transform(F.filter(starts, whole), place)

    return (
        df.withColumn("_words", words_of(F.col(text)))
        .withColumns({"n_words": F.size("_words").cast("long"), "_hits": hits(F.col("_words"))})
        .withColumn("licences", F.array_sort(F.concat(*map(places, range(len(templates))))))
        .drop("_words", "_hits")
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document: places of the short names, and the labels of names and notices."""
    return summarise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def summarise(docs: DataFrame) -> DataFrame:
    templates = NAMES + NOTICES
    found = scan(docs, templates, rarity(docs, templates))
    names = F.filter("licences", lambda x: x["template"] < len(NAMES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.get(names, F.lit(0))["start"].cast("long").alias("first_word"),
        F.get(names, F.size(names) - 1)["start"].cast("long").alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
