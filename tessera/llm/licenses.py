"""Licence notices in documents, by a positional index of rare template words.

Each template is indexed by its rarest words in the corpus and their positions.
The indexed words that a document holds choose its candidate templates, and
their occurrences vote for the place where a template would start.  A template
is found where enough of them agree and its key phrase stands in the text.  All
of it is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# Phrases that name a licence family by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Licence, a sentence of its usual notice, and the phrase that must be there.
TEMPLATES = [
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "general public license version 3"),
    ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation, either version 2", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2.0", "GNU General Public License as published by the Free Software Foundation, version 2", "gnu general public license as published by the free software foundation version 2"),
    ("gpl-2.0", "under the terms of version 2 of the GNU General Public License", "terms of version 2 of the gnu general public license"),
    ("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, version 3", "gnu general public license as published by the free software foundation version 3"),
    ("gpl-3.0", "under the terms of version 3 of the GNU General Public License", "terms of version 3 of the gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
]
INDEX_WORDS = 4  # rarest words of a template that are looked up
AGREE = 0.6  # share of their weight that must agree on one place

_WORD = "[^\\\\x00-\\\\x2F\\\\x3A-\\\\x60\\\\x7B-\\\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words_of(template: str) -> list[str]:
    return re.findall("[0-9a-z]+", template.lower())


def _with_words(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, words): words are digits, ASCII letters in lower case and all non-ASCII characters."""
    text = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER).alias("folded"), F.xxhash64("text").alias("text_key"))
    return text.select("doc_id", "text_key", F.expr(f"regexp_extract_all(folded, '{_WORD}', 0)").alias("words"))


def template_index(words: DataFrame) -> list[tuple[int, str, int, float]]:
    """(template, word, position, weight) of every template's rarest words among the documents' ``words``.

    The weights are inverse document frequencies, which add up to 1 for each template.
    """
    vocabulary = sorted({w for _, template, _ in TEMPLATES for w in _words_of(template)})
    present = F.array_intersect(F.array(*map(F.lit, vocabulary)), F.col("words"))
    counts = dict(words.select(F.explode(present).alias("word")).groupBy("word").count().collect())
    total = 1 + max(counts.values(), default=0)
    index = []
    for i, (_, template, _) in enumerate(TEMPLATES):
        own = _words_of(template)
        rare = sorted(set(own), key=lambda w: (counts.get(w, 0), w))[:INDEX_WORDS]
        places = [(p, w) for p, w in enumerate(own) if w in rare]
        weights = [1 / (1 + counts.get(w, 0) / total) for _, w in places]
        index += [(i, w, p, weight / sum(weights)) for (p, w), weight in zip(places, weights)]
    return index


def _stands_at(phrase: str, i: Column) -> Column:
    """Whether the phrase's words stand in ``words`` from position i."""
    first, *rest = phrase.split()
    same = F.get("words", i) == first
    for k, word in enumerate(rest, 1):
        same = same & (F.get("words", i + k) == word)
    return same


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every document.

    n_base counts the places of the family phrases, first_word and last_word
    are the smallest and largest of them (null without any).  labels adds the
    licences whose notice was found.  score is the best agreement among those
    notices, 0 without any.  Null texts have no words.
    """
    words = _with_words(docs)
    index = template_index(words)
    spark = docs.sparkSession
    looked_up = F.array(*[F.lit(w) for w in sorted({w for _, w, _, _ in index})])
    label = F.lit(None).cast("string")

    def held(i: int) -> Column:
        """The share of template i's weight whose words the document has, wherever they stand."""
        return sum((F.when(F.array_contains("rare", w), weight).otherwise(0.0) for t, w, _, weight in index if t == i), F.lit(1e-9))

    chosen = F.array_compact(F.array(*[F.when(held(i) >= AGREE, F.lit(i)) for i in range(len(TEMPLATES))]))
    phrases = F.array(*[F.lit(f" {phrase} ") for _, _, phrase in TEMPLATES])
    joined = F.when(F.size("chosen") > 0, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    verified = F.filter("chosen", lambda i: F.contains("joined", F.get(phrases, i)))

    def family(i: Column) -> Column:
        found = label
        for phrase, name in PHRASES.items():
            found = F.when(_stands_at(phrase, i), F.lit(name)).otherwise(found)
        return found

    none = F.array().cast("array<struct<at: int, label: string>>")
    places = F.transform("words", lambda w, i: F.struct(i.alias("at"), family(i).alias("label")))
    base = F.when(F.array_contains("words", "license"), F.filter(places, lambda p: p["label"].isNotNull())).otherwise(none)
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda h: F.array_contains(looked_up, h["word"]))
    candidates = words.withColumn("rare", F.array_intersect("words", looked_up)).withColumn("chosen", chosen).withColumn("joined", joined)
    marked = candidates.select("doc_id", "text_key", "words", base.alias("base"), verified.alias("verified"))
    thin = marked.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "base", "verified", F.when(F.size("verified") > 0, hits).alias("hits"))
    thin = cut_lineage(thin)

    posting = F.broadcast(spark.createDataFrame(index, "template int, word string, position int, weight double"))
    seen = thin.filter("hits is not null").select("doc_id", "text_key", "verified", F.explode("hits").alias("h")).distinct()
    votes = seen.select("doc_id", "text_key", "verified", "h.at", "h.word").join(posting, "word").filter(F.array_contains("verified", F.col("template")))
    starts = votes.groupBy("doc_id", "text_key", "template", (F.col("at") - F.col("position")).alias("start")).agg(F.sum("weight").alias("agree"))
    names = F.array(*[F.lit(name) for name, _, _ in TEMPLATES])
    notices = starts.filter(F.col("agree") >= AGREE).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    notices = notices.agg(F.collect_set(F.get(names, F.col("template"))).alias("found"), F.max("agree").alias("agree"))
    out = thin.join(notices, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    families = F.array_distinct(F.col("base.label"))
    return out.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(families), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(families, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.least(F.lit(1.0), F.coalesce("agree", F.lit(0.0))).alias("score"),
    )
