"""Find license names and license texts in documents.

License texts are found by diagonal voting.  Every run of a few neighbouring words is
hashed and joined to the places at which the known texts hold it.  Matches with the
same offset between document and known text lie on one diagonal; edits move a copy to
neighbouring diagonals, which are merged.  Longer insertions split a copy in parts,
which are joined if they follow each other in document and known text.  What has enough
votes is then verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.expressions import let, rolling, split_words
from adfunnel.session import materialize

BREAKS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
GRAM_WORDS = 4
# Diagonals at most this far apart belong to one copy: words that an edit may add or leave out.
NEIGHBOURING = 8
# Share of a known text's runs that must vote, and of its words that must stand in the span.
MIN_VOTES = 0.3
MIN_WORDS = 0.7
BROADCAST_ROWS = 200_000

# Names whose words must stand next to each other, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Characteristic passages of common license texts, by label.  What follows a colon tells passages of one label apart.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
              "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the "
              "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
           "the above copyright notice and this permission notice appear in all copies.",
    "cc": "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit "
          "http://creativecommons.org/licenses/by/4.0/",
    "cc:short": "Licensed under CC BY-NC 4.0",
    "cc0": "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including all "
           "related and neighboring rights, to the extent allowed by law.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
           "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "lgpl": "GNU Lesser General Public License",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
                 "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
            "arising from the use of this software.",
}


def _words(text: Column) -> Column:
    """Words with A-Z in lower case.  Two characters that would turn into ASCII letters are kept from doing so."""
    kept = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("¿")), "Kİ", F.coalesce(text, F.lit("")))
    return split_words(F.lower(kept), BREAKS)


def _places(words: Column, phrase: str) -> Column:
    """First words of all places where the phrase's words stand next to each other."""
    parts = phrase.split()
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), lambda i: reduce(lambda a, b: a & b, [F.get(words, i + k) == p for k, p in enumerate(parts)]))
    has_all = F.size(words) >= len(parts)
    for part in parts:
        has_all = has_all & F.array_contains(words, part)
    return F.when(has_all, starts).otherwise(F.array().cast("array<int>"))


def license_spans(keyed: DataFrame, templates: DataFrame) -> DataFrame:
    """(key, label, spans, votes) of each likely copy, ``spans`` being its parts as (first, last); ``keyed``: (key, words), ``templates``: (label, words).

    Rows with equal keys must hold equal words.  ``votes`` is the share of the
    template's runs that the parts hold.
    """
    grams = lambda: F.posexplode(rolling(F.col("words"), GRAM_WORDS, F.xxhash64, "bigint"))
    known = templates.select("label", (F.size("words") - GRAM_WORDS + 1).alias("runs"), grams().alias("known_at", "gram"))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    met = keyed.select("key", grams().alias("at", "gram")).join(known, "gram").select("key", "label", "runs", "at", "known_at", (F.col("at") - F.col("known_at")).alias("diagonal"))
    votes = met.distinct().groupBy("key", "label", "runs", "diagonal").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("known_at").alias("known_first"), F.max("known_at").alias("known_last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("key", "label").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEIGHBOURING, F.lit(True))
    copies = votes.withColumn("copy", opens.cast("int")).withColumn("copy", F.sum("copy").over(in_order))
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), F.min("known_first").alias("known_first"), F.max("known_last").alias("known_last")]
    parts = copies.groupBy("key", "label", "copy", "runs").agg(*ends, F.sum("n").alias("n")).where("n > 1")  # a single run may be chance, and would part what belongs together
    in_order = Window.partitionBy("key", "label").orderBy("first", "last", "copy")
    follows = (F.col("first") > F.lag("last").over(in_order)) & (F.col("known_first") > F.lag("known_last").over(in_order))
    joined = parts.withColumn("opens", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("whole", F.sum("opens").over(in_order))
    span = F.struct("first", (F.col("last") + GRAM_WORDS - 1).alias("last"))
    merged = joined.groupBy("key", "label", "whole", "runs").agg(F.array_sort(F.collect_list(span)).alias("spans"), F.sum("n").alias("n"))
    return merged.select("key", "label", "spans", F.least(F.lit(1.0), F.col("n") / F.col("runs")).alias("votes")).where(F.col("votes") >= MIN_VOTES)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """(id, n_words, n_places, first_word, last_word, named, labels, score) for every document.

    ``n_places`` counts the places of license names, ``first_word`` and ``last_word`` are
    the smallest and largest (NULL if there are none), and ``named`` their labels.
    ``labels`` adds those of verified license texts.  ``score`` is 1 with a name, else the
    largest share of a known text's distinct words in a verified copy, else 0.  NULL and
    empty texts have no words; repeated rows each get their own result.
    """
    key = F.struct(F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("text"), F.octet_length(text_col).alias("size"))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), _words(F.col(text_col)).alias("words"))
    known = docs.sparkSession.createDataFrame(list(templates.items()), "label string, text string").select("label", _words(F.col("text")).alias("words"))
    spans = license_spans(rows.select("key", "words"), known).join(F.broadcast(known.select("label", F.array_distinct("words").alias("wanted"))), "label")
    likely = materialize(spans.groupBy("key").agg(F.collect_set(F.struct("label", F.col("spans").alias("parts"), "wanted")).alias("spans")), "license_spans")
    likely = F.broadcast(likely) if likely.count() <= BROADCAST_ROWS else likely

    held = lambda words, s: F.flatten(F.transform(s["parts"], lambda p: F.slice(words, p["first"] + 1, p["last"] - p["first"] + 1)))
    share = lambda words, s: F.size(F.array_intersect(s["wanted"], held(words, s))) / F.size(s["wanted"])
    verified = F.filter(F.transform("spans", lambda s: F.struct(F.substring_index(s["label"], ":", 1).alias("label"), share(F.col("words"), s).alias("share"))), lambda s: s["share"] >= MIN_WORDS)
    places = F.array(*[F.struct(F.lit(label).alias("label"), _places(F.col("words"), phrase).alias("at")) for phrase, label in phrases.items()])
    joined = rows.join(likely.withColumnRenamed("key", "likely_key"), F.col("key").eqNullSafe(F.col("likely_key")), "left")
    found = joined.select("id", F.size("words").cast("long").alias("n_words"), F.filter(places, lambda p: F.size(p["at"]) > 0).alias("places"),
                          F.coalesce(verified, F.array().cast("array<struct<label:string,share:double>>")).alias("verified"))
    at = let(F.flatten(F.col("places.at")), lambda a: F.struct(F.size(a).alias("n"), F.array_min(a).alias("first"), F.array_max(a).alias("last")))
    sorted_labels = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return found.withColumn("at", at).select(
        "id", "n_words", F.col("at.n").cast("long").alias("n_places"), F.col("at.first").cast("long").alias("first_word"), F.col("at.last").cast("long").alias("last_word"),
        sorted_labels(F.col("places.label")).alias("named"), sorted_labels(F.concat("places.label", "verified.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("verified.share"), F.lit(0.0))).alias("score"))
