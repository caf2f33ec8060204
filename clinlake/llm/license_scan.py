"""Finds licence notices in documents by the places of their rarest words.

Words are counted in all documents first.  Of each known notice the words that the fewest documents
have go into an index, with their places in the notice.  Each document is looked up by the words of
the index that it has: where they stand as far apart as in a notice, the notice is a candidate,
unless its key phrases, which no copy may lack, are missing there.  A few short phrases count
wherever they stand, whatever surrounds them.

Everything is built-in expressions on the row itself: documents are not shuffled, and the work grows
with the text, also where a document repeats a notice thousands of times.  Words are runs of ASCII
letters and digits and of all characters beyond ASCII, without regard to case.  A null text is empty
and has no labels; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import json
import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import pick

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, wording and key phrases of common licence notices.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ["general public license version 2"]),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ["general public license version 3"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
     ["is free software", "terms of the gnu general public license"]),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation",
     ["is free software", "gnu lesser general public license"]),
    ("mit", "Released under the MIT License", ["the mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
     ["permission is hereby granted free of charge", "deal in the software without restriction"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
     ["redistribution and use in source and binary forms", "following conditions are met"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ["for any purpose with or without fee is hereby granted"]),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license v 2 0"]),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution"]),
]

#: Words of each notice that the index holds; they are its rarest.
INDEXED = 6
#: Least share of these, weighted by rarity, that must stand in their places.
ALIGNED = 0.5
#: Words before and after a candidate in which its key phrases are looked for, too.
AROUND = 4
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case (letters beyond A to Z, too, which no notice has)."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def _split(text: str) -> list[str]:
    return [w for w in re.split(_NOT_WORD, text.lower()) if w]


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of the given words over all documents."""
    found = pick(docs, "text").select(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, words))).alias("w"))
    # One row for each of the given words, and one for the number of documents.
    counts = dict(found.select(F.explode(F.array_append("w", F.lit(""))).alias("w")).groupBy("w").count().collect())
    return {w: log((counts.get("", 0) + 1) / (counts.get(w, 0) + 0.5)) for w in words}


def _constant(value: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps({"v": value})), f"v {kind}")["v"]


def scan(docs: DataFrame, notices: list[tuple[str, str, list[str]]] = NOTICES,
         phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words``, places of the phrases (``n_base, first_word, last_word``), labels and score of each row.

    ``base_labels`` has the labels of the phrases, ``labels`` those of the notices as well, both in order
    and joined by commas.  ``score`` is the share of indexed words in place, of the notice that was found
    best; 0 without one.
    """
    texts = [_split(text) for _, text, _ in notices]
    rarity = word_rarity(docs, sorted({w for words in texts for w in words}))
    index, postings = [], {}
    for n, ((label, _, keys), words) in enumerate(zip(notices, texts)):
        rarest = sorted(set(words), key=lambda w: (-rarity[w], -len(w), w))[:INDEXED]
        total = sum(rarity[w] for w in rarest)
        index.append({"label": label, "length": len(words), "keys": [f" {' '.join(_split(k))} " for k in keys],
                      "words": [{"word": w, "place": words.index(w), "weight": rarity[w] / total} for w in rarest]})
        for w in rarest:
            postings.setdefault(w, []).append({"notice": n, "place": words.index(w)})
    longest = max(map(len, texts), default=0)
    index_of = _constant(index, "array<struct<label:string,length:int,keys:array<string>,"
                                "words:array<struct<word:string,place:int,weight:double>>>>")
    postings_of = _constant(postings, "map<string,array<struct<notice:int,place:int>>>")
    starts = {p: _split(p) for p in phrases}

    rows = pick(docs, "doc_id", "text").select("doc_id", words_of(F.col("text")).alias("words"))
    looked_up = sorted({*postings, *[words[0] for words in starts.values()]})
    rows = rows.withColumn("hits", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(looked_up), i))))
    word = lambda i: F.get("words", i)

    def stands(words: list[str]):
        def at(i: Column) -> Column:
            fits = word(i) == words[0]
            for k, w in enumerate(words[1:], 1):
                fits &= F.coalesce(word(i + k) == w, F.lit(False))
            return fits
        return at

    rows = rows.withColumns({f"at_{k}": F.filter("hits", stands(words)) for k, words in enumerate(starts.values())})
    # Where a notice would start if the word were its own; one number, so that equal ones are found by hash.
    begins = F.flatten(F.transform("hits", lambda i: F.transform(
        F.coalesce(F.try_element_at(postings_of, word(i)), F.array()),
        lambda p: p["notice"].cast("long") * (1 << 40) + i - p["place"] + longest)))
    rows = rows.withColumn("begins", F.array_distinct(begins))

    def candidate(code: Column) -> Column:
        notice = F.get(index_of, F.call_function("shiftright", code, F.lit(40)).cast("int"))
        begin = (code.bitwiseAND(F.lit((1 << 40) - 1)) - longest).cast("int")
        in_place = F.aggregate(notice["words"], F.lit(0.0), lambda s, w: s + F.when(
            (begin + w["place"] >= 0) & (word(begin + w["place"]) == w["word"]), w["weight"]).otherwise(0.0))
        return F.struct(notice.alias("notice"), begin.alias("begin"), in_place.alias("share"))

    def has_keys(c: Column) -> Column:
        first = F.greatest(c["begin"] - AROUND, F.lit(0))
        there = F.slice("words", first + 1, c["begin"] + c["notice"]["length"] + AROUND - first)
        text = F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" "))
        return F.forall(c["notice"]["keys"], lambda k: F.contains(text, k))

    rows = rows.withColumn("aligned", F.filter(F.transform("begins", candidate), lambda c: c["share"] >= ALIGNED))
    rows = rows.withColumn("found", F.filter("aligned", has_keys))
    places = F.concat(*[F.col(f"at_{k}") for k in range(len(starts))])
    base = F.array_compact(F.array(*[F.when(F.size(f"at_{k}") > 0, label) for k, label in enumerate(phrases.values())]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("found.notice.label"))).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("found.share"), F.lit(0.0))).alias("score"))
