"""Licence notices in small documents, and word places against a plain search."""

from __future__ import annotations

import random
import re

from clinlake.llm import license_scan

SCHEMA = "doc_id long, text string, TEXT string"
MIT = next(text for label, text, _ in license_scan.NOTICES if text.startswith("Permission is hereby granted"))


def scan(spark, texts: list[str | None]) -> list:
    rows = [(i, t, "mit license") for i, t in enumerate(texts)]
    return sorted(license_scan.scan(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["doc_id"])


def test_notices_with_changes_around_and_inside(spark):
    found = scan(spark, [
        "Some code.\n" + MIT, "x " + MIT.upper().replace(" ", "\n * "), MIT.replace("free of charge", "for a fee"),
        "Licensed under the Apache License, Version 2.0", "the Apache license is long", "permission to use software free of charge",
        "program is free software", None, ""])
    assert [r["labels"] for r in found] == ["mit", "mit", "", "apache,apache-2.0", "apache", "", "", "", ""]
    assert [r["base_labels"] for r in found] == ["", "", "", "apache", "apache", "", "", "", ""]
    # The third is aligned, but lacks a key phrase.
    assert [round(r["score"], 3) for r in found[:3]] == [1.0, 1.0, 0.0]


def test_every_notice_is_found_by_its_own_text(spark):
    found = scan(spark, [f"before {text} after" for _, text, _ in license_scan.NOTICES])
    for row, (label, _, _) in zip(found, license_scan.NOTICES):
        assert label in row["labels"].split(","), label


def test_phrase_places_against_plain_search(spark):
    rng = random.Random(3)
    words = ["gnu", "general", "public", "license", "Apache", "cc", "by", "MIT", "é", "mitlicense", "4"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", ". "]) for _ in range(rng.randint(0, 60)))
             for _ in range(200)]
    for row, text in zip(scan(spark, texts), texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(i, label) for phrase, label in license_scan.PHRASES.items()
                  for i in range(len(own)) if own[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(own), len(at), min(at, default=None), max(at, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_a_long_text_full_of_notices_and_repeated_rows(spark):
    rows = [(1, "Released under the MIT License. " * 50_000, "")] * 2
    found = license_scan.scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["n_base"], r["last_word"], r["labels"]) for r in found] == [(50_000, 249_998, "mit")] * 2


def test_empty_table(spark):
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).count() == 0
