"""The text operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinlake.llm import bpe, decontamination, exact_dedup, language_model, ngram_join, quality
from clinlake.llm import sharding, suffix_dedup, toxicity, url_templates
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, Text string, source string"
WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "ra lin t som pe ck".split()]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a shared passage, and empty, null and long ones."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage, base = prose(40), prose(400)
    out: dict[int, str | None] = {i: prose(rng.randrange(1, 200)) for i in range(40)}
    for i in range(40, 48):
        words = base.split()
        words[rng.randrange(400)] = "changed"
        out[i] = " ".join(words)
    out |= {50: None, 51: "", 52: " \n ", 53: "One", 54: out[3], 55: out[3].upper() if out[3] else "", 56: out[3],
            57: prose(10) + passage, 58: passage + prose(20), 59: "é😀 <|endoftext|>  x\n \n" * 30, 60: prose(9000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column whose name differs only in case must not get in the way.
    return spark.createDataFrame([(i, t, "other", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, no_docs, texts):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                    label[i] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert ngram_join.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, no_docs, texts, keep, best):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, keep).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (best(ids), len(ids), i == best(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_repeated_rows_leave_one(spark):
    rows = [(1, "same"), (1, "same"), (1, "other"), (2, "same"), (None, "x"), (None, "x")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, left.collect()))) == ["(1, 'other')", "(1, 'same')", "(None, 'x')"]


def test_copies_that_fill_several_batches(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id < 5, 'rare ' || id, 'common') as text")
    got = exact_dedup.exact_duplicates(rows).groupBy("keep_id", "group_size").count()
    assert {tuple(r) for r in got.collect()} == {(i, 1, 1) for i in range(5)} | {(5, 19_995, 19_995)}


def test_repeated_passages(docs, no_docs, texts):
    seen = set()
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (
            len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept), i
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_tokens_equal_the_library(docs, no_docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for r in bpe.decode(bpe.encode(docs)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.input_ids, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(no_docs, with_decoded=True).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, no_docs, texts):
    rows = sharding.balanced_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[3] == shard[54] == shard[56] and shard[50] == shard[51]
    for k in set(shard.values()):
        own = sorted(r.slot for r in rows if r.shard == k)
        assert own == list(range(len(own)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert sharding.balanced_shards(no_docs).count() == 0
    final = sharding.difference(np.array([[8, 0], [7, 0], [6, 0], [5, 0], [4, 0]]))[:, 0]
    sums = Counter()
    for lane, size in zip(final.tolist(), (8, 7, 6, 5, 4), strict=True):
        sums[lane] += size
    assert abs(sums[0] - sums[1]) <= 2


def test_reworded_benchmark_items_are_found(spark):
    # Made-up questions: a copy, one with other figures, one with inconsistent figures, and other text.
    item = "A train leaves the old station with 40 carriages and after 15 minutes drops 40 of them near the river bend"
    rows = [(1, "before. " + item.lower() + " after"), (2, item.replace("40", "72").replace("15", "9")),
            (3, item.replace("40", "72", 1).replace("15", "9")), (4, "A train leaves."), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.reworded) for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert found == {1: (7, False), 2: (7, True)}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_urls(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = {1: "http://A.Example.ORG/es/1?x", 2: "https://b.org/es/1", 3: "x", 4: None, 5: "http://notexample.org", 6: "ftp://h.net/a/b/c/d/e#f"}
    pages = spark.createDataFrame([*urls.items()], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_templates.judge_urls(pages, rules).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/"), 2: ("b.org", "/es/1", "org/"), 3: ("", "", None),
                   4: ("", "", None), 5: ("notexample.org", "", None), 6: ("h.net", "/a/b/c/d/e", None)}
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_word_counts_and_scores(docs, no_docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for i, t in texts.items()}
    seen = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(seen.values())
    for r in language_model.text_likelihood(docs, F.col("doc_id") % 3 != 0).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.text_likelihood(no_docs, F.lit(True)).count() == 0


def test_classifiers_learn(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):  # made-up texts: rude words make toxic ones, symbols poor ones
        words = rng.choices(WORDS, k=60)
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grumblewort", "sludgebrain"])
        rows.append((i, " ".join(w + "###" * poor for w in words), int(toxic), int(not poor)))
    table = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", None, None)],
                                  "doc_id long, text string, toxic int, good int")
    known = table.filter("doc_id < 300")
    for scores, label in ((toxicity.toxicity(table, known.selectExpr("text", "toxic as label")), 2),
                          (quality.quality_scores(table, known.selectExpr("text", "good as label")), 3)):
        got = {r.doc_id: r.score for r in scores.collect()}
        assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
        right = [(got[r[0]] >= 0.7) == bool(r[label]) for r in rows[300:]]
        assert np.mean(right) > 0.95
    none = known.limit(0).selectExpr("text", "toxic as label")
    assert quality.quality_scores(table, none).agg({"score": "max"}).first()[0] == 0.5
    assert toxicity.toxicity(table, none).agg({"score": "max"}).first()[0] == 0
