"""Urls that differ only deep in their path."""

from __future__ import annotations

from clinlake.llm.url_templates import judge_urls


def test_templates_reach_the_deepest_segment(spark):
    rules = {f"shop.example/a/b/c/d/bad/{i}": "block" for i in range(9)} | {f"shop.example/a/b/c/d/good/{i}": "allow" for i in range(9)}
    urls = [f"https://shop.example/a/b/c/d/{kind}/{i}" for kind in ("bad", "good") for i in range(10, 90)]
    urls += ["https://shop.example/a/b/c/d/bad/x9?q=1", "https://shop.example/a/b/c/d/good/x9#top", None, "no url", "x://h" + "/s" * 20]
    found = judge_urls(spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, URL string"), rules)
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in found.collect()}
    assert verdicts[160] == (None, "block") and verdicts[161] == (None, "allow")
    assert verdicts[0] == ("shop.example/a/b/c/d/bad/1", "block")
    assert len(verdicts) == len(urls)
