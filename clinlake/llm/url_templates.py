"""URL filter: given rules first, and a tree of path templates for everything else.

Each host has a tree of path segments.  Segments with digits are variable and
become ``*`` at once.  Then, level by level down to the deepest path, branches whose share of blocked pages does not differ significantly from that of
their siblings are merged into one ``*`` branch; what stays apart is a template
that behaves differently.  Pages that a rule decides serve as labels.  A template's
purity is its share of blocked labels, smoothed towards that of the same template
on all hosts, and towards the overall share; impure templates are rejected.

Pages are first counted per host and masked path, with partial sums before any
shuffle, so the tree is built from few rows even where one host has most pages.
Null urls and those without ``://`` have an empty host and path and are judged by
the overall share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import pick
from clinlake.session import store

#: Levels of the tree that are merged before the result is stored; paths may be deep.
LEVELS_AT_ONCE = 3
#: Standard errors that a branch must differ by, weight of the smoothing, and least blocked share to reject.
DIFFERENT, SMOOTHING, REJECT = 1.96, 5.0, 0.5
#: Templates sent to every task; more are joined by a shuffle.
BROADCAST_TEMPLATES = 200_000

ALLOW, BLOCK = "allow", "block"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path, both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and the path's start."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def _merge_level(tree: DataFrame, level: int) -> DataFrame:
    """Take segment ``level`` into the template, as ``*`` where its branch behaves like its siblings."""
    above = ["host", "template"]
    tree = tree.withColumn("own", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    branch = tree.groupBy(*above, "own").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    parent = branch.groupBy(*above).agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    rest_n, rest_k = F.col("all_n") - F.col("n"), F.col("all_k") - F.col("k")
    share = (F.col("all_k") + 0.5) / (F.col("all_n") + 1)
    error = F.sqrt(share * (1 - share) * (1 / (F.col("n") + 0.5) + 1 / (rest_n + 0.5)))
    apart = F.abs((F.col("k") + 0.5 * share) / (F.col("n") + 0.5) - (rest_k + 0.5 * share) / (rest_n + 0.5)) > DIFFERENT * error
    flagged = branch.alias("b").join(parent.alias("p"), above).select(*above, "own", apart.alias("apart"))
    own = F.when(F.col("apart") | (F.col("own") == ""), F.col("own")).otherwise("*")
    return (tree.join(flagged, [*above, "own"])
            .withColumn("template", F.concat("template", F.when(F.size("segments") > level, F.concat(F.lit("/"), own)).otherwise("")))
            .drop("apart", "own"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for each row of ``pages``.

    ``rules`` maps ``host/path`` to allow or block.
    """
    host, path = split_url(F.col("url"))
    rows = pick(pages, "page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    masked = F.regexp_replace(F.regexp_replace("path", "^/|/$", ""), "[^/]*[0-9][^/]*", "*")
    rows = rows.withColumns({"by_rule": by_rule, "masked": masked})

    tree = (rows.groupBy("host", "masked")
            .agg(F.count("by_rule").alias("labelled"), F.count_if(F.col("by_rule") == BLOCK).alias("blocked"))
            .withColumns({"segments": F.split("masked", "/"), "template": F.lit("")}))
    tree, _ = store(tree, "url-counts")
    deepest = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        tree = _merge_level(tree, level)
        if (level + 1) % LEVELS_AT_ONCE == 0 or level + 1 == deepest:
            tree, _ = store(tree, "url-tree")

    n, k = tree.agg(F.sum("labelled"), F.sum("blocked")).first()
    overall = ((k or 0) + 1) / ((n or 0) + 2)
    smooth = lambda k, n, towards: (k + SMOOTHING * towards) / (n + SMOOTHING)
    # The same masked path on all hosts: what a host without labels is judged by.
    everywhere = tree.groupBy("masked").agg(smooth(F.sum("blocked"), F.sum("labelled"), F.lit(overall)).alias("usual"))
    own = tree.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
    judged, _ = store(tree.select("host", "masked", "template").join(own, ["host", "template"]).join(everywhere, "masked")
                      .select("host", "masked", "template", smooth(F.col("k"), F.col("n"), F.col("usual")).alias("blocked_share")),
                      "url-templates")
    judged = F.broadcast(judged) if judged.count() <= BROADCAST_TEMPLATES else judged
    return (rows.join(judged, ["host", "masked"])
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("blocked_share") >= REJECT, BLOCK).otherwise(ALLOW)).alias("verdict"),
                    "template", "blocked_share"))
