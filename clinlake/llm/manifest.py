"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Every row is a leaf.  The leaves of a group (a language, say), in the order of their id, are
hashed in pairs, level by level, until one digest is left; a last node without a partner is
hashed alone.  The groups' digests, in the order of the groups, are joined to the root likewise.

The trees are stored as records of a content-addressed graph: a digest, and its descendants
eight levels below (the levels between are hashed again when a record is read).  A request for a
leaf starts at the root and follows the digits of the leaf's rank from record to record, keeping
the nodes that it doesn't take.  Turned round, these siblings lead from the leaf up to the root.
Requests that go the same way go together, so each record is opened once; no step holds more than
one record's leaves, however large a group is.

A null group comes first, as does a null id.  Rows that repeat an id are leaves of their own, in the
order of their digests.  An empty table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.frames import in_order, pick
from clinlake.session import store

#: Levels of a tree that one record spans, and how many descendants it lists at most.
SPAN = 8
FAN = 1 << SPAN


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each behind its length in bytes; ``-`` stands for null."""
    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[told(v) for v in values]), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of a path's siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; another root than the manifest's tells of a changed row."""
    return F.aggregate(path, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(pairs, lambda i: F.sha2(
        F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def _levels(children: Column, height: Column) -> Column:
    """The nodes of each level of a record, from its children up to its own digest."""
    return F.aggregate(F.sequence(F.lit(1), height), F.array(children),
                       lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, digit: Column) -> Column:
    """What stands before and after each node on the way from a record's digest down to a child."""
    def beside(level: Column) -> Column:
        place = F.call_function("shiftright", digit, level)
        other = F.coalesce(F.get(F.get(levels, level), place.bitwiseXOR(F.lit(1))), F.lit(""))
        is_right = place.bitwiseAND(F.lit(1)) == 1
        return F.struct(F.when(is_right, other).otherwise("").alias("before"),
                        F.when(is_right, "").otherwise(other).alias("after"))
    return F.transform(F.sequence(F.size(levels) - 2, F.lit(0), F.lit(-1)), beside)


@dataclass
class Trees:
    """Leaves (``tree, size, rank, digest`` and own columns), records by level, and the trees' own digests by level."""

    leaves: DataFrame
    records: list[DataFrame]
    tops: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree, digest``: one row for each tree."""
        found = self.tops[0]
        for top in self.tops[1:]:
            found = found.unionByName(top)
        return found.select("tree", "digest")


@dataclass
class Manifest:
    """The digest of a whole table, with the trees that it follows from."""

    root: str | None
    rows: Trees
    groups: Trees


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their rank in their tree, from 0, and the tree's size."""
    rows = in_order(leaves, "tree", *order).withColumn("part", F.call_function("shiftright", "row", F.lit(33)))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"),
                         (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _grow(leaves: DataFrame) -> Trees:
    leaves, _ = store(leaves, "manifest-leaves")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", "size", "rank", "digest")
    records, tops = [], [nodes.filter("size = 1")]
    while largest > 1:
        below = F.sort_array(F.collect_list(F.struct("rank", "digest")))
        height = F.least(F.lit(SPAN), F.length(F.bin(F.col("size") - 1)))
        found = (nodes.filter("size > 1").groupBy("tree", "size", F.expr(f"rank div {FAN}").alias("rank"))
                 .agg(below["digest"].alias("children")).withColumn("height", height)
                 .withColumn("digest", F.element_at(_levels(F.col("children"), F.col("height")), -1)[0]))
        found, _ = store(found, "manifest-records")
        records.append(found)
        nodes = found.select("tree", F.expr(f"(size + {FAN - 1}) div {FAN}").alias("size"), "rank", "digest")
        tops.append(nodes.filter("size = 1"))
        largest = -(-largest // FAN)
    return Trees(leaves, records, tops)


def build(docs: DataFrame, columns: list[str], group: str = "lang", order: str = "doc_id",
          keep: list[str] | None = None) -> Manifest:
    """The manifest of ``docs``; a leaf takes in ``columns``, and carries those in ``keep`` along."""
    keep = keep or []
    picked = pick(docs, *dict.fromkeys([*columns, group, order, *keep]))
    leaves = picked.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("id"), leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(F.lit(0), *keep).alias("own"))
    rows = _grow(_ranked(leaves, "id", "digest"))
    tops = rows.roots().select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                               F.struct(F.lit(0)).alias("own"))
    groups = _grow(_ranked(tops, "id"))
    root = groups.roots().first()
    return Manifest(root and root["digest"], rows, groups)


def _descend(trees: Trees, starts: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` leaves of ``trees`` with the columns of ``starts``, whose ``path`` is followed down to each leaf.

    ``starts`` has a row for each tree, with the path from the root to the tree.
    """
    carried = [c for c in starts.columns if c not in ("tree", "path")]
    wanted = ["id", "digest", "own"]
    places, found = None, trees.tops[0].select("tree").join(starts, "tree").join(asked.select("tree", *wanted), "tree")
    for level in range(len(trees.records), 0, -1):
        here = trees.tops[level].select("tree", "rank", "digest").join(starts, "tree")
        places = here if places is None else places.unionByName(here)
        digit = F.expr(f"cast(rank div {FAN ** (level - 1)} % {FAN} as int)").alias("digit")
        ways = F.collect_list(F.struct(digit, *wanted)) if level == 1 else F.collect_set(F.struct(digit))
        asked_here = asked.groupBy("tree", F.expr(f"rank div {FAN ** level}").alias("rank")).agg(ways.alias("ways"))
        opened = (places.join(asked_here, ["tree", "rank"])
                  .join(trees.records[level - 1].select("digest", "children", "height").dropDuplicates(["digest"]), "digest")
                  .withColumn("levels", _levels(F.col("children"), F.col("height"))))
        taken = F.transform("ways", lambda w: F.struct(
            w.alias("way"), F.get("children", w["digit"]).alias("child"),
            F.concat("path", _siblings(F.col("levels"), w["digit"])).alias("path")))
        steps = opened.select("tree", "rank", *carried, F.explode(taken).alias("step"))
        if level == 1:
            return found.unionByName(steps.select("tree", *carried, "step.path", *[f"step.way.{c}" for c in wanted]))
        places = steps.select("tree", (F.col("rank") * FAN + F.col("step.way.digit")).alias("rank"),
                              F.col("step.child").alias("digest"), *carried, "step.path")
    return found


def proofs(manifest: Manifest, asked: DataFrame | None = None) -> DataFrame:
    """``id, leaf, own, subroot, path`` of each asked leaf; ``path`` leads from the leaf to the root.

    ``asked`` holds rows of ``manifest.rows.leaves``, all of them by default.  A step of the path has
    the digest ``before`` or ``after`` the node, or neither where the node had no partner.
    """
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = manifest.groups.roots().select("tree", nothing.alias("path"))
    groups = _descend(manifest.groups, top, manifest.groups.leaves)
    starts, _ = store(groups.select(F.col("id").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-groups")
    leaves = _descend(manifest.rows, starts, manifest.rows.leaves if asked is None else asked)
    return leaves.select("id", F.col("digest").alias("leaf"), "own", "subroot", F.reverse("path").alias("path"))
