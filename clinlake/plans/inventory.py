"""Inventory of element and attribute paths across clinical documents, per source.

Listing every path of an arbitrary XML tree is a walk Spark's built-in
expressions cannot express over schema-less input, so each Arrow batch of
documents is walked in Python with the standard library's expat parser
(``mapInPandas``), emitting one row per document and path.  Spark then
shuffles and aggregates those rows per source and path.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import landing_source
from clinlake.operators.parse import CDA_NAMESPACE, CDA_ROOT, is_malformed, root_element, root_namespace
from clinlake.plans import corpus

PATH_ROWS = ("source string, version string, node_path string, nodes long, "
             "file_modification_time timestamp")

# The walk below runs in Python workers; shipping this module's functions by
# value lets workers run it without the library installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def node_paths(text: str) -> Counter:
    """Occurrences of each element path (local names) and ``/@attribute`` path."""
    counts: Counter = Counter()
    stack: list[str] = []
    parser = expat.ParserCreate()

    def start(name: str, attrs: dict) -> None:
        stack.append(name.rsplit(":", 1)[-1])
        path = "/".join(stack)
        counts[path] += 1
        for attr in attrs:
            if attr == "xmlns" or attr.startswith("xmlns:"):
                continue
            counts[f"{path}/@{attr}"] += 1

    def end(_name: str) -> None:
        stack.pop()

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        # Text after the root element ends the walk; the tree itself is complete.
        pass
    return counts


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out_source, out_version, out_path, out_nodes, out_time = [], [], [], [], []
        for source, version, text, when in zip(batch["source"], batch["version"], batch["value"],
                                               batch["file_modification_time"]):
            for path, n in node_paths(text).items():
                out_source.append(source)
                out_version.append(version)
                out_path.append(path)
                out_nodes.append(n)
                out_time.append(when)
        yield pd.DataFrame({"source": out_source, "version": out_version, "node_path": out_path,
                            "nodes": out_nodes, "file_modification_time": out_time})


def path_inventory(listing: DataFrame) -> DataFrame:
    """Per source and node path: documents, nodes, first and last modification time.

    Documents are walked where they are read; a repeated listing of one
    version yields the same path rows, which are dropped before aggregating,
    so the raw text is never shuffled.
    """
    value = F.col("value")
    clinical = listing.filter(
        ~is_malformed(value) & (root_element(value) == CDA_ROOT)
        & F.coalesce(root_namespace(value) == CDA_NAMESPACE, F.lit(False)))
    version = F.concat_ws("|", "file_path", F.col("file_modification_time").cast("string"),
                          F.sha2(value, 256))
    rows = (clinical.select(landing_source("file_path").alias("source"), version.alias("version"),
                            "value", "file_modification_time")
            .mapInPandas(_walk, PATH_ROWS)
            .dropDuplicates(["version", "node_path"]))
    return rows.groupBy("source", "node_path").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("nodes").alias("nodes"),
        F.min("file_modification_time").alias("first_seen"),
        F.max("file_modification_time").alias("last_seen"))


def xml_path_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every element and attribute path used across clinical documents, per source."""
    return path_inventory(corpus.listing(spark, base))
