"""The whole tree in silver: JSON, attachments, and text that is never shuffled into bronze."""

from __future__ import annotations

import base64
import json
import re
import tracemalloc
from hashlib import sha256
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinlake.operators.parse import to_silver
from clinlake.operators import tree
from clinlake.operators.tree import elements, tree_json
from clinlake.plans import documents
from clinlake.sources.bronze import listed_versions
from clinlake.sources.landing import table_path

SPACE = " \t\r\n"


def as_json(element, root: bool = True):
    """The JSON rules, applied to an ElementTree element (namespaces in the test documents have no prefixes)."""
    name = lambda tag: tag.rsplit("}", 1)[-1]
    members: dict[str, list] = {}
    for key, value in ({} if root else element.attrib).items():
        members.setdefault("_" + name(key), []).append(value.strip(SPACE))
    for child in element:
        members.setdefault(name(child.tag), []).append(as_json(child, False))
    said = [t.strip(SPACE) for t in [element.text, *[child.tail for child in element]] if t and t.strip(SPACE)]
    if not root and not members and len(said) < 2:
        return said[0] if said else None
    return {k: v[0] if len(v) == 1 else v for k, v in (members | ({"_VALUE": said} if said else {})).items()}


@pytest.mark.parametrize("text, expected", [
    ("<r a='1'><n z='02134' b=''> 02134 </n><m>1.50</m><m>x<b>t</b> y <i/></m></r>",
     '{"m":["1.50",{"_VALUE":["x","y"],"b":"t","i":null}],"n":{"_VALUE":"02134","_b":"","_z":"02134"}}'),
    ("<r xmlns:p='u'><p:q>a<!-- no -->b</p:q><w> </w><w k='&quot;\\&#9;'/></r> afterwards",
     '{"p:q":"ab","w":[null,{"_k":"\\"\\\\"}]}'),
    ("<r/>", "{}"), ("<r>é </r>", '{"_VALUE":"é "}')])
def test_json_of_a_tree(spark, text, expected):
    frame = spark.createDataFrame([(text,)], "value string")
    assert frame.select(tree_json(elements(F.col("value")))).first()[0] == expected


def test_malformed_text_has_no_tree(spark):
    bronze = spark.createDataFrame(
        [("<a><b>", "p", "n", 6, 0, 6, None, None), ("", "q", "n", 0, 0, 0, None, None)],
        "value string, file_path string, file_name string, file_size long, file_block_start long, "
        "file_block_length long, file_modification_time timestamp, load_datetime timestamp")
    rows = to_silver(bronze).select("malformed", "_corrupt_record", tree_json(F.col("elements"))).collect()
    assert sorted(tuple(r) for r in rows) == [(True, "", None), (True, "<a><b>", None)]


def test_attachments_are_stored_once_and_bad_ones_set_aside(spark, tmp_path):
    # Made-up attachments: two equal ones, one without padding, one empty.
    data = bytes(range(256))
    coded = base64.b64encode(data).decode()
    text = (f"<r><v representation='B64' mediaType=' text/plain '>{coded[:76]}\n {coded[76:]}</v><v representation='TXT'>eA==</v>"
            f"<s><v representation='B64'>{coded}</v></s><v representation='B64'>eA=</v><v representation='B64' mediaType=''/></r>")
    silver = spark.createDataFrame([("p", None, text)], "file_path string, file_modification_time timestamp, value string").select(
        "file_path", "file_modification_time", elements(F.col("value")).alias("elements"))
    rows = documents.store_attachments(silver, str(tmp_path / "files")).orderBy("attachment_position").collect()
    digest = sha256(data).hexdigest()
    assert [tuple(r)[2:] for r in rows] == [
        (1, "text/plain", 256, digest), (2, None, 256, digest), (3, None, None, None), (4, None, None, None)]
    contents = spark.read.parquet(str(tmp_path / "files/contents")).collect()
    assert [(r.sha256, bytes(r.content)) for r in contents] == [(digest, data)]
    aside = spark.read.parquet(str(tmp_path / "files/undecodable")).collect()
    assert sorted(r.text for r in aside) == ["", "eA="]


def test_bronze_finds_repeats_without_shuffling_text(spark, odd_dir):
    path = table_path(odd_dir, "doc_files")
    versions = listed_versions(spark, path)
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    key = ["file_path", "file_modification_time", "value"]
    listed = spark.read.parquet(path)
    assert listed.count() > versions.count() == listed.select(*key).distinct().count() == versions.select(*key).distinct().count()


def test_memory_of_trees_does_not_grow_with_the_batch():
    def peak(documents: int) -> int:
        texts = pa.array(["<a>" + "<b c='1'>word</b>" * 20_000 + "</a>"] * documents)
        tracemalloc.start()
        tree._trees(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most
    assert peak(16) < 1.5 * peak(4)


def test_trees_of_a_batch_are_those_of_its_documents():
    texts = [None, "<a/>", "<a>" + "<b c='1'>word</b>" * 70_000 + "</a>", "<x>1<y/>2</x>", None]
    assert tree._trees(pa.array(texts)).to_pylist() == [
        tree._trees(pa.array([t], pa.string())).to_pylist()[0] for t in texts]
