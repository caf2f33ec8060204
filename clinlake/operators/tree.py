"""The whole tree of an XML document, of any depth and vocabulary, as a column.

A tree is an array with one struct for each element, in document order: ``parent`` (the place of
the element that holds it, from 0; -1 for the root), ``name`` (as written, with its prefix),
``attributes`` (without namespace declarations) and ``text`` (its own pieces of text, parted by
child elements).  Values are kept as written; pieces of white space alone are left out, as are
comments.  Questions that no extractor foresaw are asked with array functions::

    filter(elements, e -> e.attributes['representation'] = 'B64')

Spark's XML reader fills known schemas only, or guesses types that change values, so trees are
built by the standard library's parser over Arrow batches.
"""

from __future__ import annotations

import json
import sys
from itertools import accumulate
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

ELEMENTS = "array<struct<parent:int,name:string,attributes:map<string,string>,text:array<string>>>"
WHITE_SPACE = " \t\r\n"
#: Characters of XML whose elements are gathered in Python at a time.
PIECE = 1 << 20

# Functions travel to Python workers by value, so workers need no installed library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Elements:
    """Elements of many documents, gathered column by column."""

    def __init__(self) -> None:
        self.parents, self.names, self.texts = [], [], []
        self.keys, self.values, self.attribute_ends = [], [], [0]

    def read(self, text: str) -> None:
        """Add a document's elements; what follows the root element is ignored."""
        first, open_ = len(self.names), [-1]
        parser = expat.ParserCreate()
        parser.ordered_attributes = parser.buffer_text = True
        parser.buffer_size = max(1024, len(text))

        def start(name: str, attributes: list[str]) -> None:
            self.parents.append(open_[-1])
            open_.append(len(self.names) - first)
            self.names.append(name)
            self.texts.append([])
            for key, value in zip(attributes[::2], attributes[1::2]):
                if key != "xmlns" and not key.startswith("xmlns:"):
                    self.keys.append(key)
                    self.values.append(value)
            self.attribute_ends.append(len(self.keys))

        def said(piece: str) -> None:
            if piece.strip(WHITE_SPACE):
                self.texts[first + open_[-1]].append(piece)

        parser.StartElementHandler = start
        parser.EndElementHandler = lambda _: open_.pop()
        parser.CharacterDataHandler = said
        try:
            parser.Parse(text, True)
        except expat.ExpatError:
            if len(open_) > 1 or len(self.names) == first:
                raise

    def column(self, ends: list[int]) -> pa.Array:
        offsets = lambda values: pa.array(values, pa.int32())
        text = pa.ListArray.from_arrays(offsets([0, *accumulate(map(len, self.texts))]),
                                        pa.array([piece for pieces in self.texts for piece in pieces], pa.string()))
        attributes = pa.MapArray.from_arrays(offsets(self.attribute_ends), pa.array(self.keys, pa.string()),
                                             pa.array(self.values, pa.string()))
        elements = pa.StructArray.from_arrays(
            [pa.array(self.parents, pa.int32()), pa.array(self.names, pa.string()), attributes, text],
            names=["parent", "name", "attributes", "text"])
        return pa.ListArray.from_arrays(offsets(ends), elements)


def _trees(texts: pa.Array) -> pa.Array:
    """Trees of a batch, finished piece by piece: elements take far more room in Python than in Arrow."""
    done, found, ends, size = [], _Elements(), [0], 0
    for value in texts:
        text = value.as_py()
        if text is not None:
            found.read(text)
            size += len(text)
        ends.append(len(found.names))
        if size >= PIECE:
            done.append(found.column(ends))
            found, ends, size = _Elements(), [0], 0
    return pa.concat_arrays([*done, found.column(ends)])


def elements(value: Column) -> Column:
    """The tree of well-formed XML text; NULL text gives no elements."""
    return F.arrow_udf(_trees, ELEMENTS)(value)


def _written(text: str) -> str:
    return json.dumps(text.strip(WHITE_SPACE), ensure_ascii=False)


def _object(members: dict[str, list[str]]) -> str:
    return "{" + ",".join(
        f"{json.dumps(name, ensure_ascii=False)}:{items[0] if len(items) == 1 else '[' + ','.join(items) + ']'}"
        for name, items in sorted(members.items())) + "}"


def _json(trees: pa.Array) -> pa.Array:
    parents, names, attributes, texts = trees.flatten().flatten()
    parents, names = parents.to_pylist(), names.to_pylist()
    keys, values, key_ends = attributes.keys.to_pylist(), attributes.items.to_pylist(), attributes.offsets.to_pylist()
    pieces, piece_ends = texts.values.to_pylist(), texts.offsets.to_pylist()
    members: list[dict[str, list[str]]] = [{} for _ in names]
    out, end = [], len(names)
    for size in reversed(trees.value_lengths().to_pylist()):
        if not size:
            out.append(None)
            continue
        root = end - size
        for i in range(end - 1, root, -1):  # children stand behind their parents
            own, said = members[i], [_written(t) for t in pieces[piece_ends[i]:piece_ends[i + 1]]]
            for items in own.values():
                items.reverse()
            for k in range(key_ends[i], key_ends[i + 1]):
                own["_" + keys[k]] = [_written(values[k]), *own.get("_" + keys[k], [])]
            if own or len(said) > 1:
                if said:
                    own["_VALUE"] = own.get("_VALUE", []) + said
                told = _object(own)
            else:
                told = said[0] if said else "null"
            members[root + parents[i]].setdefault(names[i], []).append(told)
        own, said = members[root], [_written(t) for t in pieces[piece_ends[root]:piece_ends[root + 1]]]
        for items in own.values():
            items.reverse()
        out.append(_object(own | ({"_VALUE": own.get("_VALUE", []) + said} if said else {})))
        end = root
    return pa.array(out[::-1], pa.string())


def tree_json(tree: Column) -> Column:
    """A tree as one JSON object of everything below the root element.

    Attributes become members named ``_`` and their name, child elements members under their name; what
    occurs once gives a value, else an array.  Text beside attributes or children is a member ``_VALUE``,
    an element with text only is that text, and one with nothing is null.  All values are strings, trimmed.
    """
    return F.arrow_udf(_json, "string")(tree)
