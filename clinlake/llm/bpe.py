"""Byte-level BPE encoding and decoding with a given vocabulary.

A sequence of tokens is the BPE encoding of its bytes exactly when each adjacent
pair is *compatible*: encoding the pair's bytes alone gives that pair back.  So no
merges are replayed.  An automaton of all tokens passes over a piece once and gives the
longest match at each position; a token that does not suit the one before it gives way to the
next shorter one that begins it, and where none fits the encoder steps back, never returning to
a position known to lead nowhere, which keeps the work linear in the length of the piece.
Decoding looks up each token's bytes in one table by offset.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE whose token ids
follow the order of merges.  Null texts count as empty.  Added tokens that occur
in a text are encoded as such.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import bound_batches, pick

#: How the byte-level pre-tokenizer splits a text.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
VOCABULARY = "byte_bpe_50k.json"
SPACE_IN_RUN = re.compile(r"\s ").search
#: Encoded strings that a worker remembers before it starts afresh; twice as many checked pairs.
REMEMBERED = 200_000
_NEVER = 1 << 40


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a vocabulary file stands for.

    Printable Latin-1 signs stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Encodes and decodes; as a dictionary, from what follows a space to its packed ids."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        spec = json.loads(definition)
        signs, vocab = _byte_of_sign(), spec["model"]["vocab"]
        #: Token ids by their bytes (as Latin-1 signs).
        self.ids = {"".join(chr(signs[c]) for c in token): i for token, i in vocab.items()}
        self.pieces: dict[str, bytes] = {}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        #: Token of each pair that merges, and the pair of each merged token.
        self.joined = {(vocab[a], vocab[b]): vocab[a + b] for a, b in merges}
        self.parts = {token: pair for pair, token in self.joined.items()}
        self.rank = {vocab[a + b]: i for i, (a, b) in enumerate(merges)}
        self.matcher = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matcher.add_word(token, i)
        self.matcher.make_automaton()
        #: Bytes of each token, and the longest other token that it begins with.
        self.size = {i: len(token) for token, i in self.ids.items()}
        self.shorter = {i: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
                        for token, i in self.ids.items()}
        self.compatible_pairs: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT).findall

        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = added
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")").split if added else None
        table = {i: token.encode("latin-1") for token, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        self.length = np.zeros(max(table) + 1, np.int64)
        for i, token in table.items():
            self.length[i] = len(token)
        self.offset = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(table[i] for i in sorted(table)), np.uint8)

    def _spine(self, token: int, side: int) -> list[int]:
        """The token at one edge of ``token`` as merges build it up, smallest first."""
        spine = [token]
        while spine[-1] in self.parts:
            spine.append(self.parts[spine[-1]][side])
        return spine[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens before each is complete."""
        known = self.compatible_pairs.get((left, right))
        if known is None:
            a, b = self._spine(left, 1), self._spine(right, 0)
            i = j = 0
            known = True
            while known:
                across = self.rank.get(self.joined.get((a[i], b[j])), _NEVER)
                next_a = self.rank[a[i + 1]] if i + 1 < len(a) else _NEVER
                next_b = self.rank[b[j + 1]] if j + 1 < len(b) else _NEVER
                if across < next_a and across <= next_b:  # of equal merges the leftmost comes first
                    known = False
                elif next_a == next_b == _NEVER:
                    break
                elif next_a <= next_b:
                    i += 1
                else:
                    j += 1
            if len(self.compatible_pairs) > 2 * REMEMBERED:
                self.compatible_pairs.clear()
            self.compatible_pairs[left, right] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Tokens of one piece: the longest match that suits its neighbour, else step back."""
        text = piece.encode().decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        pairs, size, shorter = self.compatible_pairs, self.size, self.shorter
        longest: list[int | None] = [None] * (len(text) + 1)
        for last, token in self.matcher.iter(text):  # of matches with one start, the longest comes last
            longest[last + 1 - size[token]] = token
        tokens, dead, at, token = [], set(), 0, longest[0]
        while at < len(text):
            before = tokens[-1] if tokens else None
            while token is not None:
                if at + size[token] not in dead:
                    fits = before is None or pairs.get((before, token))
                    if fits or fits is None and self.compatible(before, token):
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                at += size[token]
                token = longest[at]
            else:  # nothing fits here: take back the last token and try a shorter one
                dead.add(at)
                last = tokens.pop()
                at -= size[last]
                token = shorter[last]
        return tokens

    def _pieces(self, text: str) -> bytes:
        known, found = self.pieces, []
        for piece in self.split(text):
            packed = known.get(piece)
            if packed is None:
                tokens = self.encode_piece(piece)
                packed = struct.pack(f"<{len(tokens)}I", *tokens)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = packed
            found.append(packed)
        return found[0] if len(found) == 1 else b"".join(found)

    def __missing__(self, part: str) -> bytes:
        packed = self._pieces(" " + part)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = packed
        return packed

    def _ordinary(self, text: str) -> bytes:
        # A space after something else than white space always starts a piece.
        if SPACE_IN_RUN(text):
            return self._pieces(text)
        first, *rest = text.split(" ")
        return self._pieces(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.cut is None or not any(t in text for t in self.added):
            return self._ordinary(text)
        return b"".join(np.array([self.added[part]], "<u4").tobytes() if i % 2 else self._ordinary(part)
                        for i, part in enumerate(self.cut(text)))

    def decode(self, ids: np.ndarray) -> str:
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.offset[ids] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.bytes[places].tobytes().decode("utf-8", errors="replace")


def _vocabulary(docs: DataFrame, path: str | None) -> Broadcast:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _codec(definition: Broadcast) -> Codec:
    """A worker's codec, kept beside the vocabulary that was sent to it: later tasks go on with what it remembers."""
    if not hasattr(definition, "codec"):
        definition.codec = Codec(definition.value)
    return definition.codec


def encode(docs: DataFrame, path: str | None = None, with_decoded: bool = False) -> DataFrame:
    """``doc_id, input_ids`` (packed little-endian unsigned 32-bit ids) of each text.

    ``with_decoded`` adds ``decoded``, the text that the ids decode to.
    ``path`` names the vocabulary file on the driver; by default it is taken from
    the folder in the environment variable ``TOKENIZER_DIR``.
    """
    definition = _vocabulary(docs, path)
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [codec.encode(t.as_py() or "") for t in part.column("text")]
                columns = {"doc_id": part.column("doc_id"), "input_ids": pa.array(packed, pa.binary())}
                if with_decoded:
                    columns["decoded"] = pa.array([codec.decode(np.frombuffer(p, "<u4")) for p in packed], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = pick(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, input_ids binary" + ", decoded string" * with_decoded)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, input_ids, text``: packed token ids turned back into text.

    Meant for stored ids; to encode and decode in one go, use ``encode(with_decoded=True)``.
    """
    definition = _vocabulary(encoded, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [codec.decode(np.frombuffer(i.as_buffer(), "<u4")) for i in part.column("input_ids")]
                yield pa.RecordBatch.from_arrays([*part.select(["doc_id", "input_ids"]).columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "input_ids", "text"])

    return encoded.mapInArrow(run, "doc_id long, input_ids binary, text string")
