"""Words without a break are encoded in time that grows with their length alone."""

from __future__ import annotations

import os
import random
import time

from tokenizers import Tokenizer

from pyspark.sql import functions as F

from clinlake.llm import bpe
from clinlake.llm.bpe import VOCABULARY, Codec


def test_a_million_letters_in_a_row():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(4)
    text = "".join(rng.choices("abcdeinorst", k=1_000_000))
    start = time.process_time()
    ids = codec.encode_piece(text)
    assert time.process_time() - start < 30
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_later_tasks_of_a_worker_use_its_codec(spark, monkeypatch, tmp_path):
    built = str(tmp_path)

    class Counted(Codec):
        def __init__(self, definition: str) -> None:
            super().__init__(definition)
            open(os.path.join(built, f"{os.getpid()}-{time.time_ns()}"), "w").close()

    monkeypatch.setattr(bpe, "Codec", Counted)
    docs = spark.range(0, 64, 1, 64).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert bpe.encode(docs, with_decoded=True).filter("decoded = concat('text ', doc_id)").count() == 64
    names = os.listdir(built)
    assert names and len(names) == len({n.split("-")[0] for n in names})
