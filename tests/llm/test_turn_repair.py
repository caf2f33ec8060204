"""Plans for mending conversations against a search through all edits.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clinlake.llm import turn_repair as T

SCHEMA = "conv_id long, turn long, role string, text string, ROLE string"


def all_edits(codes: str) -> tuple[int, str]:
    """Least cost, then least letters, over every way to edit the turns."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, last: str, inserted: int = 0):
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        if inserted < 3 and (rest := best(i, due[last], inserted + 1)):
            ways.append((2 + rest[0], "I" + rest[1]))
        if i < len(codes):
            role, fault = divmod(ord(codes[i]) - ord("A"), 4)
            role, extra = "sua?"[role], int(fault == T.TRUNCATED)
            options = [(3, "D", last)]
            if fault in (T.SOUND, T.TRUNCATED):
                options.append((2 + extra, "R", due[last]))
                if role == due[last] or (role, last) == ("s", ""):
                    options.append((extra, "K", role))
            ways += [(c + rest[0], letter + rest[1]) for c, letter, to in options if (rest := best(i + 1, to))]
        return min(ways) if ways else None

    return best(0, "")


def test_plans_equal_those_of_a_full_search():
    rng = random.Random(1)
    for _ in range(3000):
        codes = "".join(chr(ord("A") + rng.randrange(16)) for _ in range(rng.randint(0, 12)))
        assert T.cheapest_edits(codes) == all_edits(codes), codes


def test_a_very_long_conversation_in_blocks():
    cost, audit = T.cheapest_edits("EI" * 200_000 + "F")  # user and assistant, then a blank turn
    assert (cost, audit) == (3, "K" * 400_000 + "D")


def mend(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    plans = T.repair_plans(turns).cache()
    repaired = T.repaired_turns(turns, plans)
    return ({r["conv_id"]: r for r in plans.collect()}, repaired.collect(),
            {r["conv_id"]: r["sha256"] for r in T.transcript_digests(repaired).collect()})


def test_faults_gaps_and_repaired_text(spark):
    plans, turns, digests = mend(spark, [
        (1, 0, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "user", " \n"), (1, 6, "user", "Yes"),
        (2, None, "assistant", "Well."), (2, None, None, None), (None, 5, "user", "Alone."), (None, 6, "assistant", "No!")])
    assert [plans[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [3, 1, 1, 1, 3]
    assert (plans[1]["audit"], plans[1]["cost"]) == ("KKDDR", 9)
    assert (plans[2]["gaps"], plans[2]["blank"], plans[2]["audit"]) == (0, 1, "DIK")
    assert plans[None]["audit"] == "KK"
    said = {}
    for r in turns:
        said.setdefault(r["conv_id"], []).append((r["place"], f"{r['role']}:{r['text']}"))
    assert [line for _, line in sorted(said[1])] == ["system:Be kind.", "user:Hello?", "assistant:Yes"]
    assert [line for _, line in sorted(said[2])] == ["user:", "assistant:Well."]
    for conv, lines in said.items():
        assert digests[conv] == sha256("\n".join(line for _, line in sorted(lines)).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 40_000])
def test_empty_table_and_one_conversation_with_all_turns(spark, n):
    turns = spark.range(n).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                  F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                  F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    plans = T.repair_plans(turns)
    assert [(r["cost"], r["audit"]) for r in plans.collect()] == ([(0, "K" * n)] if n else [])
    assert T.repaired_turns(turns, plans).count() == n
