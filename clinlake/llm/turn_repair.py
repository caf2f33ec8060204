"""Mends conversations: the cheapest edits that give each one turns in an order to train on.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn,
ending with the assistant.  Turns are kept (K), given the role that is due (R), deleted (D) or
inserted empty (I).  Blank turns and repeats of an earlier turn must go; a turn that breaks off
costs a little when it stays.  Of equally cheap plans the first in ASCII order is taken.

Each turn is told by one character, and a conversation by the string of them.  Its plan is found by
dynamic programming from the end over four states (what has been said so far).  The costs are held
only at checkpoints, a square root of the length apart, and worked out again block by block while the
plan is written from the start, so the memory beside the string grows with the square root of its length.

Turns go by their number (nulls first), then by role and text.  The strings are put together in two
steps, so that no task gathers the turns of a long conversation; texts are streamed past the plan.
A null role or text counts as empty, and a null ``conv_id`` as a conversation of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.frames import bound_batches, in_order, pick

SPACE = " \t\n\x0b\x0c\r"
#: Cost of each edit, and of a turn that stays although it breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 2, 3, 2, 1
#: Initials of the roles that can be kept, in the order of their codes; any other role is the fourth.
ROLES = "sua"
SOUND, BLANK, REPEATED, TRUNCATED = range(4)
#: States: nothing said yet, or whose turn was last: system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
#: Cost of the turns that are missing when a conversation ends in each state.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns of a conversation whose codes are gathered at a time, as a power of two.
PIECE = 14


def _code(role: int, fault: int) -> str:
    return chr(ord("A") + 4 * role + fault)


@lru_cache(None)
def _ways(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that take a turn in some state: letter, cost and next state, in ASCII order."""
    role, fault = divmod(ord(code) - ord("A"), 4)
    ways = [("D", DELETE, state)]
    if fault in (BLANK, REPEATED):
        return ways
    extra = BROKEN_OFF if fault == TRUNCATED else 0
    if role + 1 == DUE[state] or (role + 1, state) == (SYSTEM, START):
        ways.append(("K", KEEP + extra, role + 1))
    return [*ways, ("R", REROLE + extra, DUE[state])]


@lru_cache(1 << 16)
def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn to the end, from the costs after it."""
    cost = [min(c + after[to] for _, c, to in _ways(code, state)) for state in range(4)]
    cost[USER], cost[ASSISTANT] = (min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER]))
    for state in (START, SYSTEM):
        cost[state] = min(cost[state], INSERT + cost[USER])
    return tuple(cost)


@lru_cache(1 << 16)
def _edits(code: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first letters in ASCII order that lose nothing on the way past a turn, and the state behind it."""
    before, letters = _before(code, after), ""
    while True:
        tight = [(letter, to) for letter, c, to in _ways(code, state) if c + after[to] == before[state]]
        inserts = INSERT + before[DUE[state]] == before[state]
        if tight and (tight[0][0] < "I" or not inserts):
            return letters + tight[0][0], tight[0][1]
        letters, state = letters + "I", DUE[state]


def _relative(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    return tuple(c - costs[START] for c in costs), costs[START]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the plan for a conversation, told by the codes of its turns."""
    width = isqrt(len(codes)) + 1
    total, costs, checkpoints = 0, END, {}
    for i in reversed(range(len(codes))):
        if (i + 1) % width == 0 or i + 1 == len(codes):
            checkpoints[i // width] = costs
        costs, more = _relative(_before(codes[i], costs))
        total += more
    letters, state = [], START
    for first in range(0, len(codes), width):
        block = codes[first:first + width]
        costs = [checkpoints[first // width]]
        for code in reversed(block[1:]):
            costs.append(_relative(_before(code, costs[-1]))[0])
        for code in block:
            edit, state = _edits(code, state, costs.pop())
            letters.append(edit)
    return total, "".join(letters) + "I" * (END[state] // INSERT)


def _plan(codes: pd.Series) -> pd.DataFrame:
    rows = []
    for text in codes:
        roles = [(ord(c) - ord("A")) // 4 for c in text]
        faults = [sum(text.count(_code(role, fault)) for role in range(4)) for fault in (BLANK, REPEATED, TRUNCATED)]
        legal = {(0, 1), (1, 2), (2, 1)}
        rows.append((*faults, sum(pair not in legal for pair in zip(roles, roles[1:])), *cheapest_edits(text)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with what they are ordered and judged by."""
    rows = pick(conversations, "conv_id", "turn", "role", "text").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumns({"head": F.substring("text", 1, 32),
                             "said": F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)})


ORDER = ["conv_id", "turn", "role", "head", "said"]


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts missing turn numbers, the next three the turns whose first fault it is, ``illegal``
    the neighbours whose roles don't follow each other; ``audit`` has the letters of the edits.
    """
    bound_batches(conversations.sparkSession)
    ends = F.trim("text", F.lit(SPACE))
    rows = in_order(_turns(conversations).select(
        *ORDER, (ends == "").alias("blank"), F.right(ends, F.lit(1)).isin(*".!?").alias("ended")), *ORDER)
    first = rows.groupBy("conv_id", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_new"))
    role = F.when(F.length("role") > 0, F.instr(F.lit(ROLES), F.left("role", F.lit(1)))).otherwise(0)
    fault = (F.when(F.col("blank"), BLANK).when(F.col("is_new").isNull(), REPEATED)
             .when(~F.col("ended"), TRUNCATED).otherwise(SOUND))
    code = F.char(ord("A") + 4 * F.when(role == 0, len(ROLES)).otherwise(role - 1) + fault)
    told = rows.join(first, "row", "left").select("conv_id", "row", code.alias("code"))
    part = F.call_function("shiftright", "row", F.lit(PIECE)).alias("part")
    joined = lambda order, text: F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "")
    pieces = told.groupBy("conv_id", part).agg(joined("row", "code").alias("codes"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = (pieces.unionByName(gaps.withColumns({"part": F.lit(-1).cast("long"), "codes": F.lit("")}), allowMissingColumns=True)
             .groupBy("conv_id").agg(F.max("gaps").alias("gaps"), joined("part", "codes").alias("codes")))
    plan = F.pandas_udf(_plan, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return whole.select("conv_id", "gaps", plan("codes").alias("plan")).select("conv_id", "gaps", "plan.*")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the plans: a row with the plan comes before the turns of its conversation."""
    names = {USER: "user", ASSISTANT: "assistant"}
    conv, edits, at, state, place, key = None, "", 0, START, 0, None
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            at, state, place = at + 1, DUE[state], place + 1
            out.append((conv, place, names[state], ""))

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                insert()
                conv, edits, at, state, place = row["conv_id"], row["audit"], 0, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            place += 1
            state = SYSTEM if edit == "K" and state == START and row["role"][0] == "s" else DUE[state]
            out.append((conv, place, row["role"] if edit == "K" else names[state], row["text"]))
        key = batch.schema.field("conv_id").type
        yield _batch(out, key)
        out.clear()
    insert()
    if out:
        yield _batch(out, key)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key, pa.int64(), pa.string(), pa.string()])],
                                      names=["conv_id", "place", "role", "text"])


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the mended conversations; each stands together and in order."""
    turns = _turns(conversations)
    rows = (turns.withColumn("audit", F.lit(None).cast("string"))
            .unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
            .withColumn("is_turn", F.col("audit").isNull()))
    key = turns.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(_follow, f"conv_id {key}, place long, role string, text string"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation from :func:`repaired_turns`."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if running is None or row["place"] == 1:
                    done += [(conv, running.hexdigest())] if running else []
                    conv, running = row["conv_id"], sha256()
                else:
                    running.update(b"\n")
                running.update(f"{row['role']}:{row['text']}".encode())
            key = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], key), pa.array([d for _, d in done], pa.string())],
                                             names=["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([conv], key), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])

    key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {key}, sha256 string")
