"""Leaks of benchmark items that are easily missed.  All questions are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from clinlake.llm.decontamination import Benchmark


def found(item: str, *texts: str) -> list[tuple[int, bool]]:
    return sorted((row, changed) for row, _, _, changed, _, _ in Benchmark([1], pa.array([item])).leaks(pa.array(texts)))


def test_different_values_may_become_equal():
    item = "A train leaves the old station with 40 carriages and after 15 minutes drops 40 of them near the river bend"
    assert found(item, item.replace("40", "9").replace("15", "9")) == [(0, True)]


def test_changed_names_that_open_sentences():
    item = "Tom has 5 apples. Tom gives 2 apples to Ann. Tom then buys 4 more apples. How many apples does Tom have?"
    assert found(item, item.replace("Tom", "Mary"), item) == [(0, True), (1, False)]


def test_numbers_with_commas_and_points_are_one_word():
    item = "A farm sold 40 sheep at 25 coins each and paid 3 coins for every mile of the long way home"
    changed = item.replace("40", "1,400").replace("25", "2,500").replace("3 ", "3.50 ")
    assert found(item, changed) == [(0, True)]
    assert found(item, "5,", changed, "7.", "3") == [(1, True)]


def test_long_excerpts_and_items_without_template_windows():
    item = " ".join(f"{a}{b}" for a in ("stone", "river", "cloud", "grass", "flame", "night") for b in "abcdefghij")
    assert found(item, "so " + " ".join(item.split()[10:42]) + " end", " ".join(item.split()[:10])) == [(0, False)]
    sums = "What is 12 + 7 + 30 + 4 + 55 + 8?"
    assert found(sums, f"Now: {sums}", sums.replace("30", "31"), "What is it? 1 2 3 4 5 6") == [(0, False), (1, True)]
    assert found("Who painted Guernica?", "They asked who painted Guernica.", "Who painted it?") == [(0, False)]
    assert found("Name it", "Please name it today", "First. Name it. Then go") == [(1, False)]
