"""Reading element and attribute paths from typed document trees.

A path is written ``a/b/@c``: element steps separated by ``/`` and an
optional final ``@attribute``.  In the typed tree every element is an array of
its occurrences, so two readings exist:

* :func:`values` / :func:`first_value` follow every occurrence in document
  order (the complete reading: the first occurrence that has a value wins);
* :func:`exact_value` follows the fact tables' original rule: stepping through
  an element that occurs more than once gives NULL, while a repeated last
  element gives its first occurrence.

All helpers build higher-order column expressions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.text import nonempty, strip_ws


def _field(step: str) -> str:
    return "_" + step[1:] if step.startswith("@") else step


def _steps(path: str) -> list[str]:
    return [s for s in path.split("/") if s]


def occurrences(node: Column, path: str) -> Column:
    """Array of everything the path reaches, in document order.

    ``node`` is a struct: the document root or one element occurrence.
    """
    first, *rest = _steps(path)
    if first.startswith("@"):
        return F.array(node[_field(first)])
    arr = or_empty(node[_field(first)])
    for step in rest:
        name = _field(step)
        if step.startswith("@"):
            arr = F.transform(arr, _getter(name))
        else:
            arr = F.flatten(F.transform(arr, _child_getter(name)))
    return arr


def or_empty(arr: Column) -> Column:
    """The array, or an empty array where the element is absent (NULL)."""
    return F.coalesce(arr, F.array())


def _getter(name: str):
    return lambda x: x[name]


def _child_getter(name: str):
    return lambda x: or_empty(x[name])


def values(node: Column, path: str) -> Column:
    """Non-empty trimmed values the path reaches, in document order."""
    reached = occurrences(node, path)
    return F.filter(F.transform(reached, lambda v: nonempty(v)), lambda v: v.isNotNull())


def first_value(node: Column, path: str) -> Column:
    """The first non-empty trimmed value the path reaches, NULL when none."""
    steps = _steps(path)
    # Most values stand in the first occurrence of each element, which is read without building arrays.
    lead = node
    for step in steps:
        lead = lead[_field(step)] if step.startswith("@") else F.get(lead[_field(step)], 0)
    lead = strip_ws(lead)
    found = F.when(F.length(lead) > 0, lead)
    if steps[0].startswith("@"):
        return found
    later = F.filter(occurrences(node, path), lambda v: F.length(strip_ws(v)) > 0)
    return found.when(F.size(node[_field(steps[0])]) > 0, strip_ws(F.get(later, 0)))


def first_where(arr: Column, pred) -> Column:
    """First element of ``arr`` satisfying ``pred``, NULL when none."""
    return F.get(F.filter(arr, pred), 0)


def one(arr: Column) -> Column:
    """The element when the array holds exactly one, else NULL."""
    return F.when(F.size(arr) == 1, F.get(arr, 0))


def exact_value(node: Column, path: str) -> Column:
    """Trimmed value under the single-occurrence rule (may be empty text).

    Every element step except a text-bearing last one must occur exactly once;
    a repeated last element yields its first occurrence.  ``node`` is a struct
    (the root) or one element occurrence.
    """
    steps = _steps(path)
    cur, single = node, F.lit(True)
    for i, step in enumerate(steps):
        name = _field(step)
        if step.startswith("@"):
            cur = cur[name]
        else:
            # Each step is tested by itself: nested conditions would repeat all earlier ones twice over.
            if i < len(steps) - 1:
                single = single & (F.size(cur[name]) == 1)
            cur = F.get(cur[name], 0)
    # Trimmed only: empty text becomes NULL in a later, flat projection, where
    # the expression is evaluated once (lambda bodies get no common
    # subexpression elimination).
    return strip_ws(F.when(single, cur))


def first_element_with(arr: Column, attr: str) -> Column:
    """First occurrence whose attribute ``attr`` (``@name``) has a value."""
    name = _field(attr)
    return first_where(arr, lambda x: nonempty(x[name]).isNotNull())
