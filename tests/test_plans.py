"""Physical plans: one parse per document, no Python in the hot path, pruned reads,
and partial top-1 before the upsert's shuffle."""

from __future__ import annotations

import re
from clinlake.plans import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_upsert_limits_each_key_before_the_shuffle(spark, small_dir):
    target = T.prior_observations(spark, small_dir)
    plan = _plan(T.refresh_observations(target, target))
    first_limit = plan.find("WindowGroupLimit")
    assert first_limit >= 0
    # The partial limit sits below (after, in the printed tree) the exchange.
    assert plan.rfind("WindowGroupLimit") > plan.find("Exchange hashpartitioning")
