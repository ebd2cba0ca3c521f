"""Running sums in blocks, and what stands on them."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from tierforge.plans import layers


def test_state_filter_prunes_partitions(spark, sf_small, capsys):
    silver = layers.silver_build(spark, sf_small)
    one = silver.where("state = 'ca'")
    assert 0 < one.count() < silver.count() and {r.state for r in one.select("state").distinct().collect()} == {"ca"}
    one.explain("formatted")
    plan = capsys.readouterr().out
    filters = plan[plan.index("PartitionFilters"):].split("\n")[0]
    assert layers.STATE_KEY in filters and "ca" in filters
