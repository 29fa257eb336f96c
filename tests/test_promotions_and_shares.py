"""Promotion uplift and share levels on small tables with results known beforehand."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tests.conftest import data_folder
from tests.test_prices_and_history import _lines
from tillroll.operators import promotions, share_shifts
from tillroll.sources import read_table


@pytest.fixture(scope="module")
def days(spark):
    return read_table(spark, data_folder("sf0.001"), "fiscal_days")


@pytest.fixture(scope="module")
def weeks(days):
    return sorted(r[0] for r in days.select("week_start_id").distinct().collect())


def test_a_planted_uplift_is_recovered(spark, days, weeks):
    # Every site sells 3 more than before in week 8; the promoted ones "p" and "q" sell 20 and 0 on top.
    rows = []
    for site, before, extra in (("p", 10, 20), ("q", 40, 0), *((f"c{i}", 8 + i, 0) for i in range(8))):
        state = "PR" if site in "pq" else "FP"
        rows += [{"pos_site_id": site, "sku_id": "k", "fscldt_id": w, "sales_units": str(before)} for w in weeks[:8]]
        rows.append({"pos_site_id": site, "sku_id": "k", "fscldt_id": weeks[8], "sales_units": str(before + 3 + extra), "price_substate_id": state})
    rows.append({"pos_site_id": "p", "sku_id": "alone", "fscldt_id": weeks[8], "sales_units": "x", "price_substate_id": "PR"})
    rows.append({"pos_site_id": "p", "sku_id": "early", "fscldt_id": weeks[7], "sales_units": "1", "price_substate_id": "PR"})
    got = {(r.pos_site_id, r.sku_id): tuple(r)[3:] for r in promotions.promotion_uplift(_lines(spark, rows), days).collect()}
    assert got == {("p", "k"): (33.0, 10.0, 5, 3.0, 20.0), ("q", "k"): (43.0, 40.0, 5, 3.0, 0.0), ("p", "alone"): (0.0, 0.0, 0, None, None)}


def test_levels_equal_the_best_of_all_cuts():
    random = np.random.default_rng(5)
    for n in (1, 7, 8, 13, 17):
        for jump in (0.0, 1.0, 4.0):
            series = random.normal(size=n) + jump * (np.arange(n) >= n // 2)
            noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0

            def cost(cut):
                parts = np.split(series, cut)
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * math.log(n) * noise * len(cut)

            cuts = [c for k in range(n // 4 + 1) for c in itertools.combinations(range(4, n - 3), k)
                    if all(b - a >= 4 for a, b in itertools.pairwise(c))]
            assert share_shifts.level_starts(series) == [0, *min(cuts or [()], key=cost)]


def test_a_planted_shift_is_found_and_steady_sites_are_left_alone(spark, days, weeks):
    # "up" moves from 10% to 30% of all sales in week 10, "steady" stays at 20%, "late" opens in week 12 without selling.
    rows = []
    for i, week in enumerate(weeks[:20]):
        if i == 5:
            continue   # nobody sold anything
        up = (10 if i < 10 else 30) + i % 2
        for site, dollars in (("up", up), ("steady", 20), (None, 80 - up)):
            rows.append({"pos_site_id": site, "fscldt_id": week, "sales_dollars": str(dollars)})
    rows += [{"pos_site_id": "late", "fscldt_id": weeks[12], "sales_dollars": "N/A"}, {"pos_site_id": "up", "fscldt_id": "unknown", "sales_dollars": "999"}]
    rows += [{"pos_site_id": "closed", "fscldt_id": weeks[5], "sales_dollars": "-4"}]
    got = sorted(tuple(r) for r in share_shifts.site_share_shifts(_lines(spark, rows), days).collect())
    assert [r[:4] for r in got] == [("closed", weeks[6], weeks[19], 14), ("late", weeks[12], weeks[19], 8), ("steady", weeks[0], weeks[19], 19),
                                    ("up", weeks[0], weeks[9], 9), ("up", weeks[10], weeks[19], 10)]
    assert [r[5] is None for r in got] == [True, True, True, True, False] and abs(got[4][5] - 0.2) < 0.01
    assert share_shifts.site_share_shifts(_lines(spark, []), days).collect() == []
