"""Approximate reports checked against exact counts on the test tables."""

import math

from pyspark.sql import functions as F

from playtime.plans import daily
from tests.conftest import tables


def _within(approx, exact):
    return abs(approx - exact) <= max(1, 0.05 * exact)


def test_approx_daily_minutes(spark):
    folder = tables("sf0.01")
    exact = daily.daily_distinct_minutes(spark, folder)
    approx = daily.approx_daily_minutes(spark, folder)
    joined = exact.join(approx, ["user_id", "game_id", "play_date"], "full_outer").collect()
    assert all(r["approx_minutes"] is not None and r["distinct_minutes"] is not None for r in joined)
    assert all(1 <= r["approx_minutes"] <= 1440 for r in joined)
    good = sum(_within(r["approx_minutes"], r["distinct_minutes"]) for r in joined)
    assert good >= 0.95 * len(joined)


def test_approx_daily_active_players(spark):
    folder = tables("sf0.01")
    exact = daily.daily_active_players(spark, folder)
    approx = daily.approx_daily_active_players(spark, folder)
    joined = exact.join(approx, ["game_id", "play_date"], "full_outer").collect()
    assert all(r["approx_players"] is not None and r["players"] is not None for r in joined)
    good = sum(_within(r["approx_players"], r["players"]) for r in joined)
    assert good >= 0.95 * len(joined)


def test_quantiles_pick_values_near_target_rank(spark):
    folder = tables("sf0.01")
    per_group = (
        daily.daily_distinct_minutes(spark, folder)
        .groupBy("game_id", "play_date")
        .agg(F.sort_array(F.collect_list("distinct_minutes")).alias("values"))
    )
    q = daily.daily_minutes_quantiles(spark, folder)
    rows = per_group.join(q, ["game_id", "play_date"]).collect()
    assert len(rows) == q.count() == per_group.count()
    for r in rows:
        values = list(r["values"])
        n = len(values)
        assert r["players"] == n
        slack = max(1, int(0.01 * n))
        for quant, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(quant * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
