"""Plan shape: no Python in the hot path, pushdown and pruning reach the scans."""

from playtime.plans import daily, requests, table
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_prunes_columns(spark):
    from playtime.operators import daily as daily_ops
    from playtime.operators import decode
    from playtime.sources import read_messages

    scan = read_messages(spark, tables("sf0.001") + "/game_messages.parquet")
    plan = _plan(daily_ops.daily_distinct_minutes(decode.good_events(scan)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_flagship_job_reads_only_values(spark):
    plan = _plan(daily.daily_distinct_minutes(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all(s.startswith("struct<value:binary>") for s in schemas)


def test_date_range_scan_pushes_filters(spark):
    import datetime as dt

    df = table.daily_table_scan(spark, tables("sf0.001"), dt.date(2026, 3, 5), dt.date(2026, 3, 6))
    plan = _plan(df)
    assert "PushedFilters" in plan and "play_date" in plan.split("PushedFilters")[1][:300]
    assert {r["play_date"].day for r in df.collect()} <= {5, 6}


def test_requests_read_only_asked_dates(spark):
    plan = _plan(requests.restriction_check_job(spark, tables("sf0.001")))
    assert "In(play_date" in plan


def test_dates_parameter_limits_user_totals(spark):
    import datetime as dt

    folder = tables("sf0.001")
    one_day = requests.user_period_totals(spark, folder, dt.date(2026, 3, 5), dt.date(2026, 3, 5))
    assert all(r["days"] == 1 for r in one_day.collect())
