"""Daily counts refreshed landing by landing."""

import shutil

from pyspark.sql import functions as F

from playtime.functions.time import utc_date
from playtime.operators import refresh
from playtime.plans import daily, ingest
from tests.conftest import rows_of, tables


def test_landings_one_by_one_equal_one_run(spark, scratch):
    folder = tables("sf0.001")
    topic = ingest.messages(spark, folder)
    days = sorted(r[0] for r in topic.select(utc_date(F.col("timestamp"))).distinct().collect())
    for upto in (days[3], days[4], days[-1]):
        landed = topic.where(utc_date(F.col("timestamp")) <= F.lit(upto))
        assert refresh.refresh_counts(landed, scratch) > 0
        assert refresh.refresh_counts(landed, scratch) == 0  # nothing new: nothing decoded or written
    log = rows_of(refresh.read_log(spark, scratch))
    assert log and log == rows_of(daily.daily_refresh(spark, folder))
    counts = daily.daily_distinct_minutes(spark, folder).select("user_id", "game_id", "play_date", "distinct_minutes")
    assert rows_of(refresh.read_counts(spark, scratch)) == rows_of(counts)

    # A run cut off before its offsets were written does not count, and is done again.
    shutil.rmtree(f"{scratch}/offsets/run=2")
    assert len(rows_of(refresh.read_log(spark, scratch))) < len(log)
    refresh.refresh_counts(topic, scratch)
    assert rows_of(refresh.read_log(spark, scratch)) == log
    assert rows_of(refresh.read_counts(spark, scratch)) == rows_of(counts)
