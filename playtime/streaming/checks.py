"""May-I-play checks arriving as a stream.

Checks are deduplicated on request_id by Spark's streaming deduplication, whose
state of seen ids lives in the checkpoint, partitioned by id: a check repeated
in a later batch, or after a restart, is dropped there and never answered
twice. Each micro-batch then reads the daily table afresh, only on the dates
its checks ask about, and writes its answers to its own folder, so a replayed
batch rewrites the same answers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.operators import lookups
from playtime.operators.table import clean_daily
from playtime.sources import read_daily
from playtime.streaming.common import run_to_end, write_batch


class CheckSink:
    def __init__(self, daily_path: str, answers_root: str):
        self.daily_path = daily_path
        self.answers_root = answers_root

    def __call__(self, checks: DataFrame, batch_id: int) -> None:
        spark = checks.sparkSession
        todo = lookups.distinct_requests(checks).persist()
        try:
            dates = lookups.asked_dates(todo)
            daily = clean_daily(read_daily(spark, self.daily_path).where(F.col("play_date").isin(dates)))
            write_batch(lookups.restriction_check(todo, daily), self.answers_root, batch_id)
        finally:
            todo.unpersist()


def run_check_stream(checks: DataFrame, checkpoint: str, sink: CheckSink, query_name: str = "play_checks") -> None:
    query = (
        checks.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(query_name)
        .start()
    )
    run_to_end(query)
