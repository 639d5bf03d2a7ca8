"""Key-value entries for low-latency readers.

Two families are exported per daily row, both with a one-day time to live:
counters 'game_time:user:game:YYYY-MM-DD' holding the count as text, and usage
documents 'user_game_time:user:game:YYYY-MM-DD' holding a compact JSON answer.
Ids are written unchanged: no escaping, trimming or case change.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.functions.keys import cache_key
from playtime.functions.text import usage_document_json
from playtime.settings import CACHE_TTL_SECONDS, COUNTER_PREFIX, DOCUMENT_PREFIX

COUNTER = "counter"
DOCUMENT = "document"


def _key(prefix: str):
    return cache_key(prefix, F.col("user_id"), F.col("game_id"), F.col("play_date"))


def counter_entries(daily: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    return daily.select(
        _key(COUNTER_PREFIX).alias("key"),
        F.col("distinct_minutes").cast("string").alias("value"),
        F.lit(ttl_seconds).cast("int").alias("ttl_seconds"),
    )


def document_entries(daily: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    return daily.select(
        _key(DOCUMENT_PREFIX).alias("key"),
        usage_document_json(F.col("user_id"), F.col("game_id"), F.col("distinct_minutes")).alias("value"),
        F.lit(ttl_seconds).cast("int").alias("ttl_seconds"),
    )


def all_entries(daily: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Both families, tagged with `family`, from one scan of the daily rows."""
    families = F.array(
        F.struct(
            F.lit(COUNTER).alias("family"),
            _key(COUNTER_PREFIX).alias("key"),
            F.col("distinct_minutes").cast("string").alias("value"),
        ),
        F.struct(
            F.lit(DOCUMENT).alias("family"),
            _key(DOCUMENT_PREFIX).alias("key"),
            usage_document_json(F.col("user_id"), F.col("game_id"), F.col("distinct_minutes")).alias("value"),
        ),
    )
    return daily.select(F.inline(families)).withColumn(
        "ttl_seconds", F.lit(ttl_seconds).cast("int")
    )
