"""Key expressions: the hyphen-joined user-game key and cache keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(user_id: Column, game_id: Column) -> Column:
    """user_id + '-' + game_id, the single-string key of the record-clock deployment."""
    return F.concat(user_id, F.lit("-"), game_id)


def split_composite_key(key: Column) -> tuple[Column, Column]:
    """Split a hyphen-joined key at every '-' and return its first two pieces.

    A user or game id that holds '-' does not survive the round trip.
    """
    parts = F.split(key, "-", -1)
    return F.get(parts, 0), F.get(parts, 1)


def cache_key(prefix: str, user_id: Column, game_id: Column, play_date: Column) -> Column:
    """prefix:user:game:YYYY-MM-DD with ids unchanged (a date casts to that form)."""
    return F.concat(
        F.lit(prefix + ":"),
        user_id,
        F.lit(":"),
        game_id,
        F.lit(":"),
        play_date.cast("string"),
    )
