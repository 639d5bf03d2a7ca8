"""Play-time analytics on Spark.

Counts the distinct minutes each user is active in each game on each day from a
topic of JSON activity events, keeps those counts in a daily table through
idempotent merges, and answers usage lookups and may-I-play checks for whole
tables of requests at once. Batch backfills and Structured Streaming share the
same DataFrame transformations.
"""

__all__ = ["settings"]
