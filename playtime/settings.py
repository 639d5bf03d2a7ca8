"""Defaults shared by every job.

The values are the product's fixed behaviour: the UTC+7 clock used for minute
numbers, the daily limits checked by may-I-play requests, the watermark delay of
the event-time stream, the key-value time to live and the key prefixes.
"""

# Minute numbers are read on a UTC+7 wall clock; days are UTC days.
LOCAL_OFFSET_HOURS = 7
# The event-time deployment labels each UTC day with a window moved by 7 hours.
SHIFTED_LABEL_HOURS = 7

# Daily limits: a check answers no once a game reaches 60 minutes or all games 120.
GAME_LIMIT_MINUTES = 60
TOTAL_LIMIT_MINUTES = 120

MINUTES_PER_DAY = 1440

# Event-time streams close a day once the largest event time seen, minus this delay, passes it.
WATERMARK_DELAY_SECONDS = 5

# Key-value exports.
CACHE_TTL_SECONDS = 86400
COUNTER_PREFIX = "game_time"
DOCUMENT_PREFIX = "user_game_time"

# The event topic and the four fields of an event.
TOPIC = "user_game_events"
EVENT_FIELDS = ("user_id", "role_id", "game_id", "event_time")

# Names of the tables inside a table folder.
MESSAGES_TABLE = "game_messages"
DAILY_TABLE = "daily_game_time"
UPDATES_TABLE = "minute_updates"
USAGE_REQUESTS_TABLE = "usage_requests"
PLAY_CHECKS_TABLE = "play_checks"
