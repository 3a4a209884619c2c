"""Column expressions used across the jobs; all are built-in Spark functions."""

from earshot.functions.text import (
    ISO_FORMAT,
    artist_group,
    blank_free,
    empty_to_null,
    format_iso,
    hour_of_day,
    implicit_rating,
    minute_label,
    normalize_text,
    parse_iso,
    round_score,
    track_key,
    truncate_to_minute,
)

__all__ = [
    "ISO_FORMAT",
    "artist_group",
    "blank_free",
    "empty_to_null",
    "format_iso",
    "hour_of_day",
    "implicit_rating",
    "minute_label",
    "normalize_text",
    "parse_iso",
    "round_score",
    "track_key",
    "truncate_to_minute",
]
