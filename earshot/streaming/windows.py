"""Event time, lateness and windowed play counts.

The same functions serve streams and batch tables: on a stream, Spark keeps
the window state, drops contributions to windows the watermark has closed
and evicts their state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.text import format_iso, parse_iso

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
ALLOWED_LATENESS = "1 minute"

COUNT_COLUMNS = ("window_start", "window_end", "track_key", "artist_name", "track_name", "plays")


def with_event_time(events: DataFrame, time_col: str = "sent_at") -> DataFrame:
    """Add ``event_time`` parsed from ``time_col``; rows without one are dropped."""
    return events.withColumn("event_time", parse_iso(time_col)).filter(
        F.col("event_time").isNotNull()
    )


def with_lateness(events: DataFrame, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Allow ``delay`` of lateness on ``event_time``; later contributions are dropped."""
    return events.withWatermark("event_time", delay)


def _panes(size: str, slide: str) -> int | None:
    """How many slides make up a window, if they do so evenly and are given in seconds to days."""
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    parts = [text.split() for text in (size, slide)]
    if any(len(p) != 2 or not p[0].isdigit() or p[1].rstrip("s") not in seconds for p in parts):
        return None
    whole, step = (int(n) * seconds[unit.rstrip("s")] for n, unit in parts)
    return whole // step if step and whole % step == 0 else None


def sliding_track_counts(
    events: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE, labels: bool = True
) -> DataFrame:
    """Plays per (window, track_key) over half-open windows starting every ``slide``.

    A NULL key is its own group.  With ``labels``, one event's artist and
    title (both from the same event) name the group.  Bounds are ISO text in
    UTC.

    On a table, events are first counted in panes as long as ``slide``, and each window adds up
    its panes, so that events aren't multiplied by the number of windows that they are in.
    """
    label = F.min(F.struct("artist_name", "track_name")).alias("_label")
    aggs = [F.count(F.lit(1)).alias("plays"), *([label] if labels else [])]
    panes = None if events.isStreaming else _panes(size, slide)
    if panes and panes > 1:
        counted = events.groupBy(F.window("event_time", slide).alias("_pane"), "track_key").agg(*aggs)
        back = F.explode(F.sequence(F.lit(0), F.lit(panes - 1)))
        step = F.expr(f"INTERVAL {slide}")
        starts = counted.withColumn("_back", back).withColumn("_start", F.col("_pane.start") - F.col("_back") * step)
        window = F.struct(F.col("_start").alias("start"), (F.col("_start") + F.expr(f"INTERVAL {size}")).alias("end")).alias("_w")
        sums = [F.sum("plays").alias("plays"), *([F.min("_label").alias("_label")] if labels else [])]
        grouped = starts.groupBy(window, "track_key").agg(*sums)
    else:
        grouped = events.groupBy(F.window("event_time", size, slide).alias("_w"), "track_key").agg(*aggs)
    cols = [
        format_iso(F.col("_w.start")).alias("window_start"),
        format_iso(F.col("_w.end")).alias("window_end"),
        "track_key",
    ]
    if labels:
        cols += [F.col("_label.artist_name").alias("artist_name"), F.col("_label.track_name").alias("track_name")]
    return grouped.select(*cols, "plays")


def tumbling_track_counts(events: DataFrame, size: str = WINDOW_SIZE) -> DataFrame:
    """Plays per (window, track_key) over non-overlapping windows of ``size``."""
    return sliding_track_counts(events, size, size, labels=False)


def batch_leaders(updates: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` changed rows with the most plays across all windows (a top-n)."""
    return updates.orderBy(F.desc("plays"), "window_start", F.asc_nulls_first("track_key")).limit(n)
