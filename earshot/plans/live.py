"""Live-side jobs: the message codec, publishing the replay, window counts,
and the live-count stream over the play topic.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
In ``data_dir`` the ``play_messages`` table serves as the play topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.text import format_iso, parse_iso
from earshot.operators import cohort as co
from earshot.plans.cohort import draw_cohort
from earshot.plans.tables import keyed_rows, read_table
from earshot.streaming import events as ev
from earshot.streaming import windows as win
from earshot.streaming.live import run_until_caught_up, start_live_counts
from earshot.streaming.store import read_batches, read_store, seed_store
from earshot.storage import new_location, path_exists


def _topic(data_dir: str) -> str:
    """The topic's records, whether the table is one file or a folder of them.

    A stream source takes a folder or a pattern; this pattern matches the one name.
    """
    return f"{data_dir.rstrip('/')}/play_messages.parque[t]"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_messages")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.with_event_time(ev.decode_events(_messages(spark, data_dir)))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode_events(_messages(spark, data_dir).select("partition", "offset", "value"))


def encode_events(spark: SparkSession, data_dir: str, sent_at: str | None = None) -> DataFrame:
    """Live plays as keyed messages."""
    live = co.live_rows(keyed_rows(spark, data_dir))
    return ev.encode_events(live, sent_at).select("line_no", "key", "value")


def publish_play_events(
    spark: SparkSession, data_dir: str, limit: int = 0, sent_at: str | None = None
) -> DataFrame:
    """Publish the replay to a fresh topic and read the landed records back."""
    replay = co.order_for_replay(co.live_rows(keyed_rows(spark, data_dir)), limit)
    topic = new_location(spark, "play-topic")
    ev.publish_events(ev.encode_events(replay, sent_at), topic)
    return spark.read.parquet(topic).select("replay_pos", "key", "value")


def sliding_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.sliding_track_counts(_events(spark, data_dir))


def tumbling_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.tumbling_track_counts(_events(spark, data_dir))


def batch_leaders(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Leaders of the one micro-batch that consumes the whole topic."""
    return win.batch_leaders(sliding_track_counts(spark, data_dir), n)


def live_window_counts(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the topic into the store ``target``, which starts as ``window_store`` if it doesn't exist yet.

    With a store and checkpoint that were used before, only new records are counted.
    """
    store = target or new_location(spark, "live-counts")
    if not path_exists(spark, store):
        seed_store(read_table(spark, data_dir, "window_store"), store)
    run_until_caught_up(spark, _topic(data_dir), store, checkpoint or new_location(spark, "live-counts-checkpoint"))
    return read_store(spark, store)


def follow_live_counts(spark: SparkSession, data_dir: str, store: str, checkpoint: str) -> None:
    """Keep ``store`` up to date every ten seconds until the stream is stopped."""
    start_live_counts(ev.read_event_stream(spark, _topic(data_dir), "earliest"), store, checkpoint).awaitTermination()


def cohort_live_counts(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-03-14T09:00:00Z",
    rate: float = 20,
    topic: str | None = None,
    target: str | None = None,
    checkpoint: str | None = None,
    follow: bool = False,
    **cohort_args,
) -> DataFrame:
    """Replay the cohort's live plays into a topic and keep their window counts in the store ``target``.

    The plays are stamped as if ``rate`` of them were sent each second from ``start`` on.  No
    message can be further behind another than the whole replay is long, so with that much
    lateness none is dropped, however the topic is cut into micro-batches.  With ``follow``,
    the job goes on every ten seconds until the stream is stopped.
    """
    live = draw_cohort(spark, data_dir, **cohort_args).filter(F.col("segment") == co.LIVE)
    replay = co.order_for_replay(live)
    after = F.floor((F.col("replay_pos") - 1) / F.lit(rate))
    sent_at = format_iso(F.timestamp_seconds(F.unix_seconds(parse_iso(F.lit(start))) + after))
    topic, store = topic or new_location(spark, "cohort-topic"), target or new_location(spark, "cohort-live-counts")
    checkpoint = checkpoint or new_location(spark, "cohort-live-checkpoint")
    ev.publish_events(ev.encode_events(replay, sent_at), topic)
    delay = f"{int(live.count() / rate) + 1} seconds"
    run_until_caught_up(spark, topic, store, checkpoint, delay=delay)
    if follow:
        start_live_counts(ev.read_event_stream(spark, topic, "earliest"), store, checkpoint, delay=delay).awaitTermination()
    return read_store(spark, store)


def stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows each micro-batch emitted: changed groups with running totals."""
    store = new_location(spark, "live-updates")
    run_until_caught_up(spark, _topic(data_dir), store, new_location(spark, "live-updates-checkpoint"))
    return read_batches(spark, store).select("batch_id", *win.COUNT_COLUMNS)


def merged_track_totals(spark: SparkSession, data_dir: str, cutoff: str = co.DEFAULT_CUTOFF) -> DataFrame:
    """Plays of each track in the history and in the live stream together.

    Names come from the key's first history play, or else from a message.
    """
    names = ["track_key", "artist_name", "track_name"]
    past = co.history_rows(keyed_rows(spark, data_dir), cutoff).select(F.lit(0).alias("part"), "line_no", *names)
    live = ev.decode_events(_messages(spark, data_dir)).where("track_key IS NOT NULL")
    live = live.select(F.lit(1).alias("part"), F.lit(None).cast("bigint").alias("line_no"), *names)
    return (
        past.unionByName(live)
        .groupBy("track_key")
        .agg(
            F.min(F.struct("part", "line_no", "artist_name", "track_name")).alias("first"),
            F.count_if(F.col("part") == 0).alias("history_plays"),
            F.count_if(F.col("part") == 1).alias("live_plays"),
            F.count(F.lit(1)).alias("total_plays"),
        )
        .select("track_key", "first.artist_name", "first.track_name", "history_plays", "live_plays", "total_plays")
    )


def read_event_stream_latest(spark: SparkSession, data_dir: str, starting: str = "latest") -> DataFrame:
    """Records a first start of the subscription delivers, collected into a table."""
    checkpoint = new_location(spark, "subscription-checkpoint")
    sink = new_location(spark, "subscription")
    stream = ev.read_event_stream(spark, _topic(data_dir), starting, checkpoint=checkpoint)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ev.RECORD_SCHEMA).parquet(sink).select(
        "partition", "offset", "ts", "key", "value"
    )


# Reference SQL (DuckDB, tables as views) for the live-side jobs with fixed output.

DECODE_EVENTS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM play_messages)
SELECT "partition", "offset",
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.user_id') END AS user_id,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.played_at') END AS played_at,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.sent_at') END AS sent_at,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.artist_name') END AS artist_name,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.track_name') END AS track_name,
       CASE WHEN json_valid(v) THEN json_extract_string(v, '$.track_key') END AS track_key
FROM m
"""

TUMBLING_TRACK_COUNTS_SQL = f"""
WITH d AS ({DECODE_EVENTS_SQL}),
e AS (
  SELECT track_key, try_strptime(sent_at, '%Y-%m-%dT%H:%M:%SZ') AS t FROM d
  WHERE regexp_matches(sent_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, t) AS s, track_key FROM e WHERE t IS NOT NULL)
SELECT strftime(s, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(s + INTERVAL 5 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       track_key, count(*) AS plays
FROM w GROUP BY s, track_key
"""

# A first start with 'latest' on a topic nobody appends to delivers nothing.
READ_EVENT_STREAM_LATEST_SQL = """
SELECT "partition", "offset", ts, key, value FROM play_messages WHERE false
"""

# Each event lies in the five windows starting on the minutes (t - 4 min .. t];
# a group's names are its smallest (artist, title) pair, NULL first.
SLIDING_TRACK_COUNTS_SQL = f"""
WITH d AS ({DECODE_EVENTS_SQL}),
e AS (
  SELECT track_key, artist_name, track_name, try_strptime(sent_at, '%Y-%m-%dT%H:%M:%SZ') AS t FROM d
  WHERE regexp_matches(sent_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$')
),
w AS (
  SELECT date_trunc('minute', t) - k.range * INTERVAL 1 MINUTE AS s, track_key, artist_name, track_name
  FROM e, range(5) k WHERE t IS NOT NULL
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY s, track_key) AS plays,
         row_number() OVER (PARTITION BY s, track_key
                            ORDER BY artist_name ASC NULLS FIRST, track_name ASC NULLS FIRST) AS rn
  FROM w
)
SELECT strftime(s, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(s + INTERVAL 5 MINUTE, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       track_key, artist_name, track_name, plays
FROM ranked WHERE rn = 1
"""

BATCH_LEADERS_SQL = f"""
WITH c AS ({SLIDING_TRACK_COUNTS_SQL})
SELECT * FROM c ORDER BY plays DESC, window_start, track_key NULLS FIRST LIMIT 3
"""

STREAM_UPDATES_SQL = f"""
WITH c AS ({SLIDING_TRACK_COUNTS_SQL})
SELECT 0 AS batch_id, * FROM c
"""

LIVE_WINDOW_COUNTS_SQL = f"""
WITH c AS ({SLIDING_TRACK_COUNTS_SQL}),
s AS (SELECT DISTINCT * FROM window_store)
SELECT * FROM c
UNION ALL
SELECT s.window_start, s.window_end, s.track_key, s.artist_name, s.track_name, s.plays FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM c WHERE c.window_start = s.window_start AND c.track_key IS NOT DISTINCT FROM s.track_key
)
"""
