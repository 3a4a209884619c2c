"""Play messages: encoding plays as keyed JSON records, publishing them to the
play topic, decoding them, and subscribing to the topic as a stream.

The topic is Kafka when its connector is on the classpath (``fmt="kafka"``).
Otherwise a folder of Parquet files with the same record columns
(``partition, offset, ts, key, value``) stands in for it, and Spark's file
stream source follows new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.numbering import number_rows
from earshot.storage import path_exists, publish, published

MESSAGE_FIELDS = ("user_id", "played_at", "sent_at", "artist_name", "track_name", "track_key")
MESSAGE_SCHEMA = ", ".join(f"{f} STRING" for f in MESSAGE_FIELDS)
RECORD_SCHEMA = "partition INT, offset BIGINT, ts TIMESTAMP, key BINARY, value BINARY"
TOPIC_PARTITIONS = 3


def encode_events(plays: DataFrame, sent_at: str | Column | None = None) -> DataFrame:
    """Add ``key`` (user id bytes) and ``value`` (six-field JSON bytes).

    ``sent_at`` stamps every message; when None, each message carries its own
    ``played_at``.  Every field is written, NULL as empty text, so no field is
    ever omitted; non-ASCII text is not escaped.
    """
    stamp = F.col("played_at") if sent_at is None else F.lit(sent_at)
    fields = {
        "user_id": F.col("user_id"),
        "played_at": F.col("played_at"),
        "sent_at": stamp,
        "artist_name": F.col("artist_name"),
        "track_name": F.col("track_name"),
        "track_key": F.col("track_key"),
    }
    value = F.to_json(F.struct(*[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in fields.items()]))
    return plays.withColumn("key", F.col("user_id").cast("binary")).withColumn(
        "value", value.cast("binary")
    )


def event_fields(value: str) -> Column:
    """The text fields of a JSON message value as a struct; NULL if it is not valid."""
    # As the only element of an array, a value with anything behind its object is invalid.
    text = F.concat(F.lit("["), F.col(value).cast("string"), F.lit("]"))
    parsed = F.from_json(text, f"array<struct<{MESSAGE_SCHEMA.replace(' STRING', ': STRING')}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse ``value`` into the six text fields; bad JSON gives all NULL.

    Unknown fields are ignored and missing or null fields are NULL.  Text is kept as it is; a
    field that holds a number gives that number's text in Spark's own form (``12.50`` becomes
    ``12.5``).  Other record columns (partition, offset, ...) are kept in front.
    """
    keep = [c for c in messages.columns if c not in ("key", "value")]
    return messages.select(*keep, event_fields("value").alias("_m")).select(
        *keep, *[F.col(f"_m.{f}").alias(f) for f in MESSAGE_FIELDS]
    )


def topic_partition(key: str = "key", partitions: int = TOPIC_PARTITIONS) -> Column:
    """The partition of a keyed record: one user always goes to one partition."""
    return F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")


def kafka_rows(encoded: DataFrame, order: str, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Records with their topic partition, each partition in one task and in ``order``."""
    rows = encoded.withColumn("partition", topic_partition("key", partitions))
    return rows.repartition(partitions, "partition").sortWithinPartitions("partition", order).select("partition", "key", "value")


def last_offsets(spark: SparkSession, source: str, options: dict | None = None) -> dict[int, int]:
    """The highest offset of each partition of a file topic."""
    records = spark.read.schema(RECORD_SCHEMA).options(**(options or {})).parquet(source)
    return {r["partition"]: r["last"] for r in records.groupBy("partition").agg(F.max("offset").alias("last")).collect()}


def _of_partition(offsets: dict[int, int]) -> Column:
    """The offset of a record's partition, -1 if it has none."""
    known = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]) if offsets else None
    return F.lit(-1).cast("bigint") if known is None else F.coalesce(known[F.col("partition")], F.lit(-1)).cast("bigint")


def publish_events(
    encoded: DataFrame,
    target: str,
    order: str = "replay_pos",
    fmt: str = "parquet",
    topic: str = "plays",
    partitions: int = TOPIC_PARTITIONS,
    options: dict | None = None,
) -> None:
    """Send keyed records to the play topic in ``order``.

    With Kafka, each topic partition is sent by one task, in ``order``.  With the file topic,
    each record gets its partition from its key and consecutive offsets per partition in
    ``order``, behind those that the topic has; the play's ``order`` value travels along as a
    header-like column.
    """
    if fmt == "kafka":
        writer = kafka_rows(encoded, order, partitions).write.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    records = encoded.withColumn("partition", topic_partition("key", partitions))
    numbered = number_rows(records, [order], groups=["partition"], name="offset", start=0)
    spark = encoded.sparkSession
    before = last_offsets(spark, target) if path_exists(spark, target) else {}
    numbered.select(
        "partition", (F.col("offset") + _of_partition(before) + 1).alias("offset"), F.current_timestamp().alias("ts"), "key", "value", order
    ).write.mode("append").parquet(target)


def publish_replay(
    encoded: DataFrame, target: str, progress: str, step: int = 1_000_000, order: str = "replay_pos", **publish_args
) -> int:
    """Send keyed records in ``order``, in slices of ``step``, and go on where an earlier call stopped.

    The last position sent is kept at ``progress``, so that a call after a failure repeats one
    slice at most, as a producer's retry would.  Positions count from 1 and must be the same in each
    call.  Returns the number of slices that this call sent.
    """
    spark, slices = encoded.sparkSession, 0
    sent = (published(spark, progress) or {"sent": 0})["sent"]
    last = encoded.agg(F.max(order)).first()[0] or 0
    while sent < last:
        publish_events(encoded.where((F.col(order) > sent) & (F.col(order) <= sent + step)), target, order, **publish_args)
        sent, slices = min(sent + step, last), slices + 1
        publish(spark, progress, {"sent": sent})
    return slices


def read_event_stream(
    spark: SparkSession,
    source: str | None,
    starting: str = "latest",
    fmt: str = "parquet",
    checkpoint: str | None = None,
    glob: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to the play topic as a stream of records.

    ``starting='earliest'`` delivers every record; ``'latest'`` skips records
    present at the query's first start.  For Kafka this is
    ``startingOffsets`` and ``source`` is unused (the broker and topic go in
    ``options``).  For the file topic (a folder), the first start stores the highest offset
    of each partition under ``checkpoint``, and only records above them are delivered, on this
    and every later start.  After a restart the checkpoint resumes from the last processed
    records either way.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.parquet(source)
    if starting == "earliest":
        return stream
    if checkpoint is None:
        raise ValueError("starting='latest' on a file topic needs the query's checkpoint folder")
    chosen = {**(options or {}), **({"pathGlobFilter": glob} if glob else {})}
    before = _first_start(spark, source, f"{checkpoint.rstrip('/')}/first-start", chosen)
    return stream.filter(F.col("offset") > _of_partition(before))


def _first_start(spark: SparkSession, source: str, marker: str, options: dict) -> dict[int, int]:
    """The topic's last offsets at the first start, saved there and then."""
    if not path_exists(spark, marker):
        rows = list(last_offsets(spark, source, options).items())
        spark.createDataFrame(rows, "partition int, last bigint").write.parquet(marker)
    return {r["partition"]: r["last"] for r in spark.read.parquet(marker).collect()}
