"""Writers and readers for files and keyed stores.

- Tab-separated play files: written with ``write.text`` (``write.csv`` would
  trim, quote and escape), read back with the lenient reader.
- JSON-array exports: each part file is one JSON array of objects, sorted by
  key within and across files, non-ASCII characters written as themselves.
- Stores: Parquet folders by default, or any Spark data source format (for
  example a document-store connector when it is on the classpath).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.numbering import PID, ROW, sorted_frozen
from earshot.sources.log import tsv_line
from earshot.storage import publish, published


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one UTF-8 text line per row with LF endings, replacing ``path``."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").option(
        "lineSep", "\n"
        # A limit of the session would cut a file, and with it a JSON array, in two.
    ).option("maxRecordsPerFile", 0).text(path)


def write_plays_tsv(
    plays: DataFrame, path: str, columns: Sequence[str], order: Sequence[str] | None = None
) -> None:
    """Write plays as headerless, unquoted TSV, replacing ``path``.

    With ``order`` the rows are range-partitioned and sorted, so the part
    files, read in name order, follow that order.
    """
    data = plays
    if order:
        data = data.orderBy(*order)
    write_lines(data.select(tsv_line(columns).alias("line")), path)


def write_json_array(df: DataFrame, path: str, key: str, columns: Sequence[str]) -> None:
    """Export rows as JSON-array files sorted by ``key``, replacing ``path``.

    Rows are range-partitioned and sorted by key; every partition becomes one
    part file holding one array, so the arrays follow each other in key order
    in file-name order.  Objects come from ``to_json``, which leaves non-ASCII
    text unescaped and escapes quotes and control characters.
    """
    frozen = sorted_frozen(df.select(*columns), [key])
    bounds = frozen.groupBy(PID).agg(F.min(ROW).alias("_first"), F.max(ROW).alias("_last"))
    obj = F.to_json(F.struct(*[F.col(c) for c in columns]))
    text = F.concat(
        F.when(F.col(ROW) == F.col("_first"), F.lit("[\n")).otherwise(F.lit("")),
        obj,
        F.when(F.col(ROW) == F.col("_last"), F.lit("\n]")).otherwise(F.lit(",")),
    )
    # One row per partition: bounded by the partition count.  A broadcast join
    # streams the sorted slices through unchanged, so each slice is written as
    # one file with its rows in key order.
    lines = frozen.join(F.broadcast(bounds), PID).select(text.alias("line"))
    write_lines(lines, path)


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load JSON-array files (each file one array) into rows of ``schema``.

    Missing fields are NULL and unknown fields are ignored.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def write_collection(
    df: DataFrame, target: str | None, mode: str = "overwrite", fmt: str = "parquet", options: dict | None = None
) -> None:
    """Write rows to a store; one overwrite followed by appends reruns cleanly.

    ``fmt`` is any Spark data source (Parquet folders by default; a connector
    such as a document store takes its connection settings in ``options``
    and may need no ``target``).
    """
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if target is None:
        writer.save()
    else:
        writer.save(target)


SLOTS = ("slot=a", "slot=b")


def current_slot(spark: SparkSession, store: str) -> str | None:
    """The folder with a store's current content; None for a store that is a plain folder, or absent."""
    state = published(spark, store)
    return f"{store.rstrip('/')}/{state['slot']}" if state else None


def spare_slot(spark: SparkSession, store: str) -> str:
    """The folder to write a store's next content to, which no reader of the current one uses."""
    current = current_slot(spark, store)
    return f"{store.rstrip('/')}/{next(slot for slot in SLOTS if not (current or '').endswith(slot))}"


def switch_to(spark: SparkSession, slot: str) -> None:
    """Make a completely written slot the current content of its store."""
    store, name = slot.rsplit("/", 1)
    publish(spark, store, {"slot": name})


def read_collection(
    spark: SparkSession, target: str | None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read a store written by :func:`write_collection` or :func:`replace_collection`.

    What it returns stays readable while the store is replaced once.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    return reader.load() if target is None else reader.load(current_slot(spark, target) or target)


class DuplicateKeyError(ValueError):
    """Raised when rows meant for a keyed store repeat a key."""


def check_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Fail when any key value occurs twice (NULL counts as a value).

    The check is a distributed aggregate; only a yes/no reaches the driver.
    """
    repeated = df.groupBy(*key).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise DuplicateKeyError(f"key {list(key)} is not unique in the input")


def replace_collection(
    df: DataFrame, target: str | None, key: Sequence[str], fmt: str = "parquet", options: dict | None = None
) -> None:
    """Fully refresh a keyed store: check key uniqueness, write the rows aside, then switch to them.

    The store at ``target`` has two slots, and each refresh overwrites the one that isn't current.
    A job that fails or is killed at any point, also because a key repeats, leaves the store with
    its earlier content.  A connector without ``target`` overwrites in its own way.
    """
    check_unique(df, key)
    if target is None:
        write_collection(df, target, "overwrite", fmt, options)
        return
    slot = spare_slot(df.sparkSession, target)
    write_collection(df, slot, "overwrite", fmt, options)
    switch_to(df.sparkSession, slot)


def archive(df: DataFrame, uri: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``uri`` (any Hadoop file system URI), replacing it.

    Returns the row count taken from the stored copy, as a one-row frame.
    """
    write_collection(df, uri, "overwrite", fmt)
    stored = df.sparkSession.read.format(fmt).load(uri)
    return stored.agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows"))
