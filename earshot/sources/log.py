"""Readers for the raw play log and for tab-separated play files.

The log is a table of ``(line_no, line)``: one row per line of the original
tab-separated text file.  Three readings of a line exist, as in the jobs that
consume it:

- strict (:func:`strict_fields`): split on every tab, keep lines with exactly
  the expected number of fields; empty fields stay empty text.
- lenient (:func:`lenient_fields`): what a CSV scan with quoting off gives;
  blank lines vanish, missing fields are NULL, extra fields are dropped,
  empty fields are NULL.
- positional with quoting on (:func:`positional_quoted`): a schemaless CSV
  scan where a field opening with a quote may swallow the next tab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.text import empty_to_null
from earshot.storage import new_location

# Fields of a raw log line, in file order.
LOG_FIELDS = ("user_id", "played_at", "artist_id", "artist_name", "track_id", "track_name")
# Fields of a keyed play line: the raw fields plus the track key.
KEYED_FIELDS = (*LOG_FIELDS, "track_key")

_TAB = "\t"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Load a log table stored as Parquet with columns ``line_no`` and ``line``."""
    return spark.read.parquet(path).select("line_no", "line")


def _passthrough(df: DataFrame, line_col: str) -> list[str]:
    return [c for c in df.columns if c != line_col]


def strict_fields(
    lines: DataFrame, columns: Sequence[str] = LOG_FIELDS, line_col: str = "line"
) -> DataFrame:
    """Split each line on every tab and keep lines with exactly ``len(columns)`` fields.

    No quoting is recognised, nothing is trimmed (a trailing carriage return
    stays in the last field) and empty fields stay empty text.
    """
    keep = _passthrough(lines, line_col)
    parts = lines.select(*keep, F.split(F.col(line_col), _TAB, -1).alias("_fields"))
    return parts.filter(F.size("_fields") == len(columns)).select(
        *keep, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(columns)]
    )


def strict_rejects(lines: DataFrame, fields: int = 6, line_col: str = "line") -> DataFrame:
    """One row with the number of lines read and rejected by :func:`strict_fields`."""
    good = F.size(F.split(F.col(line_col), _TAB, -1)) == fields
    return lines.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~F.coalesce(good, F.lit(False))).alias("lines_rejected"),
    )


def lenient_fields(
    lines: DataFrame, columns: Sequence[str] = KEYED_FIELDS, line_col: str = "line"
) -> DataFrame:
    """Read lines the way a tab-separated CSV scan with quoting off does.

    A trailing carriage return ends the line.  Lines that are empty or hold
    only characters up to U+0020 give no row.  Quotes are ordinary text,
    missing trailing fields are NULL, fields past the last column are dropped
    and empty fields are NULL.
    """
    keep = _passthrough(lines, line_col)
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = lines.select(*keep, text.alias("_text")).filter(
        ~F.col("_text").rlike(r"^[\x00-\x20]*\z")
    ).select(*keep, F.split("_text", _TAB, -1).alias("_fields"))
    return parts.select(
        *keep,
        *[empty_to_null(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(columns)],
    )


def widest_line(lines: DataFrame, line_col: str = "line") -> int:
    """The most fields that any line can have; at least one."""
    return lines.agg(F.max(F.size(F.split(line_col, _TAB, -1)))).first()[0] or 1


def positional_quoted(lines: DataFrame, width: int | None = None, line_col: str = "line") -> DataFrame:
    """Schemaless tab-separated scan with quote handling on: columns ``_c0``.. ``_cN``.

    A field that opens with a double quote runs to the closing quote, so it
    can swallow tabs; this is the smoke check's reading and differs from the
    strict and lenient ones on such lines.  There are ``width`` columns, by default enough
    for every line, and blank lines give no row, as in a scan of files.
    """
    width = width or widest_line(lines, line_col)
    lines = lines.filter(F.trim(line_col) != "")
    keep = _passthrough(lines, line_col)
    schema = ", ".join(f"_c{i} STRING" for i in range(width))
    parsed = F.from_csv(F.col(line_col), schema, {"sep": _TAB, "mode": "PERMISSIVE"})
    return lines.select(*keep, parsed.alias("_row")).select(*keep, "_row.*")


def tsv_line(columns: Sequence[str | Column]) -> Column:
    """Join columns with tabs; NULL is written as empty text, nothing is quoted."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(_TAB, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text split on LF only, so a carriage return stays in its line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def stage_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder of text files with the place of each: ``file, block, row, line``.

    A large file is read in blocks by several tasks.  ``row`` grows within a block; the lines
    are written to the shared folder, so that it stays the same however often they are read.
    """
    staged = new_location(spark, "text-lines")
    spark.read.option("lineSep", "\n").text(folder).select(
        F.struct("_metadata.file_name", "_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    ).write.parquet(staged)
    return spark.read.parquet(staged)


def number_staged_lines(staged: DataFrame) -> DataFrame:
    """``line_no, line``: positions from 1 over all files in name order, without gaps."""
    blocks = staged.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first"))
    # One row for each block of a file, so this window sorts few rows.
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return staged.join(offsets, ["file", "block"]).select(
        (F.col("_before") + F.col("row") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_plays_tsv(spark: SparkSession, path: str, columns: Sequence[str] = KEYED_FIELDS) -> DataFrame:
    """Read written play files leniently into named text columns (empty is NULL)."""
    return lenient_fields(read_text_lines(spark, path), columns)


def read_strict_tsv(spark: SparkSession, path: str, columns: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Read tab-separated text files strictly: lines with exactly ``len(columns)`` fields.

    Six columns for a raw log, seven (``KEYED_FIELDS``) for keyed play files.
    """
    return strict_fields(read_text_lines(spark, path), columns)


def read_positional(spark: SparkSession, path: str, quote: str = "") -> DataFrame:
    """Schemaless tab-separated scan of files: columns ``_c0`` to ``_cN``.

    ``quote=""`` turns quoting off; ``quote='"'`` is the CSV default, under
    which a field opening with a quote can swallow the following tab.
    """
    return spark.read.option("sep", _TAB).option("quote", quote).option("header", False).csv(path)
