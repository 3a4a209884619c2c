"""Data-set audits: row counts, order-free fingerprints, word counts, previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name`` (lower case) and ``rows``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.lower()).alias("table_name"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def line_digest(text_col: str = "line"):
    """The first 15 hex digits of the SHA-256 of the text, as an exact integer."""
    head = F.substring(F.sha2(F.col(text_col), 256), 1, 15)
    return F.conv(head, 16, 10).cast("decimal(38,0)")


def table_fingerprint(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Row count and the sum of per-line digests: independent of order and layout.

    A repeated line adds its digest again; changing any line changes the sum
    with near certainty.  The sum is a plain partial/final aggregate.
    """
    return lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(line_digest(text_col)), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("digest"),
    )


# Word separators of the classic word count: space, tab, LF, CR and form feed.
_WORD_BREAK = "[ \t\n\r\f]+"


def word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word; words are runs of non-separator characters.

    Exact matching: case, accents and punctuation matter.  Counting is a
    partial aggregate, so frequent words are summed map-side first.
    """
    words = texts.select(F.explode(F.split(F.col(text_col), _WORD_BREAK)).alias("word"))
    return words.filter(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def preview_rows(df: DataFrame, order: list, n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order``; a top-n, not a full sort."""
    return df.orderBy(*order).limit(n)
