"""Joins of rows with what is known of their groups, when a few groups hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group in ``groups`` (key, size, ...); rows without one go.

    ``size`` is how many of the rows a group has.  Groups with more than one in ``SHARES`` of all
    are broadcast, of which there are fewer than ``SHARES``, and their rows stay where they are.
    Only the rows of the other groups are shuffled.  Both tables are read twice: store them first.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    crowded = groups.where(F.col(size) * SHARES > total)
    others = groups.where(F.col(size) * SHARES <= total)
    stay = rows.join(F.broadcast(crowded), key)
    return stay.unionByName(rows.join(F.broadcast(crowded.select(key)), key, "left_anti").join(others, key))


def spread_join(rows: DataFrame, groups: DataFrame, key: str, size: str, by: str, parts: int = 64) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, null for rows without one.

    As :func:`join_groups`, for rows that are costly to read twice: those of crowded groups are
    dealt to ``parts`` parts by their column ``by``, and each part gets a copy of the group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    much = F.col(size) * SHARES > total
    crowded = groups.where(much).select(key, F.lit(True).alias("_crowded"))
    dealt = F.when(F.col("_crowded"), F.pmod(F.xxhash64(by), F.lit(parts))).otherwise(0)
    marked = rows.join(F.broadcast(crowded), key, "left").withColumn("_part", dealt.cast("int")).drop("_crowded")
    copies = F.sequence(F.lit(0), F.when(much, parts - 1).otherwise(0))
    # Joined by shuffling at any size, so that small tables tell how large ones will do.
    copied = groups.withColumn("_part", F.explode(copies)).hint("merge")
    return marked.join(copied, [key, "_part"], "left").drop("_part")
