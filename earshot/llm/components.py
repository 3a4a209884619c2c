"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.storage import new_location, remove_own


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes that are connected share a root.

    Each round draws a random order of the nodes and merges every node into the first of its
    neighbourhood, which leaves a fraction of the links, whatever the graph's shape.
    """
    spark = links.sparkSession
    folder = new_location(spark, "components")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        # Files tell their size, so that Spark broadcasts what little the last rounds have left.
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    links = stored(links.select("a", "b").where("a <> b").distinct(), "links-0")
    roots, k = None, 0
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        drawn = lambda c: F.xxhash64(F.lit(k), F.col(c))
        hops = stored(
            both.groupBy("a")
            .agg(F.min(drawn("b")).alias("low"), F.min_by("b", drawn("b")).alias("b"))
            .select("a", F.when(F.col("low") < drawn("a"), F.col("b")).otherwise(F.col("a")).alias("to")),
            f"hops-{k}",
        )
        if roots is None:
            merged = hops.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            merged = roots.join(hops, roots["root"] == hops["a"], "left").select("node", F.coalesce("to", "root").alias("root"))
        roots = stored(merged, f"roots-{k + 1}")
        links = stored(
            links.join(hops, "a")
            .select("b", F.col("to").alias("from"))
            .join(hops.withColumnRenamed("a", "b"), "b")
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
            .where("a <> b")
            .distinct(),
            f"links-{k + 1}",
        )
        for spent in (f"links-{k}", f"hops-{k}", *([f"roots-{k}"] if k else [])):
            remove_own(spark, f"{folder}/{spent}")
        k += 1
    return roots
