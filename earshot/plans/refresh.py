"""The nightly refresh: from the raw log to the collections that are served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import cohort as co
from earshot.operators.stats import as_read_back
from earshot.plans.catalog import catalog_of, publish_catalog
from earshot.plans.charts import store_stats
from earshot.plans.cohort import prepare_cohort
from earshot.plans.recommend import recommend, store_recommendations
from earshot.sources.files import current_slot, read_collection, spare_slot, switch_to
from earshot.sources.log import read_plays_tsv
from earshot.storage import new_location


def read_batch_store(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The collection ``catalog``, ``stats`` or ``recommendations`` of a refreshed store."""
    return read_collection(spark, f"{current_slot(spark, store)}/{name}")


def refresh_batch_store(spark: SparkSession, data_dir: str, target: str | None = None, **cohort_args) -> DataFrame:
    """Replace the collections ``catalog``, ``stats`` and ``recommendations`` of the store ``target``.

    All three come from one draw of the cohort.  Readers get the new ones together, when all are
    written; a job that fails before, for example because too few listeners are eligible, leaves
    the store as it was.  Returns the number of documents in each collection.
    """
    store = (target or new_location(spark, "batch-store")).rstrip("/")
    slot, history_files = spare_slot(spark, store), new_location(spark, "cohort-history")
    rows = prepare_cohort(spark, data_dir, history_target=history_files, **cohort_args)
    publish_catalog(catalog_of(rows, cohort_args.get("cutoff", co.DEFAULT_CUTOFF)), new_location(spark, "catalog-json"), f"{slot}/catalog")
    store_stats(read_plays_tsv(spark, history_files), f"{slot}/stats")
    store_recommendations(recommend(as_read_back(rows.filter(F.col("segment") == co.HISTORY))), f"{slot}/recommendations")
    switch_to(spark, slot)
    count = lambda name: read_batch_store(spark, store, name).select(F.count(F.lit(1))).scalar().alias(name)
    return spark.range(1).select(*[count(name) for name in ("catalog", "stats", "recommendations")])
