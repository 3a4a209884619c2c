"""The live-count store: upserts by (window_start, track_key), safe to replay.

Parquet has no in-place MERGE, so each micro-batch writes its changed rows to
its own ``run=<r>/batch_id=<n>`` folder.  A stream with a new checkpoint counts its batches from
0 again, so each checkpoint has a run number of its own.  The store's content is the latest row
per key, by run and batch; the starting content lives in run and batch -1.  A batch that is
written again therefore changes nothing, and rows are never summed.

:class:`Compaction` merges batches into larger folders beside the running stream and publishes
the list of those to read.  Readers take that list and the batches that it doesn't cover yet.
"""

from __future__ import annotations

import logging
import re
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.storage import checkpoint_root, matching_paths, path_exists, publish, published, remove_own
from earshot.streaming.windows import COUNT_COLUMNS

log = logging.getLogger(__name__)

STORE_KEY = ("window_start", "track_key")
BASE_BATCH = -1
COUNT_SCHEMA = "window_start STRING, window_end STRING, track_key STRING, artist_name STRING, track_name STRING, plays BIGINT"
VERSION_SCHEMA = f"{COUNT_SCHEMA}, run INT, batch_id INT"
NOTHING_MERGED = {"merged": [], "upto": {}}


def _batch_path(store: str, batch_id: int, run: int) -> str:
    return f"{store.rstrip('/')}/run={run}/batch_id={batch_id}"


def _batches(spark: SparkSession, store: str) -> list[tuple[int, int]]:
    """(run, batch) of all completely written batches that are still in the store."""
    done = matching_paths(spark, f"{store.rstrip('/')}/run=*/batch_id=*/_SUCCESS")
    return sorted(tuple(map(int, re.search(r"run=(-?\d+)/batch_id=(-?\d+)/", path).groups())) for path in done)


def _uncovered(batches: list[tuple[int, int]], state: dict) -> list[tuple[int, int]]:
    """Batches newer than those that were merged; a run's batches are written and merged in order."""
    return [(run, n) for run, n in batches if n > state["upto"].get(str(run), BASE_BATCH - 1)]


def next_run(spark: SparkSession, store: str) -> int:
    """One above all runs that wrote to the store."""
    merged = (published(spark, store) or NOTHING_MERGED)["upto"]
    return max([run for run, _ in _batches(spark, store)] + [int(run) for run in merged], default=-1) + 1


def run_number(spark: SparkSession, store: str, checkpoint: str) -> int:
    """The run of a stream's checkpoint: one above all runs that the store had at its first start."""
    marker = f"{checkpoint.rstrip('/')}/store-run"
    if not path_exists(spark, marker):
        spark.createDataFrame([(next_run(spark, store),)], "run int").write.parquet(marker)
    return spark.read.parquet(marker).first()["run"]


def read_batches(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all batches that are still in the store, with their run and batch; none if nothing is."""
    batches = _batches(spark, store)
    return _read(spark, store, batches, []) if batches else spark.createDataFrame([], VERSION_SCHEMA)


def _read(spark: SparkSession, store: str, batches: list[tuple[int, int]], merged: list[str]) -> DataFrame:
    """Row versions of some batches and merged folders."""
    reader, parts = spark.read.schema(VERSION_SCHEMA), []
    if batches:
        parts.append(reader.option("basePath", store).parquet(*[_batch_path(store, n, run) for run, n in batches]))
    if merged:
        parts.append(spark.read.schema(VERSION_SCHEMA).parquet(*[f"{store.rstrip('/')}/{name}" for name in merged]))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else spark.createDataFrame([], VERSION_SCHEMA)


def _latest(versions: DataFrame) -> DataFrame:
    """The latest version of each key's row, NULL keys matching each other; old ones go before the shuffle."""
    values = [c for c in COUNT_COLUMNS if c not in STORE_KEY]
    newest = F.max(F.struct("run", "batch_id", *values)).alias("_row")
    return versions.groupBy(*STORE_KEY).agg(newest).select(*STORE_KEY, "_row.*").select(*COUNT_COLUMNS, "run", "batch_id")


def seed_store(rows: DataFrame, store: str) -> None:
    """Load the starting content of the store."""
    rows.select(*COUNT_COLUMNS).write.mode("overwrite").parquet(_batch_path(store, BASE_BATCH, BASE_BATCH))


def upsert_counts(updates: DataFrame, store: str, batch_id: int, run: int = 0) -> bool:
    """Write one batch of changed rows; returns False for an empty batch.

    A batch that is written again after a failure has the same rows: one that is complete stays,
    also if it was merged since, and what is left of an incomplete one is replaced.
    """
    if updates.isEmpty():
        return False
    spark, path = updates.sparkSession, _batch_path(store, batch_id, run)
    merged = batch_id <= (published(spark, store) or NOTHING_MERGED)["upto"].get(str(run), BASE_BATCH - 1)
    if not merged and not path_exists(spark, f"{path}/_SUCCESS"):
        updates.select(*COUNT_COLUMNS).write.mode("overwrite").parquet(path)
    return True


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current store: the row from the latest batch for each key.

    The batches are listed before the merged folders, so that one that is merged in between is
    found in its new place.
    """
    batches = _batches(spark, store)
    state = published(spark, store) or NOTHING_MERGED
    versions = _read(spark, store, _uncovered(batches, state), [name for name, _ in state["merged"]])
    return _latest(versions).select(*COUNT_COLUMNS)


def repair_counts(counts: DataFrame, store: str) -> DataFrame:
    """Bring ``store`` up to complete ``counts``, and report where they differ.

    Returns window_start, window_end, track_key, live_plays (0 without a row) and true_plays for
    each key of ``counts`` whose plays the store has otherwise.  Only these rows are written, as a
    run of its own, so no stream should be writing to the store meanwhile.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    known = read_store(spark, store).select(*[F.col(c).alias(f"_{c}") for c in STORE_KEY], F.col("plays").alias("live_plays"))
    same = [counts[c].eqNullSafe(known[f"_{c}"]) for c in STORE_KEY]
    found = counts.join(known, same, "left").na.fill(0, ["live_plays"]).where("plays <> live_plays").checkpoint()
    upsert_counts(found, store, 0, next_run(spark, store))
    return found.select("window_start", "window_end", "track_key", "live_plays", F.col("plays").alias("true_plays"))


def compact_store(spark: SparkSession, store: str, target: str) -> None:
    """Write the current content of ``store`` as the base of a new store."""
    seed_store(read_store(spark, store), target)


class Compaction:
    """Merges a store's batches while a stream goes on writing them.

    ``fan`` new batches are merged into a folder of level 1, ``fan`` folders of one level into one
    of the next, so that a row is rewritten once for each level, and superseded versions of it go.
    Folders that were merged, and were written through this object or by it, are removed ``keep``
    seconds later, when nobody reads them any more.  Those of earlier runs stay on disk, unread:
    :meth:`unused` lists them.  A store has one compaction at a time.
    """

    def __init__(self, spark: SparkSession, store: str, fan: int = 8, keep: float = 3600):
        self.spark, self.store, self.fan, self.keep = spark, store.rstrip("/"), max(fan, 2), keep
        self.made: set[str] = set()
        self.retired: list[tuple[float, str]] = []
        self.thread: threading.Thread | None = None

    def upsert(self, updates: DataFrame, batch_id: int, run: int = 0) -> bool:
        """:func:`upsert_counts`, remembering the batch's folder as one of this run."""
        path = _batch_path(self.store, batch_id, run)
        new = not path_exists(self.spark, path)
        written = upsert_counts(updates, self.store, batch_id, run)
        if written and new:
            self.made.add(path)
        return written

    def merge(self) -> bool:
        """Merge what is due and publish the new list; whether anything was."""
        self._remove_retired()
        state = published(self.spark, self.store) or NOTHING_MERGED
        batches = _uncovered(_batches(self.spark, self.store), state)
        if len(batches) < self.fan:
            return False
        level, taken = 1, []
        while len(same := [name for name, at in state["merged"] if at == level]) + 1 >= self.fan:
            taken, level = taken + same, level + 1
        name = f"_merged/{uuid.uuid4().hex}"
        _latest(_read(self.spark, self.store, batches, taken)).write.parquet(f"{self.store}/{name}")
        self.made.add(f"{self.store}/{name}")
        upto = state["upto"] | {str(run): n for run, n in batches}
        left = [entry for entry in state["merged"] if entry[0] not in taken]
        pointer = publish(self.spark, self.store, {"merged": [*left, [name, level]], "upto": upto})
        merged = {_batch_path(self.store, n, run) for run, n in batches} | {f"{self.store}/{old}" for old in taken}
        self.retired += [(time.monotonic(), path) for path in sorted(merged & self.made)]
        self.made = self.made - merged | {pointer}
        return True

    def _remove_retired(self) -> None:
        due = [path for since, path in self.retired if time.monotonic() - since >= self.keep]
        self.retired = [entry for entry in self.retired if entry[1] not in due]
        for path in due:
            remove_own(self.spark, path)

    def unused(self) -> list[str]:
        """Batches and merged folders that no reader of the current list needs."""
        state = published(self.spark, self.store) or NOTHING_MERGED
        batches = _batches(self.spark, self.store)
        old = [_batch_path(self.store, n, run) for run, n in sorted(set(batches) - set(_uncovered(batches, state)))]
        named = {name for name, _ in state["merged"]}
        folders = ["/".join(path.split("/")[-2:]) for path in matching_paths(self.spark, f"{self.store}/_merged/*")]
        return old + [f"{self.store}/{name}" for name in sorted(folders) if name not in named]

    def start(self) -> None:
        """Merge in the background, unless the last merge is still running."""
        if self.thread is None or not self.thread.is_alive():
            self.thread = threading.Thread(target=self._merge_and_log, name="store-compaction", daemon=True)
            self.thread.start()

    def _merge_and_log(self) -> None:
        try:
            self.merge()
        except Exception:
            # The store is as it was; the next batch starts another attempt.
            log.exception("compaction of %s failed", self.store)

    def wait(self) -> None:
        """Wait for a merge that is running."""
        if self.thread is not None:
            self.thread.join()
