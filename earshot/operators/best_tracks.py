"""Exact search for the tracks with the highest scores for each user.

A score is the inner product of a user's and a track's factors, and never more than the product of
their lengths.  Tracks are read from the longest factors to the shortest, and a user is done when
the next track's length can't lift a score into the list any more.  Tracks that the user
has heard are dropped from the list before it leaves the task, so that only what is recommended is
shuffled.

Many tracks are searched in blocks of bounded size, one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.numbering import number_rows
from earshot.storage import checkpoint_root

BLOCK_TRACKS = 1 << 18
STEP_TRACKS = 512
STEP_USERS = 256

STATE = "user_idx int, features array<float>, heard array<int>, best binary, scored bigint, open boolean"
FOUND = "user_idx int, recommendations array<struct<track_idx:int,rating:float>>, scored bigint"


def _keys(scores: np.ndarray, tracks: np.ndarray) -> np.ndarray:
    """One number for each score and track, higher for higher scores, then for lower track ids."""
    bits = (scores.astype(np.float32) + np.float32(0)).view(np.int32).astype(np.int64)
    ordered = np.where(bits < 0, np.int64(-(1 << 31)) - bits - 1, bits)
    return (ordered << 32) | (np.int64(0x7FFFFFFF) - tracks)


def _entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tracks and scores of :func:`_keys`."""
    ordered = keys >> 32
    bits = np.where(ordered < 0, np.int64(-(1 << 31)) - ordered - 1, ordered).astype(np.int32)
    return (np.int64(0x7FFFFFFF) - (keys & 0xFFFFFFFF)).astype(np.int32), bits.view(np.float32)


NO_TRACK = np.iinfo(np.int64).min


def search(
    users: np.ndarray, best: np.ndarray, tracks: np.ndarray, factors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge tracks, longest first, into each user's ``best`` keys; also how many each was compared with."""
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-6)
    scored, n = np.zeros(len(users), np.int64), best.shape[1]
    for at in range(0, len(tracks), STEP_TRACKS):
        least = best.min(1)
        known = np.where(least > NO_TRACK, _entries(least)[1], -np.inf)
        open_ = np.flatnonzero(reach * lengths[at] >= known)
        if not len(open_):
            break
        part = slice(at, at + STEP_TRACKS)
        keys = _keys(users[open_] @ factors[part].T, tracks[part])
        both = np.concatenate([best[open_], keys], 1)
        best[open_] = np.partition(both, both.shape[1] - n, axis=1)[:, -n:]
        scored[open_] += keys.shape[1]
    return best, scored


def _searched(
    batches: Iterator[pa.RecordBatch], block: tuple[np.ndarray, np.ndarray, np.ndarray], following: float, pool: int, n: int | None
) -> Iterator[pa.RecordBatch]:
    """The state of each user after one more block; ``following`` is the greatest length behind it."""
    tracks, factors, lengths = block
    for batch in batches:
        for at in range(0, len(batch), STEP_USERS):
            part = batch.slice(at, STEP_USERS)
            users = np.array(part.column("features").to_pylist(), np.float64)
            heard = pc.max(pc.list_value_length(part.column("heard"))).as_py() or 0
            # Among n more tracks than were heard, n are new.
            width = pool if n is None else min(pool, n + heard)
            before = part.column("best").to_pylist()
            best = np.full((len(part), width), NO_TRACK)
            for row, keys in enumerate(before):
                if keys:
                    known = np.frombuffer(keys, np.int64)[:width]
                    best[row, : len(known)] = known
            best, scored = search(users, best, tracks, factors, lengths)
            best = -np.sort(-best, axis=1) if width and NO_TRACK not in best else np.sort(best, axis=1)[:, ::-1]
            last = best[:, -1]
            reach = np.linalg.norm(users, axis=1) * (1 + 1e-6) * following
            more = (last == NO_TRACK) | (reach >= _entries(last)[1])
            scored += np.array(part.column("scored").to_pylist(), np.int64)
            columns = [*part.select(["user_idx", "features", "heard"]).columns, pa.array([b.tobytes() for b in best], pa.binary()),
                       pa.array(scored, pa.int64()), pa.array(more & (following >= 0))]
            yield pa.record_batch(columns, ["user_idx", "features", "heard", "best", "scored", "open"])


def _unheard(batches: Iterator[pa.RecordBatch], n: int | None) -> Iterator[pa.RecordBatch]:
    """Each user's list, built as arrays for a few users at a time: the lists of a batch can hold millions of tracks."""
    for batch in batches:
        for at in range(0, len(batch), STEP_USERS):
            part = batch.slice(at, STEP_USERS)
            found = []
            for best, heard in zip(part.column("best").to_pylist(), part.column("heard")):
                keys = np.frombuffer(best or b"", np.int64)
                tracks, scores = _entries(keys[keys > NO_TRACK])
                new = np.flatnonzero(~np.isin(tracks, heard.values if heard.is_valid else []))[:n]
                found.append((tracks[new], scores[new]))
            tracks, scores = (np.concatenate(parts) for parts in zip(*found))
            ends = np.cumsum([0, *(len(t) for t, _ in found)], dtype=np.int32)
            entries = pa.StructArray.from_arrays([pa.array(tracks), pa.array(scores)], ["track_idx", "rating"])
            columns = [part.column("user_idx"), pa.ListArray.from_arrays(pa.array(ends), entries), part.column("scored")]
            yield pa.record_batch(columns, ["user_idx", "recommendations", "scored"])


def _blocks(tracks: DataFrame, size: int) -> Iterator[tuple[tuple[np.ndarray, np.ndarray, np.ndarray], float]]:
    """Blocks of at most ``size`` tracks, longest factors first, and the greatest length behind each."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    tracks = tracks.select("track_idx", "features", length.alias("length"))
    count = tracks.count()
    if count > size:
        tracks = number_rows(tracks, [F.desc("length"), "track_idx"], start=0)
        tracks = tracks.withColumn("block", F.floor(F.col("pos") / size)).drop("pos").checkpoint()
        longest = {r["block"]: r["longest"] for r in tracks.groupBy("block").agg(F.max("length").alias("longest")).collect()}
    else:
        longest = {0: 0.0}
        tracks = tracks.withColumn("block", F.lit(0))
    for block in sorted(longest):
        # At most ``size`` rows.
        rows = tracks.where(F.col("block") == block).toArrow()
        lengths = rows.column("length").to_numpy()
        order = np.lexsort((rows.column("track_idx").to_numpy(), -lengths))
        factors = np.array(rows.column("features").to_pylist(), np.float64).reshape(len(order), -1)
        arrays = rows.column("track_idx").to_numpy()[order].astype(np.int64), factors[order], lengths[order]
        yield arrays, longest.get(block + 1, -1.0)


def best_tracks(
    users: DataFrame, tracks: DataFrame, pool: int, n: int | None = None, block_tracks: int = BLOCK_TRACKS
) -> DataFrame:
    """(user_idx, recommendations, scored) for each of ``users`` (user_idx, features, heard).

    ``recommendations`` are the ``n`` best, or all, of the ``pool`` tracks of highest score in
    ``tracks`` (track_idx, features) that are not among ``heard`` (an array, or null), best first; of
    equal scores the lower track id comes first.  ``scored`` is how many tracks the user was compared with.
    """
    checkpoint_root(users.sparkSession)
    state = users.select("user_idx", "features", "heard", F.lit(None).cast("binary").alias("best"), F.lit(0).cast("bigint").alias("scored"))
    for block, following in _blocks(tracks, block_tracks):
        state = state.select("user_idx", "features", "heard", "best", "scored")
        if following < 0:
            # Lists are finished where they are found, so that they leave the task only once.
            return state.mapInArrow(lambda batches, b=block, f=following: _unheard(_searched(batches, b, f, pool, n), n), FOUND)
        state = state.mapInArrow(lambda batches, b=block, f=following: _searched(batches, b, f, pool, n), STATE).checkpoint()
        if state.where("open").isEmpty():
            break
    return state.mapInArrow(lambda batches: _unheard(batches, n), FOUND)
