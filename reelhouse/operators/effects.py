"""Two-way effects: separate what a rating owes to its user from what it owes to its movie.

The offsets minimise the squared error of ``rating = mean + user + movie`` with
a penalty on their squares. Setting the user offsets to their best values leaves
a linear system in the movie offsets alone, which conjugate gradients solve
without ever forming its matrix. Only a few totals per step reach Spark's driver.

Ratings are packed once into blocks that hold all ratings of their users. A step
then sends a block only one number for each of its movies and takes one back, so
what it moves does not grow with the width of the ratings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, stored


def _taken(values: np.ndarray, sizes: np.ndarray, place: np.ndarray, movies: int, penalty: float) -> np.ndarray:
    """Per movie, the sum of what its users' best offsets take of ``values``, which stand user by user."""
    offsets = np.add.reduceat(values, np.cumsum(sizes) - sizes) / (sizes + penalty)
    return np.bincount(place, np.repeat(offsets, sizes), movies)


def _packed(pairs: DataFrame, mean: float, penalty: float, pairs_per_block: int) -> DataFrame:
    """One row per block of whole users.

    ``movies`` lists the block's movies with their number of ratings, their sum
    above ``mean`` and what the users' offsets take of it. ``sizes`` has the number
    of ratings of each user, and ``places`` the movie of each rating by its place
    in the list, in as few bytes as the list allows.
    """
    blocks = max(pairs.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs.count() / pairs_per_block))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        rows = pd.concat(parts).sort_values("user_id")
        ids, place = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
        sizes = np.unique(rows["user_id"].to_numpy(), return_counts=True)[1].astype(np.int32)
        off = rows["rating"].to_numpy() - mean
        yield pd.DataFrame({
            "block": [TaskContext.get().partitionId()],
            "ids": [ids],
            "counts": [np.bincount(place)],
            "totals": [np.bincount(place, off)],
            "taken": [_taken(off, sizes, place, len(ids), penalty)],
            "sizes": [sizes.tobytes()],
            "places": [place.astype(np.min_scalar_type(len(ids))).tobytes()],
        })

    id_type = pairs.schema["movie_id"].dataType.simpleString()
    columns = f"block int, ids array<{id_type}>, counts array<long>, totals array<double>, taken array<double>, sizes binary, places binary"
    return stored(pairs.repartitionByRange(blocks, "user_id").mapInPandas(pack, columns), "rating-blocks")


def movie_effects(
    ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-9, max_steps: int = 500, pairs_per_block: int = 2_000_000
) -> tuple[float, DataFrame]:
    """The mean rating and ``(movie_id, effect)``, cleared of how generous each movie's users are.

    ``ratings`` holds one ``(user_id, movie_id, rating)`` per pair, without nulls.
    Steps go on until the error has shrunk to ``tolerance`` of the first one;
    ``RuntimeError`` if that takes more than ``max_steps``. An empty table has
    mean 0 and no effects.
    """
    checkpoint_root(ratings.sparkSession)
    pairs = stored(ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")), "rated-pairs")
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0
    packed = _packed(pairs, mean, penalty, pairs_per_block)
    users = packed.select(F.col("block").alias("of_block"), "sizes", "places").groupBy("of_block")
    links = packed.select("block", F.posexplode("ids").alias("place", "movie_id"))

    def spread(sent: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """What the users' best offsets take of the numbers ``sent`` for the block's movies."""
        value = np.empty(len(sent))
        value[sent["place"]] = sent["step"]
        sizes = np.frombuffer(block["sizes"].iloc[0], np.int32)
        place = np.frombuffer(block["places"].iloc[0], np.min_scalar_type(len(sent)))
        taken = _taken(value[place], sizes, place, len(sent), penalty)
        return pd.DataFrame({"movie_id": sent["movie_id"], "taken": taken[sent["place"]]})

    def left_to_movies(steps: DataFrame) -> DataFrame:
        sent = links.join(steps, "movie_id").select("block", "place", "movie_id", "step")
        taken = sent.groupBy("block").cogroup(users).applyInPandas(spread, steps.select("movie_id", F.col("step").alias("taken")).schema)
        return taken.groupBy("movie_id").agg(F.sum("taken").alias("taken"))

    own = packed.select(F.inline(F.arrays_zip("ids", "counts", "totals", "taken"))).groupBy(F.col("ids").alias("movie_id")).agg(
        (F.sum("counts") + F.lit(penalty)).alias("weight"), (F.sum("totals") - F.sum("taken")).alias("error")
    )
    state = own.select("movie_id", "weight", F.lit(0.0).alias("effect"), "error", (F.col("error") / F.col("weight")).alias("step")).checkpoint()
    size = first = state.agg(F.sum(F.col("error") ** 2 / F.col("weight"))).first()[0] or 0.0
    for _ in range(max_steps):
        if size <= tolerance**2 * first:
            return mean, state.select("movie_id", "effect")
        moved = state.join(left_to_movies(state.select("movie_id", "step")), "movie_id").withColumn(
            "change", F.col("weight") * F.col("step") - F.col("taken")
        ).checkpoint()
        length = size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        new_error = F.col("error") - F.lit(length) * F.col("change")
        left = moved.agg(F.sum(new_error**2 / F.col("weight"))).first()[0]
        state = moved.select(
            "movie_id", "weight", (F.col("effect") + F.lit(length) * F.col("step")).alias("effect"), new_error.alias("error"),
            (new_error / F.col("weight") + F.lit(left / size) * F.col("step")).alias("step"),
        )
        size = left
    raise RuntimeError(f"movie effects did not settle within {max_steps} steps")
