"""Approximate reports stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from reelhouse.plans import profiling as P
from reelhouse.plans.inputs import StagedInputs
from reelhouse.sources.exports import read_export_table


@pytest.fixture(scope="module")
def path():
    return sf_dir("sf0.01")


def test_distinct_raters_within_five_percent(spark, path):
    raw = read_export_table(spark, path, "ratings")
    exact = raw.groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    got = P.approx_distinct_raters(spark, path).join(exact, "movieId", "full")
    bad = got.filter(F.col("approx_users").isNull() | (F.abs(F.col("approx_users") - F.col("exact")) > 0.05 * F.col("exact") + 1))
    assert bad.count() == 0


def test_column_cardinality_within_five_percent(spark, path):
    approx = {(r[0], r[1]): r[2] for r in P.approx_column_cardinality(spark, path).collect()}
    exact = {("ratings", r[0]): r[1] for r in P.column_cardinality(spark, path).collect()}
    md = read_export_table(spark, path, "movies_metadata")
    exact.update({("movies_metadata", c): md.select(c).dropna().distinct().count() for c in md.columns})
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n + 1, key


def test_heavy_hitters_bounds(spark, path):
    raw = read_export_table(spark, path, "ratings")
    n = raw.count()
    truth = {r[0]: r[1] for r in raw.groupBy("movieId").count().collect()}
    got = {r[0]: r[1] for r in P.approx_heavy_hitter_movies(spark, path).collect()}
    for movie, count in truth.items():
        if count >= 0.01 * n:
            assert movie in got
    for movie, approx in got.items():
        assert truth[movie] >= 0.009 * n
        assert abs(approx - truth[movie]) <= 0.001 * n


def test_median_rank_within_one_percent(spark, path):
    kept = StagedInputs(spark, path).kept
    med = P.approx_movie_rating_median(spark, path)
    j = kept.join(med, "movie_id").groupBy("movie_id", "rating_count").agg(
        F.count_if(F.col("rating") < F.col("approx_median")).alias("below"),
        F.count_if(F.col("rating") > F.col("approx_median")).alias("above"),
        F.count_if(F.col("rating") == F.col("approx_median")).alias("equal"),
    )
    slack = F.col("rating_count") / 2 + F.greatest(F.lit(1.0), 0.01 * F.col("rating_count"))
    bad = j.filter((F.col("below") > slack) | (F.col("above") > slack) | (F.col("equal") == 0))
    assert bad.count() == 0
