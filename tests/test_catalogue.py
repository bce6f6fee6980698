"""Catalogue reports on small made-up metadata rows."""

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import catalogue
from reelhouse.plans.catalogue import canonical_ids, literal_bridge, repair_duplicate_movies, success_factors
from reelhouse.plans.staging import date_dimension, movie_dimension, movie_genre_bridge, ratings_fact
from reelhouse.plans.warehouse import merge_published
from reelhouse.schemas import METADATA_NAMES


def metadata(spark, *rows):
    """Complete metadata rows, each with some columns replaced."""
    base = dict.fromkeys(METADATA_NAMES, "text") | {
        "adult": "False", "belongs_to_collection": "7", "budget": "0", "genres": "[]", "id": "1", "popularity": "1.5",
        "release_date": "2001-02-03", "revenue": "0", "runtime": "90.0", "video": "False", "vote_average": "5.0",
        "vote_count": "3", "production_companies": "[]", "production_countries": "[]",
    }
    schema = ", ".join(f"`{name}` string" for name in METADATA_NAMES)
    return spark.createDataFrame([tuple((base | row)[name] for name in METADATA_NAMES) for row in rows], schema)


def test_ids_are_linked_through_chains_and_only_by_real_imdb_ids(spark):
    pairs = [("5", "tt1"), ("3", "tt1"), ("3", "tt2"), ("9", "tt2"), ("9", "tt2"), ("1", "0"), ("2", "0"), ("4", None),
             ("6", "tt8"), ("7", "tt8\n"), ("x", "tt1"), ("8", "TT1")]
    found = canonical_ids(metadata(spark, *[{"id": i, "imdb_id": t} for i, t in pairs]))
    assert sorted(map(tuple, found.collect())) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_no_shared_ids_give_no_rows(spark):
    assert canonical_ids(metadata(spark, {"imdb_id": "tt1"})).count() == 0


def test_literal_bridge_marks_what_the_strict_reader_drops(spark):
    rows = metadata(
        spark,
        {"id": "1", "genres": "[{'id': 10, 'name': 'Drama'}, {'id': 10, 'name': 'Drama'}]"},
        {"id": "2", "genres": "[{'id': 10, 'name': None}, {'id': None, 'name': 'Drama'}]"},
        {"id": "3", "genres": None}, {"id": "x", "genres": "[{'id': 11, 'name': 'Noir'}]"}, {"id": "4", "genres": "[{'id'"},
    )
    assert sorted(map(tuple, literal_bridge(rows).collect())) == [(1, 10, True), (2, 10, False)]


@pytest.mark.parametrize("column,value,counts", [
    ("title", None, False), ("title", "", False), ("title", " ", True), ("budget", "0", True), ("budget", "many", False),
    ("popularity", "NaN", False), ("genres", "[]", True), ("belongs_to_collection", "{'id': 7}", False),
])
def test_dates_of_complete_rows_only(spark, column, value, counts):
    rows = metadata(spark, {column: value})
    assert date_dimension(rows, require_complete=True).count() == counts
    assert date_dimension(rows).count() == 1


def test_success_factors_count_a_movie_once_per_level(spark):
    movies = spark.createDataFrame(
        [(1, "en", 10, 20), (2, "en", 10, 5), (3, "fr", 10, 30), (4, "fr", 0, 30)],
        "movie_id int, original_language string, budget long, revenue long",
    )
    genres = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (4, "Noir")], "movie_id int, genre_name string")
    twice = "[{'name': 'Acme', 'id': 1}, {'name': 'Acme', 'id': 2}, {'name': None, 'id': 3}]"
    raw = metadata(spark, {"id": "1", "production_companies": twice}, {"id": "1", "production_companies": twice})
    got = {(r["factor"], r["level"]): tuple(r)[2:] for r in success_factors(movies, genres, raw).collect()}
    assert got == {
        ("genre", "Drama"): (2, 1, 0.5, pytest.approx(0.75)),
        ("company", "Acme"): (1, 1, 1.0, pytest.approx(1.5)),
        ("language", "en"): (2, 1, 0.5, pytest.approx(0.75)),
        ("language", "fr"): (1, 1, 1.0, pytest.approx(1.5)),
    }
    losses = success_factors(movies.filter("movie_id = 2"), genres, raw)
    assert losses.filter(F.col("lift").isNotNull()).count() == 0


def test_repair_joins_what_stood_under_several_ids(spark):
    """Made-up movies: 3, 5 and 9 are one."""
    movies = metadata(
        spark, {"id": "5", "imdb_id": "tt1", "vote_count": "9", "title": "seen by more"}, {"id": "3", "imdb_id": "tt1"},
        {"id": "3", "imdb_id": "tt2"}, {"id": "9", "imdb_id": "tt2", "genres": "[{'id': 10, 'name': 'Drama'}]"}, {"id": "4", "imdb_id": "tt4"},
    ).withColumn("original_language", F.lit("en"))
    events = [(1, 5, 2.0, 20), (1, 3, 4.0, 10), (1, 9, 3.0, None), (2, 9, None, 5), (2, 4, 1.0, 1), (3, 77, 5.0, 1)]
    ratings = spark.createDataFrame(events, "userId int, movieId int, rating double, timestamp long")
    warehouse = merge_published(
        spark, {"ratings": ratings_fact(ratings), "movies": movie_dimension(movies), "movie_genre": movie_genre_bridge(movies)}, {}
    )
    issued = {(r.user_id, r.movie_id): r.user_movie_id for r in warehouse.table("ratings").collect()}
    want = {(issued[1, 3], 1, 3, 2.0), (issued[2, 9], 2, 3, None), (issued[2, 4], 2, 4, 1.0), (issued[3, 77], 3, 77, 5.0)}
    for _ in range(2):
        assert {tuple(r) for r in repair_duplicate_movies(warehouse, ratings, movies).collect()} == want
        assert {(r.movie_id, r.title) for r in warehouse.table("movies").collect()} == {(3, "seen by more"), (4, "text")}
        assert [tuple(r) for r in warehouse.table("movie_genre").collect()] == [(3, 10)]


def test_repair_moves_ratings_once(spark, tmp_path):
    spark.createDataFrame([(7, 1), (8, 1)], "movie_id int, canonical_id int").write.parquet(f"{tmp_path}/ids")
    canonical = spark.read.parquet(f"{tmp_path}/ids").checkpoint()
    exported = spark.createDataFrame(
        [(1, 7, 2.0, 10), (1, 8, 4.0, 20), (1, 1, None, 5), (2, 9, 3.0, 1), (3, 9, 1.0, 1)],
        "userId int, movieId int, rating double, timestamp long",
    )
    fact = spark.createDataFrame([(5, 1, 1), (4, 1, 1), (9, 2, 9)], "user_movie_id long, user_id int, movie_id int")
    moved = catalogue._under_canonical_ids(exported, canonical, "movieId")
    repaired = catalogue._one_rating_per_pair(fact, moved, 4)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, repaired.collect())) == [(4, 1, 1, 4.0), (9, 2, 9, 3.0)]
