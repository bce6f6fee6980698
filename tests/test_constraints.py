"""Every constraint and quality rule has a passing and a failing case."""

import pytest

from reelhouse.operators.constraints import (
    ConstraintViolation,
    enforce_lengths,
    enforce_not_null,
    enforce_primary_key,
    key_violations,
    pad_text,
)
from reelhouse.operators.quality import QualityCheckFailed, no_null, not_empty, quality_gate, quality_report
from reelhouse.plans import staging


def test_not_null(spark):
    ok = spark.createDataFrame([(1, 2, float("nan"))], "userId int, movieId int, rating double")
    assert [r["null_count"] for r in enforce_not_null(ok, ["userId", "movieId"], "ratings").collect()] == [0, 0]
    bad = spark.createDataFrame([(None, 2, 1.0), (1, 2, 0.0)], "userId int, movieId int, rating double")
    with pytest.raises(ConstraintViolation, match="userId has 1 nulls"):
        enforce_not_null(bad, ["userId", "movieId"], "ratings")


def test_ratings_load_fails_on_null_id(spark):
    bad = spark.createDataFrame([(1, None, 1.0, 5)], "userId int, movieId int, rating double, timestamp long")
    with pytest.raises(ConstraintViolation):
        staging.ratings_fact(bad)


def test_primary_key_single_and_composite(spark):
    enforce_primary_key(spark.createDataFrame([(1,), (2,)], "k int"), ["k"], "t")
    with pytest.raises(ConstraintViolation):
        enforce_primary_key(spark.createDataFrame([(1,), (1,)], "k int"), ["k"], "t")
    with pytest.raises(ConstraintViolation):
        enforce_primary_key(spark.createDataFrame([(1, None)], "a int, b int"), ["a", "b"], "t")
    pairs = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (None, 3)], "a int, b int")
    assert sorted((r["a"], r["b"], r["row_count"]) for r in key_violations(pairs, ["a", "b"]).collect()
                  if r["a"] is not None) == [(1, 2, 2)]


def test_price_index_repeated_date_fails(spark):
    # Made-up price lines with one date twice.
    price = spark.createDataFrame([("2001-01-01", "1.0"), ("2001-01-01", "2.0")], "DATE string, CUSR0000SS62031 string")
    with pytest.raises(ConstraintViolation, match="repeated"):
        staging.price_index_series(price)


def test_lengths_and_padding(spark):
    df = spark.createDataFrame([("e", "t" * 300)], "original_language string, title string")
    enforce_lengths(df, {"original_language": 2, "title": 300})
    assert pad_text(df, {"original_language": 2}).first()["original_language"] == "e "
    for lang, title in (("eng", "ok"), ("en", "t" * 301)):
        bad = spark.createDataFrame([(lang, title)], "original_language string, title string")
        with pytest.raises(ConstraintViolation):
            enforce_lengths(bad, {"original_language": 2, "title": 300})


def test_quality_rules(spark):
    one = spark.createDataFrame([(1,)], "genre_id int")
    empty = spark.createDataFrame([], "genre_id int")
    assert quality_gate(spark, {"genre": one}, [not_empty("genre"), no_null("genre", "genre_id")]).count() == 2
    with pytest.raises(QualityCheckFailed):
        quality_gate(spark, {"genre": empty}, [not_empty("genre")])
    with_null = spark.createDataFrame([(None,), (3,)], "genre_id int")
    report = quality_report(spark, {"genre": with_null}, [not_empty("genre"), no_null("genre", "genre_id")])
    rows = {r["rule"]: (r["observed"], r["passed"]) for r in report.collect()}
    assert rows == {"not_empty": (2, True), "no_null_key": (1, False)}
    with pytest.raises(QualityCheckFailed, match="genre.no_null_key observed 1"):
        quality_gate(spark, {"genre": with_null}, [not_empty("genre"), no_null("genre", "genre_id")])


def test_movie_load_rejects_long_title(spark):
    from reelhouse.schemas import METADATA_NAMES

    # A made-up metadata row with an over-long title.
    values = {n: None for n in METADATA_NAMES}
    values.update(id="1", adult="False", budget="0", original_language="en", title="x" * 301, popularity="1.0",
                  release_date="2000-01-01", revenue="0", vote_count="1", vote_average="5.0")
    df = spark.createDataFrame([tuple(values[n] for n in METADATA_NAMES)], ", ".join(f"{n} string" for n in METADATA_NAMES))
    with pytest.raises(ConstraintViolation, match="title"):
        staging.movie_dimension(df)


def test_reports_stop_at_a_null_id(spark):
    from reelhouse.plans.staging import kept_ratings, ratings_fact_with_time

    rows = spark.createDataFrame([(1, 2, 3.0, 4), (None, 2, 3.0, 4)], "userId int, movieId int, rating double, timestamp long")
    assert ratings_fact_with_time(rows.filter("userId = 1")).collect() == [(1, 2, 3.0, 4)]
    with pytest.raises(Exception, match="userId is null"):
        kept_ratings(ratings_fact_with_time(rows)).groupBy("movie_id").count().collect()
