"""Plan shape: filters reach the scan, reports stay in the JVM, dimensions are
broadcast only after a size check."""

from conftest import sf_dir
from reelhouse.plans import analytics as A
from reelhouse.plans import profiling as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_reports_have_no_python_udf(spark):
    path = sf_dir("sf0.001")
    for job in (A.movie_rating_stats, A.user_activity_stats, A.genre_rating_by_year, A.top_movies_per_genre,
                A.monthly_rating_volume, A.user_genre_preference, A.genre_year_release_counts):
        plan = _plan(job(spark, path))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_null_id_filter_reaches_ratings_scan(spark):
    plan = _plan(A.movie_rating_stats(spark, sf_dir("sf0.001")))
    assert "PushedFilters" in plan


def test_projection_pruned_at_scan(spark):
    df = P.enforce_primary_key(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:string>" in plan


def test_literal_parser_is_the_only_python(spark):
    plan = _plan(P.parse_genres_literal(spark, sf_dir("sf0.001")))
    assert "ArrowEvalPython" in plan
