"""Reports on the movie catalogue that read more than the dimension's own columns.

They find movies entered under several ids and repair them, compare the two ways of reading
genre lists, publish one wide row per movie, and measure what goes with a
movie's success, competition at its release included.

Scale notes. Metadata is small next to the ratings, which are aggregated per
movie before they meet it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import literal_records, parse_integer
from reelhouse.operators.constraints import enforce_not_null
from reelhouse.operators.dedupe import keep_min_per_key
from reelhouse.operators.graph import connected_components
from reelhouse.operators.joins import join_dimension
from reelhouse.plans import staging
from reelhouse.plans.analytics import inflation_report
from reelhouse.plans.inputs import StagedInputs
from reelhouse.plans.warehouse import Warehouse, merge_published
from reelhouse.schemas import TABLES_BY_NAME
from reelhouse.session import checkpoint_root
from reelhouse.sources.exports import read_export_table

IMDB_PATTERN = r"^tt[0-9]+\z"


def canonical_ids(metadata: DataFrame) -> DataFrame:
    """Movies with several ids: ``(movie_id, canonical_id, id_count)`` for each id.

    Ids belong to one movie when their rows share an ``imdb_id``, directly or
    through other ids; the smallest is canonical. Rows without a usable
    ``imdb_id`` link nothing.
    """
    ids = metadata.select(parse_integer("id").alias("movie_id"), "imdb_id").filter(
        F.col("movie_id").isNotNull() & F.col("imdb_id").rlike(IMDB_PATTERN)
    )
    shared = ids.groupBy("imdb_id").agg(F.min("movie_id").alias("least"), F.max("movie_id").alias("_most"))
    shared = shared.filter(F.col("least") < F.col("_most"))
    links = ids.join(shared, "imdb_id").select(F.col("least").alias("src"), F.col("movie_id").alias("dst"))
    members = connected_components(links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("id_count"))
    return members.join(sizes, "component").select(
        F.col("node").cast("int").alias("movie_id"), F.col("component").cast("int").alias("canonical_id"), "id_count"
    )


def duplicate_movie_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies entered under more than one id in either metadata batch, with one canonical id each."""
    first, later = StagedInputs(spark, source_dir), StagedInputs(spark, source_dir, metadata_name="metadata_updates")
    columns = ["id", "imdb_id"]
    return canonical_ids(first.metadata_raw.select(*columns).unionByName(later.metadata_raw.select(*columns)))


def _under_canonical_ids(rows: DataFrame, canonical: DataFrame, column: str) -> DataFrame:
    """``rows`` with the duplicate movie ids of ``column`` replaced."""
    ids = canonical.select(F.col("movie_id").alias(column), "canonical_id")
    return join_dimension(rows, ids, column, "left").withColumn(column, F.coalesce("canonical_id", column)).select(*rows.columns)


def _one_rating_per_pair(fact: DataFrame, ratings: DataFrame, buckets: int) -> DataFrame:
    """The pairs of ``fact`` with their lowest id and their latest rating in the exports.

    Ids and ratings meet in one shuffle, which also deals the pairs to the buckets they are stored in.
    """
    spec = TABLES_BY_NAME["ratings"]
    enforce_not_null(ratings, ["userId", "movieId"], "ratings")
    given = ratings.select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), F.struct("timestamp", "rating").alias("_latest")
    )
    rows = fact.select(*spec.key, spec.surrogate).unionByName(given, allowMissingColumns=True).repartition(buckets, *spec.key)
    pairs = rows.groupBy(*spec.key).agg(F.min(spec.surrogate).alias(spec.surrogate), F.max("_latest").alias("_latest"))
    both = pairs.filter(F.col(spec.surrogate).isNotNull() & F.col("_latest").isNotNull())
    return both.withColumn("rating", F.col("_latest.rating")).select(*spec.columns)


def repair_duplicate_movies(warehouse: Warehouse, ratings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Put movies that stand under several ids under one, in ratings, movies and bridge, published in one switch.

    ``ratings`` and ``metadata`` are all exports that the warehouse was loaded
    from: the fact keeps no times, and of a user's ratings of one movie under
    two ids the later counts. Such a pair keeps its lowest id. Repairing again
    changes nothing. Returns the repaired fact.
    """
    checkpoint_root(warehouse.spark)
    canonical, base = canonical_ids(metadata).checkpoint(), warehouse.latest_commit()
    table = lambda name: _under_canonical_ids(warehouse.table(name, base), canonical, "movie_id")
    repaired_fact = _one_rating_per_pair(
        table("ratings"), _under_canonical_ids(ratings, canonical, "movieId"), warehouse.fact_buckets
    )
    repaired = {
        "ratings": repaired_fact,
        "movies": keep_min_per_key(table("movies"), ["movie_id"], staging.movie_survivor_order()).select(*staging.MOVIE_COLUMNS),
        "movie_genre": table("movie_genre").distinct(),
    }
    run = f"repair-{uuid.uuid4().hex[:12]}"
    warehouse.publish({name: warehouse.write_version(name, rows, run) for name, rows in repaired.items()}, run, base)
    return warehouse.table("ratings")


def duplicate_movie_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings of both exports in a warehouse whose duplicate movies were put under one id each."""
    ratings = [read_export_table(spark, source_dir, name, "ratings") for name in ("ratings", "rating_updates")]
    metadata = [read_export_table(spark, source_dir, name, "movies_metadata") for name in ("movies_metadata", "metadata_updates")]
    tables = [
        {"ratings": staging.ratings_fact(r), "movies": staging.movie_dimension(m), "movie_genre": staging.movie_genre_bridge(m)}
        for r, m in zip(ratings, metadata, strict=True)
    ]
    warehouse = merge_published(spark, *tables)
    repaired = repair_duplicate_movies(warehouse, ratings[0].unionByName(ratings[1]), metadata[0].unionByName(metadata[1]))
    return repaired.select("user_id", "movie_id", "rating")


def literal_bridge(metadata: DataFrame) -> DataFrame:
    """Each (movie_id, genre_id) pair that the Python-literal reader finds, and whether the strict reader has it too."""
    records = metadata.select(parse_integer("id").alias("movie_id"), F.explode(literal_records("genres")).alias("_g"))
    pairs = records.select("movie_id", F.col("_g.id").alias("genre_id")).dropna().distinct()
    strict = staging.movie_genre_bridge(metadata).withColumn("_strict", F.lit(True))
    return pairs.join(strict, ["movie_id", "genre_id"], "left").select(
        "movie_id", "genre_id", F.col("_strict").isNotNull().alias("in_strict_bridge")
    )


def movie_genre_literal_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie-genre bridge read from Python literals, marking the pairs that the strict load drops."""
    return literal_bridge(StagedInputs(spark, source_dir).metadata_raw)


def wide_movies(movies: DataFrame, named_bridge: DataFrame, cpi: DataFrame, per_movie: DataFrame) -> DataFrame:
    """One row per movie with its genres, restated money and rating summary."""
    genres = named_bridge.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
    money = inflation_report(movies, cpi).select("movie_id", "budget_real", "revenue_real")
    ratings = per_movie.select("movie_id", "rating_count", "mean_rating")
    joined = reduce(lambda left, right: left.join(right, "movie_id", "left"), [genres, money, ratings], movies)
    return joined.select(
        "movie_id", "title", "release_date",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        "budget", "revenue", "budget_real", "revenue_real",
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "mean_rating",
    )


def movie_report_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A wide table of all movies for dashboards and models, written whole before it is read."""
    s = StagedInputs(spark, source_dir)
    return staging.write_staging(wide_movies(s.movies, s.named_bridge(), s.cpi, s.kept_per_movie()), "movie_report")


def success_factors(movies: DataFrame, named_bridge: DataFrame, metadata: DataFrame) -> DataFrame:
    """Share of movies that earn more than their budget, per genre, company, country and language.

    Only movies with a budget and revenue count, once per level. ``lift``
    compares a level's share with that of all these movies.
    """
    earning = movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "movie_id", "original_language", (F.col("revenue") > F.col("budget")).alias("success")
    )
    overall = earning.agg(F.avg(F.col("success").cast("int"))).first()[0]

    def named(column: str, factor: str) -> DataFrame:
        rows = metadata.select(parse_integer("id").alias("movie_id"), F.explode(literal_records(column)).alias("_r"))
        return rows.select("movie_id", F.lit(factor).alias("factor"), F.col("_r.name").alias("level"))

    levels = [
        named_bridge.select("movie_id", F.lit("genre").alias("factor"), F.col("genre_name").alias("level")),
        named("production_companies", "company"),
        named("production_countries", "country"),
        earning.select("movie_id", F.lit("language").alias("factor"), F.col("original_language").alias("level")),
    ]
    rows = reduce(DataFrame.unionByName, levels).dropna().distinct().join(earning.select("movie_id", "success"), "movie_id")
    counted = rows.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("movie_count"), F.count_if("success").alias("success_count")
    )
    share = F.col("success_count") / F.col("movie_count")
    return counted.withColumn("success_share", share).withColumn(
        "lift", F.try_divide("success_share", F.lit(overall).cast("double"))
    )


def movie_success_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """What goes with a movie's success: genres, companies, countries and languages."""
    s = StagedInputs(spark, source_dir)
    return success_factors(s.movies, s.named_bridge(), s.metadata_raw)


def opening_rivals(movies: DataFrame, bridge: DataFrame, days: int = 14) -> DataFrame:
    """Rivals of each movie: other movies released within ``days`` that share a genre with it.

    Returns ``(movie_id, rival_count, rival_budget)`` for movies with a release date and
    a genre. Movies of one day with the same genres are counted together first, and
    days are compared by those sets of genres, so no pair of movies is ever made.
    """
    genres = bridge.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_id")).alias("genres"))
    placed = movies.join(genres, "movie_id").filter("release_date IS NOT NULL")
    budget = F.coalesce("budget", F.lit(0))
    openings = placed.groupBy("release_date", "genres").agg(F.count(F.lit(1)).alias("count"), F.sum(budget).alias("budget"))
    near = openings.select(
        F.explode(F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days))).alias("release_date"),
        F.col("genres").alias("theirs"), "count", "budget",
    )
    rivals = (
        openings.select("release_date", "genres")
        .join(near, "release_date")
        .filter(F.arrays_overlap("genres", "theirs"))
        .groupBy("release_date", "genres")
        .agg(F.sum("count").alias("count"), F.sum("budget").alias("total"))
    )
    return placed.join(rivals, ["release_date", "genres"]).select(
        "movie_id", (F.col("count") - 1).alias("rival_count"), (F.col("total") - budget).alias("rival_budget")
    )


def release_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many similar movies opened around each movie that has a budget and revenue, and what it earned on its budget."""
    s = StagedInputs(spark, source_dir)
    earning = s.movies.filter("budget > 0 AND revenue > 0")
    return earning.join(opening_rivals(s.movies, s.bridge), "movie_id", "left").select(
        "movie_id",
        F.coalesce("rival_count", F.lit(0)).alias("rival_count"),
        F.coalesce("rival_budget", F.lit(0)).alias("rival_budget"),
        (F.col("revenue") / F.col("budget")).alias("revenue_to_budget"),
    )


# --------------------------------------------------------------------------- the same rules in SQL

DUPLICATE_MOVIE_IDS_SQL = r"""
WITH RECURSIVE ids AS (
  SELECT DISTINCT TRY_CAST(id AS INTEGER) AS movie_id, imdb_id
  FROM (SELECT id, imdb_id FROM movies_metadata UNION ALL SELECT id, imdb_id FROM metadata_updates)
  WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS INTEGER) IS NOT NULL AND regexp_full_match(imdb_id, 'tt[0-9]+')),
link AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM ids a JOIN ids b USING (imdb_id) WHERE a.movie_id <> b.movie_id),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b)
SELECT a AS movie_id, min(b) AS canonical_id, count(DISTINCT b) AS id_count FROM reach GROUP BY a"""

DUPLICATE_MOVIE_REPAIR_SQL = f"""
WITH canonical AS ({DUPLICATE_MOVIE_IDS_SQL}),
events AS (SELECT userId, coalesce(canonical_id, movieId) AS movieId, rating, "timestamp"
           FROM (SELECT * FROM ratings UNION ALL SELECT * FROM rating_updates) r LEFT JOIN canonical c ON c.movie_id = r.movieId),
{staging.ratings_fact_ctes("events", "fact")}
SELECT user_id, movie_id, rating FROM fact"""

MOVIE_REPORT_TABLE_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()}, {staging.genre_ctes()}, {staging.cpi_ctes()},
named AS (SELECT b.movie_id, list_sort(list(DISTINCT g.genre_name)) AS genres
          FROM bridge b JOIN genres g USING (genre_id) GROUP BY 1),
stats AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM kept GROUP BY 1),
base AS (SELECT arg_max(consumer_price_index, date_cd) AS base FROM cpi WHERE consumer_price_index IS NOT NULL)
SELECT m.movie_id, m.title, m.release_date, coalesce(n.genres, []) AS genres, m.budget, m.revenue,
       CASE WHEN m.budget > 0 THEN CAST(m.budget AS DOUBLE) * base / CAST(consumer_price_index AS DOUBLE) END AS budget_real,
       CASE WHEN m.budget > 0 AND m.revenue > 0
            THEN CAST(m.revenue AS DOUBLE) * base / CAST(consumer_price_index AS DOUBLE) END AS revenue_real,
       coalesce(s.rating_count, 0) AS rating_count, s.mean_rating
FROM movies m CROSS JOIN base
LEFT JOIN cpi c ON c.date_cd = CAST(date_trunc('month', m.release_date) AS DATE)
LEFT JOIN named n ON n.movie_id = m.movie_id LEFT JOIN stats s ON s.movie_id = m.movie_id"""

RELEASE_COMPETITION_SQL = f"""
WITH {staging.movies_ctes()}, {staging.genre_ctes()},
rivals AS (SELECT DISTINCT a.movie_id, r.movie_id AS rival, r.budget
           FROM movies a JOIN bridge ga ON ga.movie_id = a.movie_id JOIN bridge gr ON gr.genre_id = ga.genre_id
           JOIN movies r ON r.movie_id = gr.movie_id AND r.movie_id <> a.movie_id AND abs(r.release_date - a.release_date) <= 14
           WHERE a.budget > 0 AND a.revenue > 0)
SELECT m.movie_id, count(rival) AS rival_count, CAST(coalesce(sum(r.budget), 0) AS BIGINT) AS rival_budget,
       any_value(m.revenue / m.budget) AS revenue_to_budget
FROM movies m LEFT JOIN rivals r USING (movie_id) WHERE m.budget > 0 AND m.revenue > 0 GROUP BY 1"""
