"""Reports over the staged warehouse tables.

Each report has a DataFrame-level function (inputs are staged frames) and a
job ``name(spark, source_dir)`` that stages the exports of ``source_dir`` and
runs it.

Scale notes. Ratings are the only input that grows. Every report aggregates
fact rows before they meet a dimension where it can (per movie, or per movie
and year), so the hot movie becomes one partial row per task instead of a
skewed join partition. Where fact rows must meet the genre bridge row by row
(per-user genre reports) the bridge goes through
:func:`reelhouse.operators.joins.join_dimension`, which broadcasts it only
after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import epoch_seconds_to_timestamp, rating_instant, utc_date
from reelhouse.functions.parsing import literal_record
from reelhouse.operators.graph import component_sizes
from reelhouse.operators.joins import join_dimension
from reelhouse.operators.similarity import cosine_similarity
from reelhouse.plans import staging
from reelhouse.plans.inputs import StagedInputs


def _rated_year(kept: DataFrame) -> DataFrame:
    """Kept pairs dated by their latest timestamp, inside the rating years."""
    return kept.withColumn("_at", rating_instant("timestamp")).filter(F.col("_at").isNotNull()).withColumn(
        "rating_year", F.year(utc_date("_at"))
    )


# --------------------------------------------------------------------------- catalogue reports


def count_releases_by_genre_year(movies: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct movies per (genre_name, release_year); ids with equal names merge."""
    dated = movies.select("movie_id", F.year("release_date").alias("release_year"))
    named = bridge.join(genres, "genre_id").select("movie_id", "genre_name")
    return (
        named.join(dated, "movie_id")
        .select("genre_name", "release_year", "movie_id")
        .distinct()
        .groupBy("genre_name", "release_year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def genre_year_release_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many movies were released in each genre each year."""
    s = StagedInputs(spark, source_dir)
    return count_releases_by_genre_year(s.movies, s.bridge, s.genres)


def language_report(movies: DataFrame) -> DataFrame:
    rated = F.col("vote_count") >= 10
    return movies.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count_if(rated).alias("rated_count"),
        F.avg(F.when(rated, F.col("vote_average"))).alias("mean_vote"),
        F.sum("revenue").alias("total_revenue"),
        F.count_if(F.col("revenue") > 0).alias("earning_count"),
    )


def language_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie count, audience score and revenue per original language."""
    return language_report(StagedInputs(spark, source_dir).movies)


def seasonality_report(movies: DataFrame) -> DataFrame:
    earning = F.col("revenue") > 0
    return movies.groupBy(F.month("release_date").alias("release_month")).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.count_if(earning).alias("earning_count"),
        F.avg(F.when(earning, F.col("revenue"))).alias("mean_revenue"),
        F.avg(F.when(F.col("vote_count") >= 10, F.col("vote_average"))).alias("mean_vote"),
    )


def release_month_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie count, revenue and audience score by calendar month of release."""
    return seasonality_report(StagedInputs(spark, source_dir).movies)


def return_on_budget_report(movies: DataFrame, bridge: DataFrame, genres: DataFrame) -> DataFrame:
    earning = movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0))
    named = bridge.join(genres, "genre_id").select("movie_id", "genre_name").distinct()
    rows = named.join(earning.select("movie_id", "budget", "revenue"), "movie_id")
    return rows.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue").cast("double") / F.sum("budget").cast("double")).alias("revenue_to_budget"),
        F.median(F.col("revenue").cast("double") / F.col("budget").cast("double")).alias("median_multiple"),
    )


def genre_return_on_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against budget per genre, in total and as the median multiple."""
    s = StagedInputs(spark, source_dir)
    return return_on_budget_report(s.movies, s.bridge, s.genres)


def collection_report(metadata: DataFrame) -> DataFrame:
    """Per collection named in the surviving metadata rows: size, revenue, score, span."""
    coll = _collection_rows(metadata)
    return coll.groupBy(F.col("_c.id").alias("collection_id")).agg(
        F.min("_c.name").alias("collection_name"),
        F.count(F.lit(1)).alias("movie_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("vote_average").alias("mean_vote"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )


def _collection_rows(metadata: DataFrame) -> DataFrame:
    """Surviving movie rows that name a collection, with the parsed record in ``_c``."""
    movies = staging.movie_dimension(metadata, carry=("belongs_to_collection",))
    return movies.withColumn("_c", literal_record("belongs_to_collection")).filter(F.col("_c.id").isNotNull())


def collection_members(metadata: DataFrame) -> DataFrame:
    """``(movie_id, collection_id, collection_name)`` of the surviving metadata rows."""
    coll = _collection_rows(metadata)
    return coll.select("movie_id", F.col("_c.id").alias("collection_id"), F.col("_c.name").alias("collection_name"))


def collection_rating_report(kept: DataFrame, members: DataFrame) -> DataFrame:
    """Valid-rating count and mean per collection, from per-movie partial sums."""
    per_movie = kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    joined = members.join(per_movie, "movie_id")
    return joined.groupBy("collection_id").agg(
        F.min("collection_name").alias("collection_name"),
        F.count(F.lit(1)).alias("rated_movies"),
        F.sum("_n").alias("rating_count"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
    )


def collection_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ratings of each movie collection: rated movies, rating count and mean."""
    s = StagedInputs(spark, source_dir)
    return collection_rating_report(s.kept, collection_members(s.metadata_raw))


def collection_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, revenue, audience score and release span of each movie collection."""
    return collection_report(StagedInputs(spark, source_dir).metadata_raw)


def inflation_report(movies: DataFrame, cpi: DataFrame) -> DataFrame:
    """Budgets and revenues restated in index terms of the latest valued month."""
    latest = cpi.filter(F.col("consumer_price_index").isNotNull()).agg(
        F.max_by("consumer_price_index", "date_cd").alias("base")
    )
    base_row = latest.first()
    base = None if base_row is None else base_row["base"]
    base_col = F.lit(base).cast("float").cast("double")
    at_release = cpi.select(
        F.col("date_cd").alias("_month"), F.col("consumer_price_index").alias("cpi_at_release")
    )
    funded = movies.filter(F.col("budget") > 0).withColumn("_month", F.trunc("release_date", "month"))
    joined = join_dimension(funded, at_release, "_month", "left")
    at = F.col("cpi_at_release").cast("double")
    return joined.select(
        "movie_id",
        "release_date",
        "budget",
        "cpi_at_release",
        F.try_divide(F.col("budget").cast("double") * base_col, at).alias("budget_real"),
        F.when(F.col("revenue") > 0, F.try_divide(F.col("revenue").cast("double") * base_col, at)).alias("revenue_real"),
    )


def inflation_adjusted_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budgets and revenues of movies restated in price-index terms of the latest month."""
    s = StagedInputs(spark, source_dir)
    return inflation_report(s.movies, s.cpi)


def month_over_month(cpi: DataFrame) -> DataFrame:
    prev = cpi.select(F.col("date_cd").alias("_prev_date"), F.col("consumer_price_index").alias("prev_value"))
    out = cpi.withColumn("_prev_date", F.add_months("date_cd", -1)).join(prev, "_prev_date", "left")
    cur = F.col("consumer_price_index").cast("double")
    before = F.col("prev_value").cast("double")
    return out.select(
        "date_cd",
        "consumer_price_index",
        "prev_value",
        F.try_divide(F.lit(100.0) * (cur - before), before).alias("pct_change"),
    )


def cpi_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of the admission-price index."""
    return month_over_month(StagedInputs(spark, source_dir).cpi)


def cooccurrence_report(movies: DataFrame, bridge: DataFrame) -> DataFrame:
    """Movies per pair of genre ids (a < b) attached to the same movie.

    Movies are first grouped by their exact genre combination, so pairs are
    expanded once per distinct combination (bounded by the genre vocabulary),
    not once per movie.
    """
    linked = bridge.join(movies.select("movie_id"), "movie_id", "left_semi")
    combos = (
        linked.groupBy("movie_id")
        .agg(F.array_sort(F.collect_set("genre_id")).alias("genre_set"))
        .groupBy("genre_set")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    a = combos.select("genre_set", "movies", F.posexplode("genre_set").alias("ia", "genre_id_a"))
    pairs = a.select(
        "movies",
        "genre_id_a",
        F.explode(F.slice("genre_set", F.col("ia") + 2, F.size("genre_set"))).alias("genre_id_b"),
    )
    return pairs.groupBy("genre_id_a", "genre_id_b").agg(F.sum("movies").alias("movie_count"))


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each pair of genres is attached to the same movie."""
    s = StagedInputs(spark, source_dir)
    return cooccurrence_report(s.movies, s.bridge)


def orphan_pairs(bridge: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    orphans = bridge.join(movies.select("movie_id"), "movie_id", "left_anti")
    known = genres.select("genre_id", F.lit(True).alias("genre_known"))
    return orphans.join(known, "genre_id", "left").select(
        "movie_id", "genre_id", F.coalesce("genre_known", F.lit(False)).alias("genre_known")
    )


def orphan_bridge_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge pairs naming a movie missing from the movie dimension."""
    s = StagedInputs(spark, source_dir)
    return orphan_pairs(s.bridge, s.movies, s.genres)


# --------------------------------------------------------------------------- rating reports


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie count, mean, minimum and maximum of valid ratings."""
    s = StagedInputs(spark, source_dir)
    stats = s.kept_per_movie()
    return s.with_movie_title(stats).select(
        "movie_id", "title", "rating_count", "mean_rating", "min_rating", "max_rating"
    )


def user_activity_report(kept: DataFrame, bridge: DataFrame) -> DataFrame:
    per_user = kept.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(F.col("rating") == 5.0) / F.count(F.lit(1))).alias("share_five"),
    )
    rated = kept.select("user_id", "movie_id")
    genres_per_user = (
        join_dimension(rated, bridge.select("movie_id", "genre_id"), "movie_id")
        .select("user_id", "genre_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("distinct_genres"))
    )
    return per_user.join(genres_per_user, "user_id", "left").select(
        "user_id",
        "rating_count",
        "mean_rating",
        F.coalesce("distinct_genres", F.lit(0)).cast("bigint").alias("distinct_genres"),
        "share_five",
    )


def user_activity_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user rating count, mean, breadth of genres rated and share of top marks."""
    s = StagedInputs(spark, source_dir)
    return user_activity_report(s.kept, s.bridge)


def top_movies_report(per_movie: DataFrame, movies: DataFrame, named_bridge: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    qualifying = per_movie.filter(F.col("rating_count") >= min_ratings).join(
        movies.select("movie_id", "title"), "movie_id"
    )
    ranked = qualifying.join(named_bridge, "movie_id")
    w = Window.partitionBy("genre_name").orderBy(F.desc("mean_rating"), F.desc("rating_count"), F.asc("movie_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("genre_name", "rank", "movie_id", "title", "rating_count", "mean_rating")
    )


def top_movies_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-rated movies in each genre among movies with 50+ valid ratings."""
    s = StagedInputs(spark, source_dir)
    return top_movies_report(s.kept_per_movie(), s.movies, s.named_bridge())


def genre_year_report(kept: DataFrame, named_bridge: DataFrame) -> DataFrame:
    per_movie_year = _rated_year(kept).groupBy("movie_id", "rating_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    joined = per_movie_year.join(named_bridge, "movie_id")
    return joined.groupBy("genre_name", "rating_year").agg(
        F.sum("_n").alias("rating_count"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")
    )


def genre_rating_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and rating count per genre and calendar year of rating."""
    s = StagedInputs(spark, source_dir)
    return genre_year_report(s.kept, s.named_bridge())


def histogram(kept: DataFrame) -> DataFrame:
    counts = kept.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
    return counts.select(
        "rating", "rating_count", (F.col("rating_count") / F.sum("rating_count").over(Window.partitionBy())).alias("share")
    )


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of the valid ratings over the star values."""
    return histogram(StagedInputs(spark, source_dir).kept)


def monthly_volume(ratings: DataFrame) -> DataFrame:
    at = rating_instant("timestamp")
    events = ratings.filter(staging.valid_rating("rating")).withColumn("_at", at).filter(F.col("_at").isNotNull())
    return events.groupBy(F.trunc(utc_date("_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("userId").alias("user_count"),
        F.count_distinct("movieId").alias("movie_count"),
        F.avg("rating").alias("mean_rating"),
    )


def monthly_rating_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rating events, distinct users and movies, and mean rating."""
    return monthly_volume(StagedInputs(spark, source_dir).ratings_raw)


def movies_without_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies in the dimension that no valid rating names."""
    s = StagedInputs(spark, source_dir)
    rated = s.kept.select("movie_id").distinct()
    return s.movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "vote_count")


def ratings_unknown_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ratings per movie id missing from the movie dimension."""
    s = StagedInputs(spark, source_dir)
    counts = s.kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    unknown = counts.join(s.movie_ids(), "movie_id", "left_anti")
    raw = s.raw_movie_ids.withColumn("in_raw_metadata", F.lit(True))
    return unknown.join(raw, "movie_id", "left").select(
        "movie_id", "rating_count", F.coalesce("in_raw_metadata", F.lit(False)).alias("in_raw_metadata")
    )


def favourite_genres(kept: DataFrame, bridge: DataFrame, genres: DataFrame, min_ratings: int = 3) -> DataFrame:
    rated = kept.select("user_id", "movie_id", "rating")
    per_genre = (
        join_dimension(rated, bridge.select("movie_id", "genre_id"), "movie_id")
        .groupBy("user_id", "genre_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("mean_rating"))
        .filter(F.col("rating_count") >= min_ratings)
    )
    best = per_genre.groupBy("user_id").agg(
        F.max(F.struct("mean_rating", "rating_count", (-F.col("genre_id").cast("bigint")).alias("_neg_id"), "genre_id")).alias("_b")
    )
    picked = best.select("user_id", "_b.genre_id", "_b.rating_count", "_b.mean_rating")
    return join_dimension(picked, genres, "genre_id", "left").select(
        "user_id", "genre_id", "genre_name", "rating_count", "mean_rating"
    )


def user_genre_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's favourite genre among genres rated at least three times."""
    s = StagedInputs(spark, source_dir)
    return favourite_genres(s.kept, s.bridge, s.genres)


def hot_movies(kept: DataFrame, k: int = 20) -> DataFrame:
    counts = kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    total = kept.count()
    top = counts.orderBy(F.desc("rating_count"), F.asc("movie_id")).limit(k)
    w = Window.orderBy(F.desc("rating_count"), F.asc("movie_id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "movie_id",
        "rating_count",
        (F.col("rating_count") / F.lit(float(total) if total else None)).alias("share"),
    )


def hot_movie_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most-rated movies and their share of all valid ratings."""
    return hot_movies(StagedInputs(spark, source_dir).kept)


def release_age_report(kept: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie_year = _rated_year(kept).groupBy("movie_id", "rating_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    released = movies.select("movie_id", F.year("release_date").alias("_ry"))
    aged = per_movie_year.join(released, "movie_id").withColumn("age_years", F.col("rating_year") - F.col("_ry"))
    return aged.groupBy("age_years").agg(
        F.sum("_n").alias("rating_count"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")
    )


def ratings_by_release_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean rating by years between release and rating."""
    s = StagedInputs(spark, source_dir)
    return release_age_report(s.kept, s.movies)


def velocity_report(kept: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: valid ratings dated in its first 30 days after release and in
    the following 365 days, and the first month's share of both."""
    dated = kept.withColumn("_at", rating_instant("timestamp")).filter(F.col("_at").isNotNull())
    per_day = dated.groupBy("movie_id", utc_date("_at").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_day.join(movies.select("movie_id", "release_date"), "movie_id")
    age = F.datediff("_day", "release_date")
    early = F.sum(F.when(age.between(0, 29), F.col("_n")).otherwise(0))
    later = F.sum(F.when(age.between(30, 394), F.col("_n")).otherwise(0))
    out = joined.groupBy("movie_id").agg(early.alias("first_month"), later.alias("following_year"))
    out = out.filter((F.col("first_month") + F.col("following_year")) > 0)
    return out.withColumn(
        "first_month_share", F.col("first_month") / (F.col("first_month") + F.col("following_year"))
    )


def rating_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How quickly each movie's audience arrives after release."""
    s = StagedInputs(spark, source_dir)
    return velocity_report(s.kept, s.movies)


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users grouped by the calendar month (UTC) of their first valid rating,
    with how many rated again exactly 3, 6 and 12 months later."""
    valid = ratings.filter(staging.valid_rating("rating")).withColumn("_at", rating_instant("timestamp"))
    active = valid.filter(F.col("_at").isNotNull()).select(
        "userId", F.trunc(utc_date("_at"), "month").alias("_month")
    ).distinct()
    first = active.groupBy("userId").agg(F.min("_month").alias("cohort_month"))
    lagged = active.join(first, "userId").withColumn("_lag", F.months_between("_month", "cohort_month").cast("int"))
    per_user = lagged.groupBy("userId", "cohort_month").agg(
        *[F.max((F.col("_lag") == k).cast("int")).alias(f"_r{k}") for k in (3, 6, 12)]
    )
    out = per_user.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(f"_r{k}").alias(f"retained_{k}") for k in (3, 6, 12)]
    )
    return out.select(
        "cohort_month", "users",
        *[F.col(f"retained_{k}").cast("bigint").alias(f"retained_{k}") for k in (3, 6, 12)],
        *[(F.col(f"retained_{k}") / F.col("users")).alias(f"share_{k}") for k in (3, 6, 12)],
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly user cohorts and the share still rating 3, 6 and 12 months on."""
    return cohort_retention(StagedInputs(spark, source_dir).ratings_raw)


def weekly_retention(ratings: DataFrame) -> DataFrame:
    """Users grouped by the ISO week (UTC, named by its Monday) of their first
    valid rating, with how many rated in each later week.

    A user's weeks are few however many ratings they gave, so they are gathered
    in one aggregation and no join is needed.
    """
    week = F.date_trunc("week", utc_date(rating_instant("timestamp"))).cast("date")
    dated = ratings.filter(staging.valid_rating("rating")).select("userId", week.alias("_week")).dropna()
    weeks = dated.groupBy("userId").agg(F.collect_set("_week").alias("_weeks"))
    active = weeks.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week"))
    after = F.expr("datediff(_week, cohort_week) div 7").cast("int")
    counted = active.groupBy("cohort_week", after.alias("weeks_after")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counted.select("cohort_week", "weeks_after", size.alias("cohort_size"), "active_users").withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def user_cohort_retention_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly user cohorts and the share rating again in each week after."""
    return weekly_retention(StagedInputs(spark, source_dir).ratings_raw)


def first_last(ratings: DataFrame) -> DataFrame:
    events = ratings.withColumn("_at", rating_instant("timestamp")).filter(F.col("_at").isNotNull())
    per_user = events.groupBy("userId").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("_at").alias("first_rated"),
        F.max("_at").alias("last_rated"),
    )
    span = F.floor((F.unix_seconds("last_rated") - F.unix_seconds("first_rated")) / 86400).cast("int")
    return per_user.withColumn("span_days", span)


def user_first_last_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: rating events, first and last rating time, and the span in days."""
    return first_last(StagedInputs(spark, source_dir).ratings_raw)


def epoch_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ratings row with its epoch-seconds time as a zone-independent timestamp."""
    raw = StagedInputs(spark, source_dir).ratings_raw
    return raw.select("userId", "movieId", "timestamp", epoch_seconds_to_timestamp("timestamp").alias("rated_at"))



def movie_similarity_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine similarity of movie pairs over their common raters (20 or more)."""
    kept = StagedInputs(spark, source_dir).kept
    return cosine_similarity(kept.select("user_id", "movie_id", "rating"), min_co_raters=20)


def user_movie_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of users and movies linked by valid ratings, with sizes."""
    kept = StagedInputs(spark, source_dir).kept
    return component_sizes(kept.select("user_id", "movie_id"))


# --------------------------------------------------------------------------- the same rules in SQL
# Each report stated in DuckDB SQL over the raw export views; tests compare
# the Spark job with it.


def _utc_date_sql(ts: str) -> str:
    """UTC calendar date of epoch seconds, null outside years 1..9999."""
    return (
        f"(CASE WHEN {ts} BETWEEN -62135596800 AND 253402300799 "
        f"THEN DATE '1970-01-01' + CAST(floor({ts} / 86400.0) AS INTEGER) END)"
    )


_NAMED_BRIDGE = "named AS (SELECT DISTINCT b.movie_id, g.genre_name FROM bridge b JOIN genres g USING (genre_id))"

GENRE_YEAR_RELEASE_COUNTS_SQL = f"""
WITH {staging.movies_ctes()}, {staging.genre_ctes()}, {_NAMED_BRIDGE}
SELECT n.genre_name, CAST(year(m.release_date) AS INTEGER) AS release_year, count(DISTINCT m.movie_id) AS movie_count
FROM named n JOIN movies m USING (movie_id) GROUP BY 1, 2"""

MOVIE_RATING_STATS_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()}
SELECT k.movie_id, m.title, count(*) AS rating_count, avg(k.rating) AS mean_rating,
       min(k.rating) AS min_rating, max(k.rating) AS max_rating
FROM kept k LEFT JOIN movies m ON m.movie_id = k.movie_id GROUP BY k.movie_id, m.title"""

USER_ACTIVITY_STATS_SQL = f"""
WITH {staging.kept_ctes()}, {staging.genre_ctes()},
ug AS (SELECT k.user_id, count(DISTINCT b.genre_id) AS distinct_genres
       FROM kept k JOIN bridge b ON b.movie_id = k.movie_id GROUP BY 1),
u AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating,
             CAST(count(*) FILTER (WHERE rating = 5.0) AS DOUBLE) / count(*) AS share_five FROM kept GROUP BY 1)
SELECT u.user_id, u.rating_count, u.mean_rating, coalesce(ug.distinct_genres, 0) AS distinct_genres, u.share_five
FROM u LEFT JOIN ug ON ug.user_id = u.user_id"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()}, {staging.genre_ctes()}, {_NAMED_BRIDGE},
pm AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM kept GROUP BY 1 HAVING count(*) >= 50),
q AS (SELECT n.genre_name, pm.movie_id, m.title, pm.rating_count, pm.mean_rating
      FROM pm JOIN movies m ON m.movie_id = pm.movie_id JOIN named n ON n.movie_id = pm.movie_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY genre_name
                                        ORDER BY mean_rating DESC, rating_count DESC, movie_id) AS INTEGER) AS rank FROM q)
SELECT genre_name, rank, movie_id, title, rating_count, mean_rating FROM r WHERE rank <= 10"""

GENRE_RATING_BY_YEAR_SQL = f"""
WITH {staging.kept_ctes()}, {staging.genre_ctes()}, {_NAMED_BRIDGE},
dated AS (SELECT movie_id, rating, year({_utc_date_sql('ts')}) AS y FROM kept)
SELECT n.genre_name, CAST(d.y AS INTEGER) AS rating_year, count(*) AS rating_count, avg(d.rating) AS mean_rating
FROM dated d JOIN named n ON n.movie_id = d.movie_id WHERE d.y BETWEEN 1995 AND 2019 GROUP BY 1, 2"""

INFLATION_ADJUSTED_BUDGET_SQL = f"""
WITH {staging.movies_ctes()}, {staging.cpi_ctes()},
base AS (SELECT arg_max(consumer_price_index, date_cd) AS base FROM cpi WHERE consumer_price_index IS NOT NULL)
SELECT m.movie_id, m.release_date, m.budget, c.consumer_price_index AS cpi_at_release,
       CAST(m.budget AS DOUBLE) * CAST(base.base AS DOUBLE) / CAST(c.consumer_price_index AS DOUBLE) AS budget_real,
       CASE WHEN m.revenue > 0
            THEN CAST(m.revenue AS DOUBLE) * CAST(base.base AS DOUBLE) / CAST(c.consumer_price_index AS DOUBLE) END
         AS revenue_real
FROM movies m CROSS JOIN base
LEFT JOIN cpi c ON c.date_cd = CAST(date_trunc('month', m.release_date) AS DATE)
WHERE m.budget > 0"""

GENRE_RETURN_ON_BUDGET_SQL = f"""
WITH {staging.movies_ctes()}, {staging.genre_ctes()}, {_NAMED_BRIDGE},
e AS (SELECT n.genre_name, m.budget, m.revenue FROM named n JOIN movies m ON m.movie_id = n.movie_id
      WHERE m.budget > 0 AND m.revenue > 0)
SELECT genre_name, count(*) AS movie_count, CAST(sum(budget) AS BIGINT) AS total_budget,
       CAST(sum(revenue) AS BIGINT) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / CAST(sum(budget) AS DOUBLE) AS revenue_to_budget,
       median(CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE)) AS median_multiple
FROM e GROUP BY 1"""

LANGUAGE_SUCCESS_SQL = f"""
WITH {staging.movies_ctes()}
SELECT original_language, count(*) AS movie_count, count(*) FILTER (WHERE vote_count >= 10) AS rated_count,
       avg(CAST(vote_average AS DOUBLE)) FILTER (WHERE vote_count >= 10) AS mean_vote,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, count(*) FILTER (WHERE revenue > 0) AS earning_count
FROM movies GROUP BY 1"""

_COLL_ID = staging._sql_text(r"""['"]id['"]\s*:\s*(-?[0-9]+)\s*[,}]""")
_COLL_NAME_SQ = staging._sql_text(r"""['"]name['"]\s*:\s*'([^']*)'""")
_COLL_NAME_DQ = staging._sql_text(r'''['"]name['"]\s*:\s*"([^"]*)"''')

COLLECTION_REVENUE_SQL = f"""
WITH {staging.movies_ctes()},
c AS (SELECT TRY_CAST(regexp_extract(belongs_to_collection, '{_COLL_ID}', 1) AS INTEGER) AS collection_id,
             CASE WHEN regexp_matches(belongs_to_collection, '{_COLL_NAME_SQ}')
                  THEN regexp_extract(belongs_to_collection, '{_COLL_NAME_SQ}', 1)
                  WHEN regexp_matches(belongs_to_collection, '{_COLL_NAME_DQ}')
                  THEN regexp_extract(belongs_to_collection, '{_COLL_NAME_DQ}', 1) END AS collection_name,
             revenue, vote_average, release_date
      FROM movies_raw
      WHERE regexp_full_match(belongs_to_collection, '\\s*\\{{.*\\}}\\s*')
        AND regexp_matches(belongs_to_collection, '{_COLL_ID}'))
SELECT collection_id, min(collection_name) AS collection_name, count(*) AS movie_count,
       CAST(sum(revenue) AS BIGINT) AS total_revenue, avg(CAST(vote_average AS DOUBLE)) AS mean_vote,
       min(release_date) AS first_release, max(release_date) AS last_release
FROM c WHERE collection_id IS NOT NULL GROUP BY 1"""

COLLECTION_RATING_STATS_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()},
c AS (SELECT movie_id,
             TRY_CAST(regexp_extract(belongs_to_collection, '{_COLL_ID}', 1) AS INTEGER) AS collection_id,
             CASE WHEN regexp_matches(belongs_to_collection, '{_COLL_NAME_SQ}')
                  THEN regexp_extract(belongs_to_collection, '{_COLL_NAME_SQ}', 1)
                  WHEN regexp_matches(belongs_to_collection, '{_COLL_NAME_DQ}')
                  THEN regexp_extract(belongs_to_collection, '{_COLL_NAME_DQ}', 1) END AS collection_name
      FROM movies_raw
      WHERE regexp_full_match(belongs_to_collection, '\\s*\\{{.*\\}}\\s*')
        AND regexp_matches(belongs_to_collection, '{_COLL_ID}')),
pm AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM kept GROUP BY 1)
SELECT c.collection_id, min(c.collection_name) AS collection_name, count(*) AS rated_movies,
       CAST(sum(pm.n) AS BIGINT) AS rating_count, sum(pm.s) / sum(pm.n) AS mean_rating
FROM c JOIN pm ON pm.movie_id = c.movie_id WHERE c.collection_id IS NOT NULL GROUP BY 1"""

RELEASE_MONTH_SEASONALITY_SQL = f"""
WITH {staging.movies_ctes()}
SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(*) AS movie_count,
       count(*) FILTER (WHERE revenue > 0) AS earning_count,
       avg(CAST(revenue AS DOUBLE)) FILTER (WHERE revenue > 0) AS mean_revenue,
       avg(CAST(vote_average AS DOUBLE)) FILTER (WHERE vote_count >= 10) AS mean_vote
FROM movies GROUP BY 1"""

RATING_HISTOGRAM_SQL = f"""
WITH {staging.kept_ctes()}
SELECT rating, count(*) AS rating_count, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM kept GROUP BY rating"""

MONTHLY_RATING_VOLUME_SQL = f"""
WITH ev AS (SELECT userId, movieId, rating, {_utc_date_sql('"timestamp"')} AS d FROM ratings
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS rating_count, count(DISTINCT userId) AS user_count,
       count(DISTINCT movieId) AS movie_count, avg(rating) AS mean_rating
FROM ev WHERE year(d) BETWEEN 1995 AND 2019 GROUP BY 1"""

MOVIES_WITHOUT_RATINGS_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()}
SELECT movie_id, title, vote_count FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.movie_id = m.movie_id)"""

RATINGS_UNKNOWN_MOVIE_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()},
raw_ids AS (SELECT DISTINCT TRY_CAST(id AS INTEGER) AS movie_id FROM movies_metadata
            WHERE regexp_full_match(id, '{staging._INT_RE}'))
SELECT k.movie_id, count(*) AS rating_count,
       EXISTS (SELECT 1 FROM raw_ids r WHERE r.movie_id = k.movie_id) AS in_raw_metadata
FROM kept k WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = k.movie_id) GROUP BY k.movie_id"""

ORPHAN_BRIDGE_PAIRS_SQL = f"""
WITH {staging.movies_ctes()}, {staging.genre_ctes()}
SELECT b.movie_id, b.genre_id, EXISTS (SELECT 1 FROM genres g WHERE g.genre_id = b.genre_id) AS genre_known
FROM bridge b WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = b.movie_id)"""

USER_GENRE_PREFERENCE_SQL = f"""
WITH {staging.kept_ctes()}, {staging.genre_ctes()},
ug AS (SELECT k.user_id, b.genre_id, count(*) AS rating_count, avg(k.rating) AS mean_rating
       FROM kept k JOIN bridge b ON b.movie_id = k.movie_id GROUP BY 1, 2 HAVING count(*) >= 3),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, rating_count DESC, genre_id) AS rn
         FROM ug)
SELECT b.user_id, b.genre_id, g.genre_name, b.rating_count, b.mean_rating
FROM best b LEFT JOIN genres g ON g.genre_id = b.genre_id WHERE rn = 1"""

HOT_MOVIE_SHARE_SQL = f"""
WITH {staging.kept_ctes()},
c AS (SELECT movie_id, count(*) AS rating_count FROM kept GROUP BY 1),
t AS (SELECT count(*) AS n FROM kept)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INTEGER) AS rank, movie_id, rating_count,
       CAST(rating_count AS DOUBLE) / t.n AS share
FROM c CROSS JOIN t ORDER BY rank LIMIT 20"""

CPI_MONTH_OVER_MONTH_SQL = f"""
WITH {staging.cpi_ctes()}
SELECT c.date_cd, c.consumer_price_index, p.consumer_price_index AS prev_value,
       100.0 * (CAST(c.consumer_price_index AS DOUBLE) - CAST(p.consumer_price_index AS DOUBLE))
         / CAST(p.consumer_price_index AS DOUBLE) AS pct_change
FROM cpi c LEFT JOIN cpi p ON p.date_cd = CAST(c.date_cd - INTERVAL 1 MONTH AS DATE)"""

RATINGS_BY_RELEASE_AGE_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()},
dated AS (SELECT movie_id, rating, year({_utc_date_sql('ts')}) AS y FROM kept)
SELECT CAST(d.y - year(m.release_date) AS INTEGER) AS age_years, count(*) AS rating_count, avg(d.rating) AS mean_rating
FROM dated d JOIN movies m ON m.movie_id = d.movie_id WHERE d.y BETWEEN 1995 AND 2019 GROUP BY 1"""

RATING_VELOCITY_SQL = f"""
WITH {staging.kept_ctes()}, {staging.movies_ctes()},
dated AS (SELECT k.movie_id, {_utc_date_sql('k.ts')} AS d, m.release_date FROM kept k JOIN movies m ON m.movie_id = k.movie_id),
aged AS (SELECT movie_id, date_diff('day', release_date, d) AS age FROM dated WHERE year(d) BETWEEN 1995 AND 2019),
out AS (SELECT movie_id, count(*) FILTER (WHERE age BETWEEN 0 AND 29) AS first_month,
               count(*) FILTER (WHERE age BETWEEN 30 AND 394) AS following_year
        FROM aged GROUP BY 1)
SELECT movie_id, first_month, following_year,
       CAST(first_month AS DOUBLE) / (first_month + following_year) AS first_month_share
FROM out WHERE first_month + following_year > 0"""

USER_COHORT_RETENTION_SQL = f"""
WITH ev AS (SELECT userId, {_utc_date_sql('"timestamp"')} AS d FROM ratings
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0),
active AS (SELECT DISTINCT userId, CAST(date_trunc('month', d) AS DATE) AS m FROM ev WHERE year(d) BETWEEN 1995 AND 2019),
first AS (SELECT userId, min(m) AS cohort_month FROM active GROUP BY 1),
lagged AS (SELECT a.userId, f.cohort_month, date_diff('month', f.cohort_month, a.m) AS lag
           FROM active a JOIN first f ON f.userId = a.userId),
per_user AS (SELECT userId, cohort_month, max(CASE WHEN lag = 3 THEN 1 ELSE 0 END) AS r3,
                    max(CASE WHEN lag = 6 THEN 1 ELSE 0 END) AS r6, max(CASE WHEN lag = 12 THEN 1 ELSE 0 END) AS r12
             FROM lagged GROUP BY 1, 2)
SELECT cohort_month, count(*) AS users, CAST(sum(r3) AS BIGINT) AS retained_3, CAST(sum(r6) AS BIGINT) AS retained_6,
       CAST(sum(r12) AS BIGINT) AS retained_12, sum(r3) / count(*) AS share_3, sum(r6) / count(*) AS share_6,
       sum(r12) / count(*) AS share_12
FROM per_user GROUP BY 1"""

USER_COHORT_RETENTION_WEEKLY_SQL = f"""
WITH ev AS (SELECT userId, {_utc_date_sql('"timestamp"')} AS d FROM ratings
            WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0),
active AS (SELECT DISTINCT userId, CAST(date_trunc('week', d) AS DATE) AS w FROM ev WHERE year(d) BETWEEN 1995 AND 2019),
first AS (SELECT userId, min(w) AS cohort_week FROM active WHERE userId IS NOT NULL GROUP BY 1),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, w) // 7 AS INTEGER) AS weeks_after, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN first USING (userId) JOIN size USING (cohort_week) GROUP BY cohort_week, w, cohort_size"""

GENRE_COOCCURRENCE_SQL = f"""
WITH {staging.movies_ctes()}, {staging.genre_ctes()},
lb AS (SELECT b.* FROM bridge b WHERE EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = b.movie_id))
SELECT a.genre_id AS genre_id_a, b.genre_id AS genre_id_b, count(*) AS movie_count
FROM lb a JOIN lb b ON a.movie_id = b.movie_id AND a.genre_id < b.genre_id GROUP BY 1, 2"""

USER_FIRST_LAST_RATING_SQL = f"""
WITH ev AS (SELECT userId, "timestamp" AS ts FROM ratings
            WHERE year({_utc_date_sql('"timestamp"')}) BETWEEN 1995 AND 2019)
SELECT userId, count(*) AS event_count, make_timestamp(min(ts) * 1000000) AS first_rated,
       make_timestamp(max(ts) * 1000000) AS last_rated,
       CAST(floor((max(ts) - min(ts)) / 86400.0) AS INTEGER) AS span_days
FROM ev GROUP BY 1"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT userId, movieId, "timestamp",
       CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN make_timestamp("timestamp" * 1000000) END
         AS rated_at
FROM ratings"""

MOVIE_SIMILARITY_COOCCURRENCE_SQL = f"""
WITH {staging.kept_ctes()}
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS co_raters,
       sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS cosine
FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20"""
