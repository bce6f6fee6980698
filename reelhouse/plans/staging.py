"""The six staging loads: raw exports to fact, dimension and bridge tables.

Each load is a function from the raw DataFrame to the staged DataFrame, plus a
``*_load(spark, source_dir)`` job that reads the export, runs the load, writes
the staging table to a fresh folder and returns it read back.

Scale notes. Every load is a projection followed by one aggregation on its
key (partial aggregation first, then one shuffle). The ratings load groups on
the composite (user, movie) key, which spreads the hot movie and the bulk
account over all reducers. The metadata export is small and parsed in each
load; both it and its dimensions stay small whatever the ratings do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import date_parts
from reelhouse.functions.parsing import (
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    NUMBER_PATTERN,
    RECORD_LIST_PATTERN,
    genre_records,
    parse_integer,
    parse_iso_date,
    parse_number,
    parse_typed,
)
from reelhouse.operators.constraints import ConstraintViolation, enforce_lengths, enforce_not_null, key_violations, pad_text
from reelhouse.operators.dedupe import keep_min_per_key
from reelhouse.schemas import DATE_TABLE, METADATA_TYPED_SCHEMA, MOVIES_TABLE
from reelhouse.session import new_work_dir
from reelhouse.sources.exports import read_export_table

# Ratings whose value lies in this closed range are the valid ("kept") ones.
VALID_RATING_RANGE = (0.5, 5.0)

MOVIE_COLUMNS = [f.name for f in MOVIES_TABLE.schema.fields]


def valid_rating(c="rating"):
    """True for a rating in [0.5, 5.0]; null and NaN are never valid."""
    col = F.col(c) if isinstance(c, str) else c
    lo, hi = VALID_RATING_RANGE
    return col.isNotNull() & ~F.isnan(col) & (col >= lo) & (col <= hi)


# --------------------------------------------------------------------------- ratings


def latest_per_pair(ratings: DataFrame, user: Column, movie: Column) -> DataFrame:
    """The latest row of each pair as ``(user_id, movie_id, rating, timestamp)``, its highest rating on ties.

    Few pairs repeat, so combining rows before the shuffle would only sort them
    twice. Ranges of the key keep a user's rows together: they compress well, and
    numbering them in key order needs no further shuffle.
    """
    pairs = ratings.select(user.alias("user_id"), movie.alias("movie_id"), "timestamp", "rating")
    latest = F.max(F.struct("timestamp", "rating")).alias("_latest")
    return (
        pairs.repartitionByRange("user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(latest)
        .select("user_id", "movie_id", F.col("_latest.rating").alias("rating"), F.col("_latest.timestamp").alias("timestamp"))
    )


def ratings_fact(ratings: DataFrame, check_ids: bool = True) -> DataFrame:
    """One rating per (user_id, movie_id): the row with the latest timestamp.

    A null timestamp ranks below every value; among rows tied on time the
    highest rating wins, with null lowest and NaN highest. Ratings are kept as
    given (null, NaN and out-of-range values included). Raises
    :class:`ConstraintViolation` when a user or movie id is null.
    """
    if check_ids:
        enforce_not_null(ratings, ["userId", "movieId"], "ratings")
    return latest_per_pair(ratings, F.col("userId"), F.col("movieId")).select("user_id", "movie_id", "rating")


def ratings_fact_with_time(ratings: DataFrame) -> DataFrame:
    """Like :func:`ratings_fact` but also returns the chosen row's ``timestamp``.

    Reports read it, so null ids stop the job that meets them instead of being
    searched for in a scan of their own.
    """

    def required(c: str):
        return F.coalesce(c, F.raise_error(F.lit(f"ratings: {c} is null")).cast("int"))

    return latest_per_pair(ratings, required("userId"), required("movieId"))


def kept_ratings(fact: DataFrame) -> DataFrame:
    """The fact pairs whose rating lies in [0.5, 5.0]."""
    return fact.filter(valid_rating("rating"))


# --------------------------------------------------------------------------- metadata


def parse_movie_columns(metadata: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ten movie columns parsed from metadata text (nothing dropped yet).

    ``carry`` names raw columns passed through unchanged after the ten.
    """
    return metadata.select(
        parse_integer("id").alias("movie_id"),
        F.col("adult").alias("is_adult"),
        parse_integer("budget", "bigint").alias("budget"),
        F.col("original_language"),
        F.col("title"),
        parse_number("popularity", "float").alias("popularity"),
        parse_iso_date("release_date").alias("release_date"),
        parse_integer("revenue", "bigint").alias("revenue"),
        parse_integer("vote_count", "int").alias("vote_count"),
        parse_number("vote_average", "float").alias("vote_average"),
        *[F.col(c) for c in carry],
    )


def typed_metadata(metadata: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Everything the tables take from metadata text: the ten movie columns and ``genre_records``.

    A frame that is typed already stays as it is, so that several tables can be
    built from one stored parse.
    """
    if "genre_records" in metadata.columns:
        return metadata
    return parse_movie_columns(metadata.withColumn("genre_records", genre_records("genres")), ("genre_records", *carry))


# Order that decides which complete row survives for a movie id: the highest
# vote_count, then the other columns ascending in output order.
def movie_survivor_order():
    return [
        -F.col("vote_count").cast("bigint"),
        F.col("is_adult"),
        F.col("budget"),
        F.col("original_language"),
        F.col("title"),
        F.col("popularity"),
        F.col("release_date"),
        F.col("revenue"),
        F.col("vote_average"),
    ]


def movie_dimension(metadata: DataFrame, check_lengths: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ten typed columns from complete metadata rows, one row per movie id.

    Rows with any of the ten columns missing (or NaN) are dropped; a zero
    budget or revenue is kept. Of several complete rows for one id the one
    with the highest vote_count survives, ties broken by the other columns
    ascending. Language codes shorter than two characters are padded with
    spaces. Raises :class:`ConstraintViolation` when a kept title exceeds 300
    characters, is_adult 5 or a language 2.

    ``carry`` keeps raw metadata columns of the surviving row next to the ten
    (they only break ties after the ten columns).
    """
    complete = typed_metadata(metadata, carry).dropna(how="any", subset=MOVIE_COLUMNS)
    padded = pad_text(complete, MOVIES_TABLE.pad_to)
    order = movie_survivor_order() + [F.col(c) for c in carry]
    movies = keep_min_per_key(padded, ["movie_id"], order).select(*MOVIE_COLUMNS, *carry)
    if check_lengths:
        enforce_lengths(movies, MOVIES_TABLE.max_lengths, "movies")
    return movies


def genre_pairs(metadata: DataFrame) -> DataFrame:
    """``(movie_id, genre_id, genre_name)`` for every strictly parsed genre record.

    ``movie_id`` is null when the row's id text is not an integer.
    """
    return typed_metadata(metadata).select("movie_id", F.explode("genre_records").alias("_g")).select(
        "movie_id", F.col("_g.id").alias("genre_id"), F.col("_g.name").alias("genre_name")
    )


def genre_dimension(metadata: DataFrame) -> DataFrame:
    """One name per genre id: the smallest by code point among complete records."""
    records = genre_pairs(metadata).select("genre_id", "genre_name").dropna(how="any")
    return records.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))


def movie_genre_bridge(metadata: DataFrame) -> DataFrame:
    """Each distinct (movie_id, genre_id) pair named in the metadata.

    Rows the movie dimension drops still contribute, so a pair may name a
    movie that is not in the dimension.
    """
    return genre_pairs(metadata).select("movie_id", "genre_id").dropna(how="any").distinct()


def complete_rows(metadata: DataFrame) -> DataFrame:
    """Metadata rows whose 24 columns all hold a value of their declared type.

    Null, empty text, NaN and text that does not parse are missing; zero, ``[]``
    and spaces are values.
    """
    present = [parse_typed(f.name, f.dataType).isNotNull() & (F.col(f.name) != "") for f in METADATA_TYPED_SCHEMA.fields]
    return metadata.filter(reduce(lambda a, b: a & b, present))


def date_dimension(metadata: DataFrame, require_complete: bool = False) -> DataFrame:
    """One row per distinct valid release date with its date parts.

    With ``require_complete`` only the dates of :func:`complete_rows` count.
    """
    if require_complete:
        metadata = complete_rows(metadata)
    dates = typed_metadata(metadata).select("release_date").dropna().distinct()
    parts = date_parts("release_date")
    return dates.select("release_date", *[parts[c].alias(c) for c in DATE_TABLE.columns[1:]])


# --------------------------------------------------------------------------- price index


def price_index_series(price_index: DataFrame) -> DataFrame:
    """The admission-price index keyed by a valid first-of-month date.

    Lines without a valid YYYY-MM-DD date are dropped; a value that is not a
    number (such as ``.``) becomes null and the line is kept. Raises
    :class:`ConstraintViolation` when two kept lines share a date.
    """
    series = price_index.select(
        parse_iso_date("DATE").alias("date_cd"),
        parse_number("CUSR0000SS62031", "float").alias("consumer_price_index"),
    ).filter(F.col("date_cd").isNotNull())
    repeated = key_violations(series, ["date_cd"]).limit(5).collect()
    if repeated:
        raise ConstraintViolation([f"cpi date_cd repeated: {', '.join(str(r['date_cd']) for r in repeated)}"])
    return series


# --------------------------------------------------------------------------- jobs


def write_staging(df: DataFrame, label: str) -> DataFrame:
    """Write a staged frame to a fresh folder and return it read back.

    Each call gets a new folder, so a retried run never appends to a previous
    attempt's rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"stage_{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ratings_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged ratings fact from ``ratings``: one rating per user and movie."""
    return write_staging(ratings_fact(read_export_table(spark, source_dir, "ratings")), "ratings")


def movie_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged movie dimension from ``movies_metadata``."""
    return write_staging(movie_dimension(read_export_table(spark, source_dir, "movies_metadata")), "movies")


def genre_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged genre dimension from the genre lists in ``movies_metadata``."""
    return write_staging(genre_dimension(read_export_table(spark, source_dir, "movies_metadata")), "genre")


def movie_genre_bridge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged movie-genre bridge from ``movies_metadata``."""
    return write_staging(movie_genre_bridge(read_export_table(spark, source_dir, "movies_metadata")), "movie_genre")


def date_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged release-date dimension from ``movies_metadata``."""
    return write_staging(date_dimension(read_export_table(spark, source_dir, "movies_metadata")), "date")


def price_index_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged admission-price index from ``price_index``."""
    return write_staging(price_index_series(read_export_table(spark, source_dir, "price_index")), "cpi")


# --------------------------------------------------------------------------- the same rules in SQL
#
# The same load rules stated in DuckDB SQL over the raw export views
# (ratings, rating_updates, movies_metadata, metadata_updates, price_index).
# Tests run them next to the Spark jobs as an independent statement of what
# each load returns. Each constant is a list of CTEs to prefix a query with.


def _sql_text(pattern: str) -> str:
    return pattern.replace("'", "''")


_INT_RE = _sql_text(INTEGER_PATTERN)
_NUM_RE = _sql_text(NUMBER_PATTERN)
_DATE_RE = _sql_text(ISO_DATE_PATTERN)
_LIST_RE = _sql_text(RECORD_LIST_PATTERN)


def ratings_fact_ctes(source: str = "ratings", name: str = "fact") -> str:
    """CTE ``<name>(user_id, movie_id, rating, ts)``: one row per pair of ``source``."""
    return f"""{name} AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT userId AS user_id, movieId AS movie_id, rating, "timestamp" AS ts,
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY "timestamp" DESC NULLS LAST, rating DESC NULLS LAST) AS rn
    FROM {source}) WHERE rn = 1)"""


def kept_ctes(source: str = "ratings") -> str:
    """CTEs ``fact`` and ``kept`` (fact pairs with a rating in [0.5, 5.0])."""
    return ratings_fact_ctes(source) + """,
kept AS (SELECT * FROM fact WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0)"""


def movies_ctes(source: str = "movies_metadata", name: str = "movies") -> str:
    """CTE ``<name>``: the movie dimension of ``source``."""
    return f"""{name}_parsed AS (
  SELECT
    CASE WHEN regexp_full_match(id, '{_INT_RE}') THEN TRY_CAST(id AS INTEGER) END AS movie_id,
    adult AS is_adult,
    CASE WHEN regexp_full_match(budget, '{_INT_RE}') THEN TRY_CAST(budget AS BIGINT) END AS budget,
    original_language,
    title,
    CASE WHEN regexp_full_match(popularity, '{_NUM_RE}') THEN TRY_CAST(popularity AS FLOAT) END AS popularity,
    CASE WHEN regexp_full_match(release_date, '{_DATE_RE}') THEN TRY_CAST(release_date AS DATE) END AS release_date,
    CASE WHEN regexp_full_match(revenue, '{_INT_RE}') THEN TRY_CAST(revenue AS BIGINT) END AS revenue,
    CASE WHEN regexp_full_match(vote_count, '{_INT_RE}') THEN TRY_CAST(vote_count AS INTEGER) END AS vote_count,
    CASE WHEN regexp_full_match(vote_average, '{_NUM_RE}') THEN TRY_CAST(vote_average AS FLOAT) END AS vote_average,
    belongs_to_collection
  FROM {source}),
{name}_ranked AS (
  SELECT movie_id, is_adult, budget,
         CASE WHEN length(original_language) < 2 THEN rpad(original_language, 2, ' ') ELSE original_language END
           AS original_language,
         title, popularity, release_date, revenue, vote_count, vote_average, belongs_to_collection,
         row_number() OVER (PARTITION BY movie_id ORDER BY vote_count DESC, is_adult, budget, original_language,
                            title, popularity, release_date, revenue, vote_average, belongs_to_collection) AS rn
  FROM {name}_parsed
  WHERE movie_id IS NOT NULL AND is_adult IS NOT NULL AND budget IS NOT NULL AND original_language IS NOT NULL
    AND title IS NOT NULL AND popularity IS NOT NULL AND release_date IS NOT NULL AND revenue IS NOT NULL
    AND vote_count IS NOT NULL AND vote_average IS NOT NULL),
{name}_raw AS (SELECT * EXCLUDE (rn) FROM {name}_ranked WHERE rn = 1),
{name} AS (SELECT * EXCLUDE (belongs_to_collection) FROM {name}_raw)"""


def genre_ctes(source: str = "movies_metadata", prefix: str = "") -> str:
    """CTEs ``<prefix>genre_records``, ``<prefix>genres`` and ``<prefix>bridge`` of ``source``."""
    sq = r"""'([^']*)'"""
    dq = r'''"([^"]*)"'''
    name_sq = _sql_text(r"""['"]name['"]\s*:\s*""" + sq)
    name_dq = _sql_text(r"""['"]name['"]\s*:\s*""" + dq)
    id_re = _sql_text(r"""['"]id['"]\s*:\s*(-?[0-9]+)\s*[,}]""")
    id_any = _sql_text(r"""['"]id['"]\s*:""")
    return f"""{prefix}genre_cells AS (
  SELECT CASE WHEN regexp_full_match(id, '{_INT_RE}') THEN TRY_CAST(id AS INTEGER) END AS movie_id, genres
  FROM {source} WHERE genres IS NOT NULL AND regexp_full_match(genres, '{_LIST_RE}')),
{prefix}genre_recs AS (
  SELECT movie_id, unnest(regexp_extract_all(genres, '\\{{[^{{}}]*\\}}')) AS rec FROM {prefix}genre_cells),
{prefix}genre_records AS (
  SELECT movie_id,
    CASE WHEN regexp_matches(rec, '{id_re}') THEN TRY_CAST(regexp_extract(rec, '{id_re}', 1) AS INTEGER) END
      AS genre_id,
    CASE WHEN regexp_matches(rec, '{name_sq}') THEN regexp_extract(rec, '{name_sq}', 1)
         WHEN regexp_matches(rec, '{name_dq}') THEN regexp_extract(rec, '{name_dq}', 1) END AS genre_name,
    regexp_matches(rec, '{id_any}') AS has_id
  FROM {prefix}genre_recs),
{prefix}genres AS (
  SELECT genre_id, min(genre_name) AS genre_name FROM {prefix}genre_records
  WHERE genre_id IS NOT NULL AND genre_name IS NOT NULL GROUP BY genre_id),
{prefix}bridge AS (
  SELECT DISTINCT movie_id, genre_id FROM {prefix}genre_records WHERE movie_id IS NOT NULL AND genre_id IS NOT NULL)"""


def cpi_ctes(source: str = "price_index") -> str:
    """CTE ``cpi(date_cd, consumer_price_index)``."""
    return f"""cpi AS (
  SELECT CAST(TRY_CAST("DATE" AS DATE) AS DATE) AS date_cd,
         CASE WHEN regexp_full_match(CUSR0000SS62031, '{_NUM_RE}') THEN TRY_CAST(CUSR0000SS62031 AS FLOAT) END
           AS consumer_price_index
  FROM {source}
  WHERE regexp_full_match("DATE", '{_DATE_RE}') AND TRY_CAST("DATE" AS DATE) IS NOT NULL)"""


def dates_ctes(source: str = "movies_metadata", name: str = "dates") -> str:
    return f"""{name} AS (
  SELECT d AS release_date, CAST(dayofmonth(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
         CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
  FROM (SELECT DISTINCT TRY_CAST(release_date AS DATE) AS d FROM {source}
        WHERE regexp_full_match(release_date, '{_DATE_RE}')) WHERE d IS NOT NULL)"""


RATINGS_FACT_LOAD_SQL = f"WITH {ratings_fact_ctes()} SELECT user_id, movie_id, rating FROM fact"
MOVIE_DIMENSION_LOAD_SQL = f"WITH {movies_ctes()} SELECT * FROM movies"
GENRE_DIMENSION_LOAD_SQL = f"WITH {genre_ctes()} SELECT * FROM genres"
MOVIE_GENRE_BRIDGE_LOAD_SQL = f"WITH {genre_ctes()} SELECT * FROM bridge"
DATE_DIMENSION_LOAD_SQL = f"WITH {dates_ctes()} SELECT * FROM dates"
PRICE_INDEX_LOAD_SQL = f"WITH {cpi_ctes()} SELECT * FROM cpi"
