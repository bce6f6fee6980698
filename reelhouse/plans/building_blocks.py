"""Single-operator jobs over the exports, one per building block of the loads.

Each job applies one operator to the given tables, so the operator can be run
and checked on its own: projections and casts, struct fields and explode,
null filters, anti joins, update-from joins, de-duplication, counts, ordered
previews and epoch conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import dates
from reelhouse.functions.parsing import genre_records, parse_integer, parse_iso_date, parse_number
from reelhouse.operators import profile as P
from reelhouse.operators import dedupe
from reelhouse.operators.joins import anti_join
from reelhouse.operators.merge import update_from, with_surrogate_ids
from reelhouse.plans import staging
from reelhouse.sources.exports import read_export_table

INPUT_TABLES = ("ratings", "rating_updates", "movies_metadata", "metadata_updates", "price_index")
_KIND = {"rating_updates": "ratings", "metadata_updates": "movies_metadata"}


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_export_table(spark, source_dir, name, _KIND.get(name, name))


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings columns picked, ordered and renamed to the fact's names."""
    return _read(spark, source_dir, "ratings").select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), F.col("rating")
    )


def cast_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price-index text cast to a date and a 32-bit float (bad text becomes null)."""
    return _read(spark, source_dir, "price_index").select(
        parse_iso_date("DATE").alias("date_cd"), parse_number("CUSR0000SS62031", "float").alias("consumer_price_index")
    )


def struct_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre records exploded from the metadata, with their struct fields as columns."""
    md = _read(spark, source_dir, "movies_metadata")
    exploded = md.select("id", F.explode(genre_records("genres")).alias("genre"))
    return exploded.withColumns({"genre_id": F.col("genre.id"), "genre_name": F.col("genre.name")}).drop("genre")


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metadata rows whose release date parses, with the parsed date."""
    md = _read(spark, source_dir, "movies_metadata").select("id", parse_iso_date("release_date").alias("release_date"))
    return md.filter(F.col("release_date").isNotNull())


def filter_is_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metadata rows whose id does not parse as an integer."""
    md = _read(spark, source_dir, "movies_metadata")
    return md.filter(parse_integer("id").isNull()).select("id", "title", "release_date")


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed movie columns of the metadata rows that have all ten present."""
    return staging.parse_movie_columns(_read(spark, source_dir, "movies_metadata")).dropna(how="any")


def anti_join_new_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies of the later metadata batch whose id the movie dimension lacks."""
    old = staging.movie_dimension(_read(spark, source_dir, "movies_metadata"))
    new = staging.movie_dimension(_read(spark, source_dir, "metadata_updates"))
    return anti_join(new, old, ["movie_id"])


def anti_join_new_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating pairs of the later batch that the ratings fact does not hold."""
    old = staging.ratings_fact(_read(spark, source_dir, "ratings"))
    new = staging.ratings_fact(_read(spark, source_dir, "rating_updates"))
    return anti_join(new, old, ["user_id", "movie_id"])


def update_from_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered ratings fact with matched pairs' ratings taken from the later
    batch (even null); nothing inserted or deleted."""
    target = with_surrogate_ids(
        staging.ratings_fact(_read(spark, source_dir, "ratings")), ["user_id", "movie_id"], "user_movie_id", ["rating"]
    )
    batch = staging.ratings_fact(_read(spark, source_dir, "rating_updates"))
    return update_from(target, batch, ["user_id", "movie_id"], ["rating"])


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings export without identical repeated rows."""
    return dedupe.distinct_rows(_read(spark, source_dir, "ratings"))


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One metadata row per id text: the smallest by the other columns in order."""
    md = _read(spark, source_dir, "movies_metadata").select("id", "title", "release_date", "vote_count")
    return dedupe.dedupe_by_key(md, ["id"])


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every input table."""
    parts = [P.row_count(_read(spark, source_dir, t)).select(F.lit(t).alias("table_name"), "row_count") for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows whose rating is null, NaN or outside [0.5, 5.0]."""
    return P.count_where(_read(spark, source_dir, "ratings"), ~staging.valid_rating("rating"))


def count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct original-language codes in the metadata, exactly."""
    md = _read(spark, source_dir, "movies_metadata")
    return md.agg(F.count_distinct("original_language").alias("distinct_count"))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten metadata rows in id-text order (ties by the other shown columns)."""
    md = _read(spark, source_dir, "movies_metadata").select("id", "title", "release_date", "vote_count", "genres")
    order = [F.col(c).asc_nulls_first() for c in md.columns]
    return P.preview_rows(md, order, 10)


def value_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genres text of the sixth metadata row in the same order as the preview."""
    md = _read(spark, source_dir, "movies_metadata").select("id", "title", "release_date", "vote_count", "genres")
    order = [F.col(c).asc_nulls_first() for c in md.columns]
    return P.value_at(md, order, "genres", 5)


def epoch_millis_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings whose time was written in milliseconds, converted as milliseconds."""
    raw = _read(spark, source_dir, "ratings").filter(F.col("timestamp") > F.lit(100_000_000_000))
    return raw.select("userId", "movieId", "timestamp", dates.epoch_millis_to_timestamp("timestamp").alias("rated_at"))


# --------------------------------------------------------------------------- the same rules in SQL

PROJECT_RENAME_SQL = "SELECT userId AS user_id, movieId AS movie_id, rating FROM ratings"

CAST_COLUMNS_SQL = f"""
SELECT CASE WHEN regexp_full_match("DATE", '{staging._DATE_RE}') THEN TRY_CAST("DATE" AS DATE) END AS date_cd,
       CASE WHEN regexp_full_match(CUSR0000SS62031, '{staging._NUM_RE}') THEN TRY_CAST(CUSR0000SS62031 AS FLOAT) END
         AS consumer_price_index
FROM price_index"""

STRUCT_FIELDS_SQL = f"""
WITH {staging.genre_ctes()},
raw AS (SELECT id, genres FROM movies_metadata WHERE genres IS NOT NULL AND regexp_full_match(genres, '{staging._LIST_RE}')),
recs AS (SELECT id, unnest(regexp_extract_all(genres, '\\{{[^{{}}]*\\}}')) AS rec FROM raw)
SELECT id,
  CASE WHEN regexp_matches(rec, '{staging._sql_text(r"""['"]id['"]\s*:\s*(-?[0-9]+)\s*[,}]""")}')
       THEN TRY_CAST(regexp_extract(rec, '{staging._sql_text(r"""['"]id['"]\s*:\s*(-?[0-9]+)\s*[,}]""")}', 1) AS INTEGER) END
    AS genre_id,
  CASE WHEN regexp_matches(rec, '{staging._sql_text(r"""['"]name['"]\s*:\s*'([^']*)'""")}')
       THEN regexp_extract(rec, '{staging._sql_text(r"""['"]name['"]\s*:\s*'([^']*)'""")}', 1)
       WHEN regexp_matches(rec, '{staging._sql_text(r'''['"]name['"]\s*:\s*"([^"]*)"''')}')
       THEN regexp_extract(rec, '{staging._sql_text(r'''['"]name['"]\s*:\s*"([^"]*)"''')}', 1) END AS genre_name
FROM recs"""

FILTER_NOT_NULL_SQL = f"""
SELECT id, TRY_CAST(release_date AS DATE) AS release_date FROM movies_metadata
WHERE regexp_full_match(release_date, '{staging._DATE_RE}') AND TRY_CAST(release_date AS DATE) IS NOT NULL"""

FILTER_IS_NULL_SQL = f"""
SELECT id, title, release_date FROM movies_metadata
WHERE id IS NULL OR NOT regexp_full_match(id, '{staging._INT_RE}') OR TRY_CAST(id AS INTEGER) IS NULL"""

DROP_INCOMPLETE_ROWS_SQL = f"""
WITH {staging.movies_ctes()}
SELECT movie_id, is_adult, budget, original_language, title, popularity, release_date, revenue, vote_count, vote_average
FROM movies_parsed
WHERE movie_id IS NOT NULL AND is_adult IS NOT NULL AND budget IS NOT NULL AND original_language IS NOT NULL
  AND title IS NOT NULL AND popularity IS NOT NULL AND release_date IS NOT NULL AND revenue IS NOT NULL
  AND vote_count IS NOT NULL AND vote_average IS NOT NULL"""

ANTI_JOIN_NEW_MOVIES_SQL = f"""
WITH {staging.movies_ctes('movies_metadata', 'old')}, {staging.movies_ctes('metadata_updates', 'new')}
SELECT * FROM new WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.movie_id = new.movie_id)"""

ANTI_JOIN_NEW_PAIRS_SQL = f"""
WITH {staging.ratings_fact_ctes('ratings', 'old')}, {staging.ratings_fact_ctes('rating_updates', 'new')}
SELECT user_id, movie_id, rating FROM new
WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.user_id = new.user_id AND old.movie_id = new.movie_id)"""

UPDATE_FROM_JOIN_SQL = f"""
WITH {staging.ratings_fact_ctes('ratings', 'old')}, {staging.ratings_fact_ctes('rating_updates', 'new')},
t AS (SELECT row_number() OVER (ORDER BY user_id, movie_id) AS user_movie_id, user_id, movie_id, rating FROM old)
SELECT CAST(t.user_movie_id AS BIGINT) AS user_movie_id, t.user_id, t.movie_id,
       CASE WHEN n.user_id IS NOT NULL THEN n.rating ELSE t.rating END AS rating
FROM t LEFT JOIN new n ON n.user_id = t.user_id AND n.movie_id = t.movie_id"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ratings"

DEDUPE_BY_KEY_SQL = """
SELECT id, title, release_date, vote_count FROM (
  SELECT id, title, release_date, vote_count,
         row_number() OVER (PARTITION BY id ORDER BY title NULLS FIRST, release_date NULLS FIRST,
                            vote_count NULLS FIRST) AS rn
  FROM movies_metadata) WHERE rn = 1"""

ROW_COUNT_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES)

COUNT_WHERE_SQL = """
SELECT count(*) FILTER (WHERE NOT (rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0)) AS row_count
FROM ratings"""

COUNT_DISTINCT_SQL = "SELECT count(DISTINCT original_language) AS distinct_count FROM movies_metadata"

PREVIEW_ROWS_SQL = """
SELECT id, title, release_date, vote_count, genres FROM movies_metadata
ORDER BY id NULLS FIRST, title NULLS FIRST, release_date NULLS FIRST, vote_count NULLS FIRST, genres NULLS FIRST
LIMIT 10"""

VALUE_AT_SQL = """
SELECT genres FROM movies_metadata
ORDER BY id NULLS FIRST, title NULLS FIRST, release_date NULLS FIRST, vote_count NULLS FIRST, genres NULLS FIRST
LIMIT 1 OFFSET 5"""

EPOCH_MILLIS_TO_TIMESTAMP_SQL = """
SELECT userId, movieId, "timestamp", make_timestamp("timestamp" * 1000) AS rated_at
FROM ratings WHERE "timestamp" > 100000000000"""
