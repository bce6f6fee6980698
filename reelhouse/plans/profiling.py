"""Profiles, validation reports and sketches over the raw exports.

Each job reads the exports of ``source_dir`` and returns a small report. The
sketch-based jobs (``approx_*``) keep a fixed-size state per group and task,
so their memory does not grow with the hot movie or the bulk account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import genre_records, literal_records, parse_integer, parse_iso_date, parse_number
from reelhouse.operators import profile as P
from reelhouse.operators.constraints import ConstraintViolation, key_violations, length_violations, null_counts
from reelhouse.operators.dedupe import keep_min_per_key
from reelhouse.operators.sketches import heavy_hitters
from reelhouse.plans import staging
from reelhouse.plans.inputs import StagedInputs
from reelhouse.schemas import MOVIES_TABLE
from reelhouse.sources.exports import read_export_table

INPUT_TABLES = ("ratings", "rating_updates", "movies_metadata", "metadata_updates", "price_index")
_KIND = {"rating_updates": "ratings", "metadata_updates": "movies_metadata"}


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_export_table(spark, source_dir, name, _KIND.get(name, name))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of every input table, next to the table's row count."""
    frames = [P.null_profile(_read(spark, source_dir, t), t) for t in INPUT_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def describe_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of each input table as stored: position, type and nullability."""
    frames = [
        P.describe_schema(spark, spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet"), t) for t in INPUT_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct values per column of the ratings export (NaN is missing)."""
    return P.column_cardinality(_read(spark, source_dir, "ratings"))


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per column of the ratings and metadata exports."""
    parts = []
    for name in ("ratings", "movies_metadata"):
        card = P.column_cardinality(_read(spark, source_dir, name), approximate=True, rsd=0.01)
        parts.append(card.select(F.lit(name).alias("table_name"), "column_name", F.col("distinct_count").alias("approx_distinct")))
    return parts[0].unionByName(parts[1])


def genre_literal_rows(metadata: DataFrame) -> DataFrame:
    """One row per Python-literal genre record: ``(id, position, genre_id, genre_name)``."""
    return metadata.select(F.col("id"), F.posexplode(literal_records("genres")).alias("_pos", "_g")).select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_g.id").alias("genre_id"),
        F.col("_g.name").alias("genre_name"),
    )


def parse_json_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metadata row's id with its genre list parsed strictly into records."""
    md = _read(spark, source_dir, "movies_metadata")
    return md.select("id", genre_records("genres").alias("genre_list"))


def flatten_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows' Python-literal genre lists joined into one table of records, repeats kept."""
    md = _read(spark, source_dir, "movies_metadata")
    return md.select(F.inline(literal_records("genres"))).select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))


def parse_genres_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre lists read as Python literals, one row per record."""
    return genre_literal_rows(_read(spark, source_dir, "movies_metadata"))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, distinct values per column, and flattened genre records and names."""
    md = _read(spark, source_dir, "movies_metadata")
    rows = P.row_count(md).select(F.lit("rows").alias("metric"), F.lit("*").alias("column_name"), F.col("row_count").alias("value"))
    distinct = P.column_cardinality(md).select(
        F.lit("distinct").alias("metric"), "column_name", F.col("distinct_count").alias("value")
    )
    records = genre_literal_rows(md)
    genre = records.agg(
        F.count(F.lit(1)).alias("genre_records"), F.count_distinct("genre_name").alias("genre_names")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("genre_records").alias("metric"), F.lit("genres").alias("column_name"), F.col("genre_records").cast("bigint").alias("value")),
                F.struct(F.lit("genre_names").alias("metric"), F.lit("genres").alias("column_name"), F.col("genre_names").cast("bigint").alias("value")),
            )
        )
    )
    return rows.unionByName(distinct).unionByName(genre)


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw metadata values longer than the warehouse's column limits."""
    md = _read(spark, source_dir, "movies_metadata").select(
        "id", F.col("adult"), F.col("original_language"), F.col("title")
    )
    limits = {"adult": MOVIES_TABLE.max_lengths["is_adult"], "original_language": 2, "title": 300}
    return length_violations(md, limits, id_col="id")


def enforce_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the required id columns of both ratings exports; raises if any."""
    report = null_counts(_read(spark, source_dir, "ratings"), ["userId", "movieId"], "ratings").unionByName(
        null_counts(_read(spark, source_dir, "rating_updates"), ["userId", "movieId"], "rating_updates")
    )
    rows = report.collect()
    failed = [f"{r['table_name']}.{r['column_name']} has {r['null_count']} nulls" for r in rows if not r["passed"]]
    if failed:
        raise ConstraintViolation(failed)
    return spark.createDataFrame(rows, report.schema)


def enforce_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie ids that are null or repeated in the metadata export, with row counts."""
    md = _read(spark, source_dir, "movies_metadata").select(parse_integer("id").alias("movie_id"))
    return key_violations(md, ["movie_id"])


def approx_movie_rating_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median of each movie's valid ratings (rank error under 0.01%)."""
    kept = StagedInputs(spark, source_dir).kept
    return kept.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.percentile_approx("rating", 0.5, 10000).alias("approx_median")
    )


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users per movie over every ratings row.

    One sketch per movie and task. It stays a short list for a movie with few
    users and grows to at most 16 KB, where its standard error is under 1 %.
    """
    raw = _read(spark, source_dir, "ratings")
    sketch = F.hll_sketch_agg("userId", F.lit(14))
    return raw.groupBy("movieId").agg(F.hll_sketch_estimate(sketch).alias("approx_users"))


def approx_heavy_hitter_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies holding at least 1% of all rating events, counts within 0.1% of N."""
    raw = _read(spark, source_dir, "ratings")
    hits = heavy_hitters(raw, "movieId", share=0.01, error_share=0.001)
    return hits.select(F.col("movieId").cast("int").alias("movieId"), "approx_count")


def duplicate_rating_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs held more than once in the ratings export and how their copies differ.

    Every row is counted once by its pair; only rows of repeated pairs, a small
    part of the export, are read again to compare their values. Null ids form
    pairs like any other value.
    """
    raw = _read(spark, source_dir, "ratings")
    repeated = (
        raw.groupBy(F.col("userId").alias("_user"), F.col("movieId").alias("_movie"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    same_pair = F.col("userId").eqNullSafe(F.col("_user")) & F.col("movieId").eqNullSafe(F.col("_movie"))
    rating = F.col("rating")
    return (
        raw.join(repeated, same_pair)
        .groupBy("userId", "movieId", "row_count")
        .agg(
            F.count_distinct(F.struct("rating", "timestamp")).alias("distinct_rows"),
            F.count_distinct(F.when(~F.isnan(rating), rating)).alias("distinct_ratings"),
        )
    )


# Reasons a metadata row is quarantined, in the order columns are checked,
# with the parse each column must pass.
def _reject_checks():
    return [
        ("id", parse_integer("id")),
        ("adult", F.col("adult")),
        ("budget", parse_integer("budget", "bigint")),
        ("original_language", F.col("original_language")),
        ("title", F.col("title")),
        ("popularity", parse_number("popularity", "float")),
        ("release_date", parse_iso_date("release_date")),
        ("revenue", parse_integer("revenue", "bigint")),
        ("vote_count", parse_integer("vote_count", "int")),
        ("vote_average", parse_number("vote_average", "float")),
    ]


def quarantine_metadata(metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split metadata rows into (kept raw rows, rejected raw rows with a reason).

    A row is rejected for the first column, in load order, that is missing or
    does not parse (``missing_<column>``); a complete row is rejected as
    ``duplicate_id`` when the movie dimension keeps another row for its id.
    Kept plus rejected rows equal the input rows.
    """
    raw_cols = metadata.columns
    rows = metadata.withColumn("_row", F.monotonically_increasing_id())
    reason = F.lit(None).cast("string")
    for name, parsed in reversed(_reject_checks()):
        reason = F.when(parsed.isNull(), F.lit(f"missing_{name}")).otherwise(reason)
    tagged = rows.withColumn("reason", reason)
    complete = tagged.filter(F.col("reason").isNull())
    typed = staging.pad_text(staging.parse_movie_columns(complete, carry=("_row",)), MOVIES_TABLE.pad_to)
    survivors = keep_min_per_key(typed, ["movie_id"], staging.movie_survivor_order() + [F.col("_row")]).select("_row")
    kept = complete.join(survivors, "_row", "left_semi")
    dupes = complete.join(survivors, "_row", "left_anti").withColumn("reason", F.lit("duplicate_id"))
    rejected = tagged.filter(F.col("reason").isNotNull()).unionByName(dupes)
    return kept.select(*raw_cols), rejected.select(*raw_cols, "reason")


def bad_metadata_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected metadata rows counted by reason; the rows go to a quarantine table."""
    md = _read(spark, source_dir, "movies_metadata")
    _kept, rejected = quarantine_metadata(md)
    stored = staging.write_staging(rejected, "quarantine")
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))


_COMPARED = sorted(c for c in staging.MOVIE_COLUMNS if c != "movie_id")


def metadata_changes(old_movies: DataFrame, new_movies: DataFrame) -> DataFrame:
    """Per movie of the new batch: new, changed or same, and which columns changed."""
    o = old_movies.select("movie_id", *[F.col(c).alias(f"_old_{c}") for c in _COMPARED]).withColumn("_known", F.lit(True))
    j = new_movies.join(o, "movie_id", "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in _COMPARED]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    status = F.when(F.col("_known").isNull(), "new").when(F.size(changed) > 0, "changed").otherwise("same")
    return j.select(
        "movie_id",
        status.alias("status"),
        F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def metadata_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed and unchanged movies of the later metadata batch."""
    old = staging.movie_dimension(_read(spark, source_dir, "movies_metadata"))
    new = staging.movie_dimension(_read(spark, source_dir, "metadata_updates"))
    return metadata_changes(old, new)


def rating_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-rated pairs of the later batch: old and new rating and the difference."""
    old = staging.ratings_fact(_read(spark, source_dir, "ratings")).withColumnRenamed("rating", "old_rating")
    new = staging.ratings_fact(_read(spark, source_dir, "rating_updates")).withColumnRenamed("rating", "new_rating")
    both = old.join(new, ["user_id", "movie_id"])
    valid = ~F.isnan("old_rating") & ~F.isnan("new_rating")
    return both.select(
        "user_id", "movie_id", "old_rating", "new_rating",
        F.when(valid, F.col("new_rating") - F.col("old_rating")).alias("delta"),
    )


# --------------------------------------------------------------------------- the same rules in SQL
# DuckDB statements of the exact reports, over the raw export views.

_RATINGS_COLS = ("userId", "movieId", "rating", "timestamp")
_METADATA_COLS = tuple(
    "adult belongs_to_collection budget genres homepage id imdb_id original_language original_title overview "
    "popularity poster_path production_companies production_countries release_date revenue runtime "
    "spoken_languages status tagline title video vote_average vote_count".split()
)
_INPUT_COLUMNS = {
    "ratings": _RATINGS_COLS,
    "rating_updates": _RATINGS_COLS,
    "movies_metadata": _METADATA_COLS,
    "metadata_updates": _METADATA_COLS,
    "price_index": ("DATE", "CUSR0000SS62031"),
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count FROM {t}"""
    for t, cols in _INPUT_COLUMNS.items()
    for c in cols
)

COLUMN_CARDINALITY_SQL = """
SELECT 'userId' AS column_name, count(DISTINCT userId) AS distinct_count FROM ratings
UNION ALL SELECT 'movieId', count(DISTINCT movieId) FROM ratings
UNION ALL SELECT 'rating', count(DISTINCT CASE WHEN NOT isnan(rating) THEN rating END) FROM ratings
UNION ALL SELECT 'timestamp', count(DISTINCT "timestamp") FROM ratings"""

CONFORM_TYPES_SQL = """
SELECT id, 'adult' AS column_name, CAST(length(adult) AS INTEGER) AS length FROM movies_metadata WHERE length(adult) > 5
UNION ALL SELECT id, 'original_language', CAST(length(original_language) AS INTEGER) FROM movies_metadata
          WHERE length(original_language) > 2
UNION ALL SELECT id, 'title', CAST(length(title) AS INTEGER) FROM movies_metadata WHERE length(title) > 300"""

ENFORCE_NOT_NULL_SQL = """
SELECT 'ratings' AS table_name, 'userId' AS column_name, count(*) FILTER (WHERE userId IS NULL) AS null_count,
       count(*) FILTER (WHERE userId IS NULL) = 0 AS passed FROM ratings
UNION ALL SELECT 'ratings', 'movieId', count(*) FILTER (WHERE movieId IS NULL), count(*) FILTER (WHERE movieId IS NULL) = 0 FROM ratings
UNION ALL SELECT 'rating_updates', 'userId', count(*) FILTER (WHERE userId IS NULL), count(*) FILTER (WHERE userId IS NULL) = 0
          FROM rating_updates
UNION ALL SELECT 'rating_updates', 'movieId', count(*) FILTER (WHERE movieId IS NULL), count(*) FILTER (WHERE movieId IS NULL) = 0
          FROM rating_updates"""

ENFORCE_PRIMARY_KEY_SQL = f"""
SELECT movie_id, count(*) AS row_count
FROM (SELECT CASE WHEN regexp_full_match(id, '{staging._INT_RE}') THEN TRY_CAST(id AS INTEGER) END AS movie_id
      FROM movies_metadata)
GROUP BY movie_id HAVING movie_id IS NULL OR count(*) > 1"""

DUPLICATE_RATING_REPORT_SQL = """
SELECT userId, movieId, count(*) AS row_count,
       count(DISTINCT {'r': rating, 't': "timestamp"}) AS distinct_rows,
       count(DISTINCT CASE WHEN NOT isnan(rating) THEN rating END) AS distinct_ratings
FROM ratings GROUP BY userId, movieId HAVING count(*) > 1"""

BAD_METADATA_QUARANTINE_SQL = f"""
WITH {staging.movies_ctes()},
tagged AS (
  SELECT movie_id, CASE
      WHEN movie_id IS NULL THEN 'missing_id' WHEN is_adult IS NULL THEN 'missing_adult'
      WHEN budget IS NULL THEN 'missing_budget' WHEN original_language IS NULL THEN 'missing_original_language'
      WHEN title IS NULL THEN 'missing_title' WHEN popularity IS NULL THEN 'missing_popularity'
      WHEN release_date IS NULL THEN 'missing_release_date' WHEN revenue IS NULL THEN 'missing_revenue'
      WHEN vote_count IS NULL THEN 'missing_vote_count' WHEN vote_average IS NULL THEN 'missing_vote_average' END AS reason
  FROM movies_parsed)
SELECT reason, count(*) AS row_count FROM tagged WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'duplicate_id', count(*) - count(DISTINCT movie_id) FROM tagged WHERE reason IS NULL
HAVING count(*) - count(DISTINCT movie_id) > 0"""

_CHANGE_COLS = ("budget", "is_adult", "original_language", "popularity", "release_date", "revenue", "title",
                "vote_average", "vote_count")

METADATA_CHANGE_REPORT_SQL = f"""
WITH {staging.movies_ctes('movies_metadata', 'old')}, {staging.movies_ctes('metadata_updates', 'new')},
j AS (SELECT n.movie_id, o.movie_id IS NULL AS is_new,
             list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _CHANGE_COLS)}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM new n LEFT JOIN old o ON o.movie_id = n.movie_id)
SELECT movie_id, CASE WHEN is_new THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE diffs END AS changed_columns
FROM j"""

RATING_CHANGE_LOG_SQL = f"""
WITH {staging.ratings_fact_ctes('ratings', 'old')}, {staging.ratings_fact_ctes('rating_updates', 'new')}
SELECT o.user_id, o.movie_id, o.rating AS old_rating, n.rating AS new_rating,
       CASE WHEN isnan(o.rating) OR isnan(n.rating) THEN NULL ELSE n.rating - o.rating END AS delta
FROM old o JOIN new n ON n.user_id = o.user_id AND n.movie_id = o.movie_id"""
