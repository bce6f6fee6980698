"""Staged frames of one export folder, built lazily and shared by a job.

A job that needs, say, the kept ratings and the movie dimension builds each
once through :class:`StagedInputs`; Catalyst then plans every query over the
same scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_integer
from reelhouse.plans import staging
from reelhouse.sources.exports import read_export_table


class StagedInputs:
    """The raw exports of ``source_dir`` and the staged tables derived from them.

    ``ratings_name`` and ``metadata_name`` pick which export plays the part of
    the ratings and metadata input (the first export or a later batch).
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        ratings_name: str = "ratings",
        metadata_name: str = "movies_metadata",
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.ratings_name = ratings_name
        self.metadata_name = metadata_name

    # raw exports
    @cached_property
    def ratings_raw(self) -> DataFrame:
        return read_export_table(self.spark, self.source_dir, self.ratings_name, "ratings")

    @cached_property
    def metadata_raw(self) -> DataFrame:
        return read_export_table(self.spark, self.source_dir, self.metadata_name, "movies_metadata")

    @cached_property
    def price_raw(self) -> DataFrame:
        return read_export_table(self.spark, self.source_dir, "price_index")

    # staged tables
    @cached_property
    def fact_with_time(self) -> DataFrame:
        """Ratings fact with the chosen row's timestamp kept."""
        return staging.ratings_fact_with_time(self.ratings_raw)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with_time.select("user_id", "movie_id", "rating")

    @cached_property
    def kept(self) -> DataFrame:
        """Fact pairs with a valid rating, with their timestamp."""
        return staging.kept_ratings(self.fact_with_time)

    @cached_property
    def movies(self) -> DataFrame:
        return staging.movie_dimension(self.metadata_raw)

    @cached_property
    def genres(self) -> DataFrame:
        return staging.genre_dimension(self.metadata_raw)

    @cached_property
    def bridge(self) -> DataFrame:
        return staging.movie_genre_bridge(self.metadata_raw)

    @cached_property
    def dates(self) -> DataFrame:
        return staging.date_dimension(self.metadata_raw)

    @cached_property
    def cpi(self) -> DataFrame:
        return staging.price_index_series(self.price_raw)

    @cached_property
    def raw_movie_ids(self) -> DataFrame:
        """Distinct movie ids that any metadata row's id text parses to."""
        return self.metadata_raw.select(parse_integer("id").alias("movie_id")).dropna().distinct()

    def named_bridge(self) -> DataFrame:
        """Distinct ``(movie_id, genre_name)``: genre ids with equal names merge."""
        return self.bridge.join(self.genres, "genre_id").select("movie_id", "genre_name").distinct()

    def movie_ids(self) -> DataFrame:
        return self.movies.select("movie_id")

    def with_movie_title(self, df: DataFrame) -> DataFrame:
        return df.join(self.movies.select("movie_id", "title"), "movie_id", "left")

    def count_kept(self) -> int:
        return self.kept.count()

    def kept_per_movie(self) -> DataFrame:
        """Per movie: count, mean, min and max of kept ratings (map-side combined)."""
        return self.kept.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
