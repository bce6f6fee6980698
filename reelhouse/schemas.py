"""Declared schemas of the three raw exports and of the six warehouse tables.

Each schema is declared once here and shared by every reader and job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The ratings export: four columns bound by position.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.IntegerType()),
        T.StructField("movieId", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# The movie metadata export: the 24 columns in file order with the type each
# one is declared to hold. The raw text of every column is kept as a string and
# parsed by the rules in reelhouse.functions.parsing.
METADATA_COLUMNS: list[tuple[str, T.DataType]] = [
    ("adult", T.StringType()),
    ("belongs_to_collection", T.LongType()),
    ("budget", T.LongType()),
    ("genres", T.StringType()),
    ("homepage", T.StringType()),
    ("id", T.IntegerType()),
    ("imdb_id", T.StringType()),
    ("original_language", T.StringType()),
    ("original_title", T.StringType()),
    ("overview", T.StringType()),
    ("popularity", T.DoubleType()),
    ("poster_path", T.StringType()),
    ("production_companies", T.StringType()),
    ("production_countries", T.StringType()),
    ("release_date", T.DateType()),
    ("revenue", T.LongType()),
    ("runtime", T.FloatType()),
    ("spoken_languages", T.StringType()),
    ("status", T.StringType()),
    ("tagline", T.StringType()),
    ("title", T.StringType()),
    ("video", T.BooleanType()),
    ("vote_average", T.FloatType()),
    ("vote_count", T.IntegerType()),
]
METADATA_NAMES = [name for name, _ in METADATA_COLUMNS]
METADATA_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in METADATA_NAMES])
METADATA_TYPED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in METADATA_COLUMNS])

# The monthly admission-price index export, as text.
PRICE_INDEX_TEXT_SCHEMA = T.StructType(
    [T.StructField("DATE", T.StringType()), T.StructField("CUSR0000SS62031", T.StringType())]
)

GENRE_RECORD = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
GENRE_LIST = T.ArrayType(GENRE_RECORD)


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: columns, key, required columns, text limits, merge mode.

    ``merge`` is ``"upsert"`` (matched keys take every staged value),
    ``"insert_only"`` (only unseen keys are added) or ``"surrogate"`` (upsert on
    the natural key while keeping an issued id in ``surrogate``).
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    pad_to: dict[str, int] = field(default_factory=dict)
    merge: str = "upsert"
    surrogate: str | None = None
    update_columns: tuple[str, ...] | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def staged_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.surrogate]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


RATINGS_TABLE = TableSpec(
    name="ratings",
    schema=_schema(
        ("user_movie_id", T.LongType()),
        ("user_id", T.IntegerType()),
        ("movie_id", T.IntegerType()),
        ("rating", T.DoubleType()),
    ),
    key=("user_id", "movie_id"),
    required=("user_id", "movie_id"),
    merge="surrogate",
    surrogate="user_movie_id",
    update_columns=("rating",),
)

MOVIES_TABLE = TableSpec(
    name="movies",
    schema=_schema(
        ("movie_id", T.IntegerType()),
        ("is_adult", T.StringType()),
        ("budget", T.LongType()),
        ("original_language", T.StringType()),
        ("title", T.StringType()),
        ("popularity", T.FloatType()),
        ("release_date", T.DateType()),
        ("revenue", T.LongType()),
        ("vote_count", T.IntegerType()),
        ("vote_average", T.FloatType()),
    ),
    key=("movie_id",),
    required=("movie_id", "is_adult", "budget", "original_language", "title", "release_date", "revenue"),
    max_lengths={"is_adult": 5, "original_language": 2, "title": 300},
    pad_to={"original_language": 2},
)

GENRE_TABLE = TableSpec(
    name="genre",
    schema=_schema(("genre_id", T.IntegerType()), ("genre_name", T.StringType())),
    key=("genre_id",),
    required=("genre_id",),
    max_lengths={"genre_name": 300},
)

MOVIE_GENRE_TABLE = TableSpec(
    name="movie_genre",
    schema=_schema(("movie_id", T.IntegerType()), ("genre_id", T.IntegerType())),
    key=("movie_id", "genre_id"),
    required=("movie_id", "genre_id"),
    merge="insert_only",
)

DATE_TABLE = TableSpec(
    name="date",
    schema=_schema(
        ("release_date", T.DateType()),
        ("day", T.IntegerType()),
        ("week", T.IntegerType()),
        ("month", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("year", T.IntegerType()),
    ),
    key=("release_date",),
    required=("release_date",),
)

CPI_TABLE = TableSpec(
    name="cpi",
    schema=_schema(("date_cd", T.DateType()), ("consumer_price_index", T.FloatType())),
    key=("date_cd",),
    required=("date_cd",),
)

# Publication order: genre before its bridge, and both in one switch.
WAREHOUSE_TABLES = (RATINGS_TABLE, MOVIES_TABLE, GENRE_TABLE, MOVIE_GENRE_TABLE, DATE_TABLE, CPI_TABLE)
TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}
