"""Schema report, strict genre lists and movie clusters."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from reelhouse.operators import profile
from reelhouse.operators.profile import value_at
from reelhouse.plans import profiling
from reelhouse.plans.inputs import StagedInputs
from reelhouse.schemas import METADATA_NAMES


def test_schema_report_lists_columns_in_stored_order(spark):
    rows = profiling.describe_schema(spark, sf_dir("sf0.001")).collect()
    by_table = {}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["position"])):
        by_table.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"], r["nullable"]))
    ratings = [("userId", "int", True), ("movieId", "int", True), ("rating", "double", True), ("timestamp", "bigint", True)]
    text = [(name, "string", True) for name in METADATA_NAMES]
    assert by_table == {
        "ratings": ratings, "rating_updates": ratings, "movies_metadata": text, "metadata_updates": text,
        "price_index": [("DATE", "string", True), ("CUSR0000SS62031", "string", True)],
    }


def test_strict_genre_lists_equal_json_where_cells_are_plain(spark):
    path = sf_dir("sf0.001")
    # Without quotes or escapes inside names, swapping the quotes makes a cell JSON.
    cells = StagedInputs(spark, path).metadata_raw.groupBy("id").agg(F.count("*").alias("n"), F.first("genres").alias("genres"))
    plain = cells.filter((F.col("n") == 1) & F.col("genres").endswith("]") & ~F.col("genres").rlike(r'["\\]|None|True|False'))
    want = {r["id"]: [(g["id"], g["name"]) for g in json.loads(r["genres"].replace("'", '"'))] for r in plain.collect()}
    got = {r["id"]: r["genre_list"] for r in profiling.parse_json_array(spark, path).collect()}
    assert len(want) > 100
    assert {i: [tuple(g) for g in got[i]] for i in want} == want


@pytest.mark.parametrize("position", [0, 1, 499, 500, 999, 1000])
def test_value_at_counts_ranges(spark, position):
    rows = [(i % 7 or None, None if i % 5 == 0 else f"v{i % 11}", i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string, _range int").repartition(5)
    order = [F.col("a").desc_nulls_first(), F.col("b").asc_nulls_last(), "_range"]
    got = [tuple(r) for near in (0, 10_000) for r in value_at(df, order, "b", position, near).collect()]
    key = lambda r: (r[0] is not None, -(r[0] or 0), r[1] is None, r[1] or "", r[2])
    assert got == [(r[1],) for r in sorted(rows, key=key)[position : position + 1]] * 2


def test_cardinality_by_bitmaps_equals_distinct_values(spark):
    numbers = [None, 0, -1, 1, 32768, 32769, -32768, -32769, 2**62, -(2**62), 5, 5, *range(2000)]
    rows = [(n, None if n is None else n % 1000, None) for n in numbers]
    df = spark.createDataFrame(rows, "spread bigint, dense int, nothing int")
    want = {"spread": len(set(numbers)) - 1, "dense": 1000, "nothing": 0}
    assert {r[0]: r[1] for r in profile.bitmap_cardinality(df, df.columns).collect()} == want
    assert profile.dense_columns(df, df.columns) == ["dense"]
    assert {r[0]: r[1] for r in profile.column_cardinality(df).collect()} == want
