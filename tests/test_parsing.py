"""Strict parsers, the Python-literal fallback, and date helpers."""

import datetime

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.dates import date_parts, epoch_seconds_to_timestamp
from reelhouse.functions.parsing import genre_records, literal_record, literal_records, parse_typed
from pyspark.sql import types as T

# Made-up genre cells covering every rule of the strict reader.
GENRE_CELLS = [
    ("[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Noir'}]", [(1, "Drama"), (2, "Noir")]),
    ("[]", []),
    (None, None),
    ("junk", None),
    ("[{'id': 3, 'name': \"Kid's\"}]", [(3, "Kid's")]),
    ("{'id': 6, 'name': 'Solo'}", [(6, "Solo")]),
    ("[{'id': 'x', 'name': 'Bad'}]", [(None, "Bad")]),
    ("[{'name': 'NoId'}]", [(None, "NoId")]),
    ("[{'id': 4, 'name': None}]", None),
    ("[{'id': 5, 'name': 'A', 'f': True}]", None),
    ("[{'id': 7, 'name': 'a\\xa0b'}]", None),
    ("[{'id': 10, 'name': 'Cut'", None),
    ("[{'id': 11, 'name': 'T'}] trailing", None),
    ('[{"id": 15, "name": "dq"}]', [(15, "dq")]),
]


def _records(rows):
    return None if rows is None else [(r["id"], r["name"]) for r in rows]


def test_strict_genre_reader(spark):
    df = spark.createDataFrame([(c,) for c, _ in GENRE_CELLS], "g string")
    got = [_records(r[0]) for r in df.select(genre_records("g")).collect()]
    assert got == [want for _, want in GENRE_CELLS]


def test_literal_reader_accepts_python_tokens(spark):
    cells = [
        ("[{'id': 4, 'name': None}]", [(4, None)]),
        ("[{'id': 5, 'name': 'A', 'f': True}]", [(5, "A")]),
        ("[{'id': 7, 'name': 'a\\xa0b'}]", [(7, "a b")]),
        ("{'id': 6, 'name': 'Solo'}", [(6, "Solo")]),
        ("[{'id': 1, 'name': 'Drama'}]", [(1, "Drama")]),
        ("[{'id': 9.0, 'name': 'F'}]", [(None, "F")]),
        ("not a literal", None),
        ("[1, 2]", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cells], "g string")
    got = [_records(r[0]) for r in df.select(literal_records("g")).collect()]
    assert got == [want for _, want in cells]


def test_literal_record(spark):
    df = spark.createDataFrame(
        [("{'id': 10, 'name': 'Saga', 'poster_path': None}",), ("77",), (None,)], "c string"
    )
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(literal_record("c")).collect()]
    assert got[0] == (10, "Saga")
    assert got[1] in (None, (None, None))
    assert got[2] is None


@pytest.mark.parametrize(
    "dtype,text,want",
    [
        (T.IntegerType(), "12", 12),
        (T.IntegerType(), "-3", -3),
        (T.IntegerType(), "1.0", None),
        (T.IntegerType(), " 12", None),
        (T.IntegerType(), "99999999999", None),
        (T.LongType(), "99999999999", 99999999999),
        (T.DoubleType(), "1e3", 1000.0),
        (T.DoubleType(), ".5", 0.5),
        (T.DoubleType(), "NaN", None),
        (T.DoubleType(), "abc", None),
        (T.DateType(), "2000-02-29", datetime.date(2000, 2, 29)),
        (T.DateType(), "1999-02-29", None),
        (T.DateType(), "2005-13-01", None),
        (T.DateType(), "2021-1-1", None),
        (T.DateType(), "1874-12-09", datetime.date(1874, 12, 9)),
        (T.BooleanType(), "TRUE", True),
        (T.BooleanType(), "false", False),
        (T.BooleanType(), "yes", None),
    ],
)
def test_parse_typed(spark, dtype, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_typed(F.col("s"), dtype)).first()[0]
    assert got == want


def test_iso_week_next_to_calendar_year(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 1),), (datetime.date(2018, 12, 31),)], "d date")
    parts = date_parts("d")
    rows = df.select(*[parts[c].alias(c) for c in ("day", "week", "month", "quarter", "year")]).collect()
    assert tuple(rows[0]) == (1, 53, 1, 1, 2021)
    assert tuple(rows[1]) == (31, 1, 12, 4, 2018)


def test_epoch_seconds_ignore_session_zone(spark):
    df = spark.createDataFrame([(0,), (None,), (1530367000000,), (853390771,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = [r[0] for r in df.select(F.unix_seconds(epoch_seconds_to_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert local == [0, None, None, 853390771]


def test_flattened_literal_records_match_python(spark):
    import ast
    import os

    import pandas as pd

    from conftest import sf_dir
    from reelhouse.plans import profiling as P

    path = sf_dir("sf0.01")
    cells = pd.read_parquet(os.path.join(path, "movies_metadata.parquet"))["genres"]
    want = []
    for cell in cells.dropna():
        try:
            value = ast.literal_eval(cell)
        except (ValueError, SyntaxError):
            continue
        value = [value] if isinstance(value, dict) else value
        if isinstance(value, list) and all(isinstance(v, dict) for v in value):
            for rec in value:
                gid = rec.get("id") if type(rec.get("id")) is int else None
                name = rec.get("name") if isinstance(rec.get("name"), str) else None
                want.append((gid, name))
    got = [tuple(r) for r in P.flatten_records(spark, path).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    profile = {(r["metric"], r["column_name"]): r["value"] for r in P.source_profile(spark, path).collect()}
    assert profile[("genre_records", "genres")] == len(want)
    assert profile[("genre_names", "genres")] == len({n for _, n in want if n is not None})
    assert profile[("rows", "*")] == len(cells)


def test_whole_values_only(spark):
    df = spark.createDataFrame([("123\n", "2020-01-02\n"), ("123", "2020-01-02")], "n string, d string")
    rows = df.select(parse_typed("n", T.IntegerType()).alias("n"), parse_typed("d", T.DateType()).alias("d")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (123, datetime.date(2020, 1, 2))]


def test_numeric_names_are_null_and_tabs_are_kept(spark):
    cells = ["[{'id': 1, 'name': 5}]", "[{'name': 'a\tb', 'id': 2}]", "[{'id': 3, 'name': 'x'}, {'name': -7, 'id': 4}]"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(genre_records("c").alias("g")).collect()
    assert [[tuple(g) for g in r.g] for r in rows] == [[(1, None)], [(2, "a\tb")], [(3, "x"), (4, None)]]


def test_names_that_hold_record_text_stay(spark):
    cells = [
        """[{'id': 1, 'name': "a, 'name': 5, b"}, {'id': 2, 'name': 7}]""", """{'name': "{'name': 5}", 'id': 3}""",
        """[{'id': 4, 'name': 'NaN'}, {'id': 5, 'name': '12'}, {'name': 12}, {}, {'id': 'x', 'name': 99999999999999999999}]""",
    ]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(genre_records("c").alias("g")).collect()
    assert [[tuple(g) for g in r.g] for r in rows] == [
        [(1, "a, 'name': 5, b"), (2, None)], [(3, "{'name': 5}")], [(4, "NaN"), (5, "12"), (None, None), (None, None), (None, None)]
    ]
