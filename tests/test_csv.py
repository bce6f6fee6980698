"""CSV scans of a small made-up file with quoted commas, quotes and line breaks."""

import pytest
from pyspark.sql import types as T

from reelhouse.sources.csv import read_csv_declared, read_csv_inferred, read_csv_text

TEXT = 'id,day,note\n1,2001-02-03,"a, b"\n2,2001-13-01,"says ""hi"", twice"\nx,,"two\nlines"\n'
SCHEMA = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("at", T.DateType()), T.StructField("text", T.StringType())])


@pytest.fixture
def path(tmp_path):
    (tmp_path / "rows.csv").write_text(TEXT)
    return str(tmp_path / "rows.csv")


def test_declared_schema_binds_by_position(spark, path):
    rows = {r["text"]: (r["key"], str(r["at"])) for r in read_csv_declared(spark, path, SCHEMA).collect()}
    assert rows == {"a, b": (1, "2001-02-03"), 'says "hi", twice': (2, "None"), "two\nlines": (None, "None")}


def test_default_quoting_of_spark_breaks_records(spark, path):
    rows = read_csv_declared(spark, path, SCHEMA, dialect="spark").collect()
    assert len(rows) == 4
    assert "two\nlines" not in {r["text"] for r in rows}


def test_types_are_inferred_from_all_values(spark, tmp_path, path):
    (tmp_path / "typed.csv").write_text('n,x,day,note\n1,1.5,2001-02-03,"a\nb"\n2,,2001-02-04,7\n')
    typed = read_csv_inferred(spark, str(tmp_path / "typed.csv"))
    assert [f.dataType.simpleString() for f in typed.schema] == ["int", "double", "date", "string"]
    assert typed.count() == 2
    assert dict(read_csv_inferred(spark, path).dtypes)["id"] == "string"
    assert {t for _, t in read_csv_text(spark, path).dtypes} == {"string"}
