"""Single-operator jobs against their DuckDB statements."""

import pytest

from conftest import sf_dir
from oracle import assert_same_rows
from reelhouse.plans import building_blocks as B

CASES = [
    (B.project_rename, B.PROJECT_RENAME_SQL),
    (B.cast_columns, B.CAST_COLUMNS_SQL),
    (B.struct_fields, B.STRUCT_FIELDS_SQL),
    (B.filter_not_null, B.FILTER_NOT_NULL_SQL),
    (B.filter_is_null, B.FILTER_IS_NULL_SQL),
    (B.drop_incomplete_rows, B.DROP_INCOMPLETE_ROWS_SQL),
    (B.anti_join_new_movies, B.ANTI_JOIN_NEW_MOVIES_SQL),
    (B.anti_join_new_pairs, B.ANTI_JOIN_NEW_PAIRS_SQL),
    (B.update_from_join, B.UPDATE_FROM_JOIN_SQL),
    (B.distinct_rows, B.DISTINCT_ROWS_SQL),
    (B.dedupe_by_key, B.DEDUPE_BY_KEY_SQL),
    (B.row_count, B.ROW_COUNT_SQL),
    (B.count_where, B.COUNT_WHERE_SQL),
    (B.count_distinct, B.COUNT_DISTINCT_SQL),
    (B.preview_rows, B.PREVIEW_ROWS_SQL),
    (B.value_at, B.VALUE_AT_SQL),
    (B.epoch_millis_to_timestamp, B.EPOCH_MILLIS_TO_TIMESTAMP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_matches_sql(spark, job, sql, scale):
    import os

    path = sf_dir(scale)
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(job(spark, path), path, sql)
