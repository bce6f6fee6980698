"""Refresh, rerun, failure and restart behaviour of the versioned warehouse."""

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from oracle import canon
from reelhouse.operators.constraints import ConstraintViolation
from reelhouse.plans import warehouse as W
from reelhouse.plans.staging import ratings_fact


def _state(wh):
    return {name: sorted(canon(tuple(r)) for r in wh.table(name).collect()) for name in W.TABLE_NAMES}


@pytest.fixture(scope="module")
def inputs(spark):
    return W.read_refresh_inputs(spark, sf_dir("sf0.001"))


def test_rerun_changes_nothing_and_leaves_no_staging(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    first = _state(wh)
    wh.refresh(*inputs)
    assert _state(wh) == first
    assert wh.list_tables() == sorted(W.TABLE_NAMES)
    ids = [r[0] for r in first["ratings"]]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_failed_refresh_keeps_published_tables(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    before = _state(wh)
    ratings, metadata, price = inputs
    bad = ratings.withColumn("userId", F.when(F.col("movieId") == F.lit(9), F.lit(None)).otherwise(F.col("userId")))
    with pytest.raises(ConstraintViolation, match="ratings.userId"):
        wh.refresh(bad, metadata, price)
    assert _state(wh) == before
    assert not [t for t in wh.list_tables() if t.startswith("stage_")]


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["staged:genre", "merged:movie_genre", "checked"])
def test_restart_after_stop_equals_one_clean_run(spark, inputs, stop_at):
    clean = W.open_scratch_warehouse(spark)
    clean.refresh(*inputs)
    wh = W.open_scratch_warehouse(spark)

    def hook(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        wh.refresh(*inputs, on_step=hook)
    assert all(wh.table(n).count() == 0 for n in W.TABLE_NAMES)
    again = W.Warehouse(spark, wh.root, wh.namespace)
    again.refresh(*inputs)
    assert _state(again) == _state(clean)


def test_new_session_handle_finds_published_versions(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    counts = {r[0]: r[1] for r in wh.row_counts().collect()}
    fresh = W.Warehouse(spark, wh.root, wh.namespace + "_b")
    fresh.create()
    assert {r[0]: r[1] for r in fresh.row_counts().collect()} == counts


def test_drop_all_keeps_namespace(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    assert sorted(wh.drop_all()) == sorted(W.TABLE_NAMES)
    assert wh.list_tables() == []
    assert spark.catalog.databaseExists(wh.namespace)
    assert wh.drop_all() == []
    assert not any(wh.fs.list_names(f"{wh.root}/tables/{name}") for name in W.TABLE_NAMES)


def test_drop_all_from_a_new_handle_names_the_files_left(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    held = set(wh.latest_commit()["tables"].values())
    again = W.Warehouse(spark, wh.root, wh.namespace)
    again.drop_all()
    assert set(again.unused_folders()) == held
    again.create()
    assert all(again.table(name).isEmpty() for name in W.TABLE_NAMES)


def test_reopening_with_other_buckets_keeps_every_rating(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    before = _state(wh)
    again = W.Warehouse(spark, wh.root, namespace=f"{wh.namespace}_again", fact_buckets=wh.fact_buckets // 2)
    again.create()
    again.refresh(*inputs)
    assert _state(again) == before


def test_stop_while_repointing_shows_all_new_tables(spark, inputs, monkeypatch):
    clean = W.open_scratch_warehouse(spark)
    clean.refresh(*inputs)
    wh = W.open_scratch_warehouse(spark)
    point, done = wh._point, []

    def stop_after_two(spec, location):
        if len(done) == 2:
            raise Stop(spec.name)
        done.append(spec.name)
        point(spec, location)

    staged = wh.stage_inputs(*inputs)
    base = wh.latest_commit()
    versions = {n: wh.write_version(n, wh.merge_table(n, staged[n], base), "run") for n in W.TABLE_NAMES}
    monkeypatch.setattr(wh, "_point", stop_after_two)
    with pytest.raises(Stop):
        wh.publish(versions, "run", base)
    again = W.Warehouse(spark, wh.root, wh.namespace)
    assert _state(again) == _state(clean)


def test_second_of_two_overlapping_runs_fails(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    ratings, metadata, price = inputs
    more = ratings.limit(5).withColumn("userId", F.col("userId") + 1_000_000)
    other = W.Warehouse(spark, wh.root, wh.namespace)
    published = []

    def overlap(step):
        if step == "checked":
            other.refresh(ratings.unionByName(more), metadata, price)
            published.append(_state(other))

    with pytest.raises(W.StaleCommit):
        wh.refresh(*inputs, on_step=overlap)
    assert _state(wh) == published[0]


def test_unchanged_tables_keep_their_version(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    before = wh.latest_commit()["tables"]
    ratings, metadata, price = inputs
    wh.refresh(ratings.withColumn("userId", F.col("userId") + 1_000_000), metadata, price)
    after = wh.latest_commit()["tables"]
    assert [n for n in W.TABLE_NAMES if after[n] != before[n]] == ["ratings"]


def test_broken_lengths_and_keys_fail_before_anything_is_staged(spark, inputs):
    ratings, metadata, price = inputs
    wh = W.open_scratch_warehouse(spark)
    with pytest.raises(ConstraintViolation, match="title"):
        wh.refresh(ratings, metadata.withColumn("title", F.repeat(F.lit("x"), F.lit(301))), price)
    with pytest.raises(ConstraintViolation, match="cpi"):
        wh.refresh(ratings, metadata, price.unionByName(price))
    assert not wh.fs.exists(f"{wh.root}/staging")


def test_leftover_tables_of_a_killed_run_are_dropped(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    for name in ("stage_movies", "write_ratings_killed_run"):
        spark.sql(f"CREATE TABLE {wh.namespace}.{name} (a int) USING parquet LOCATION '{wh.root}/left/{name}'")
    wh.refresh(*inputs)
    assert wh.list_tables() == sorted(W.TABLE_NAMES)


def test_only_one_writer_creates_a_commit_file(spark):
    wh = W.open_scratch_warehouse(spark)
    path = f"{wh.root}/commits/one.json"
    wh.fs.mkdirs(f"{wh.root}/commits")
    assert [wh.fs.write_new_text(path, text) for text in ("first", "second")] == [True, False]
    assert wh.fs.read_text(path) == "first"
    assert wh.fs.list_names(f"{wh.root}/commits") == ["one.json"]


def _rows(wh):
    return {(r.user_id, r.movie_id): (r.user_movie_id, str(r.rating)) for r in wh.table("ratings").collect()}


def _merge(wh, rows):
    """Merge a made-up ratings batch and publish it."""
    stage, base, run = wh.spark.createDataFrame(rows, "user_id int, movie_id int, rating double"), wh.latest_commit(), W._run_id()
    wh.publish({"ratings": wh.merge_version("ratings", stage, base, run)}, run, base)
    return wh.latest_commit()["tables"]["ratings"]


def test_small_batches_rewrite_only_their_buckets(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    first, want = wh.latest_commit()["tables"]["ratings"], _rows(wh)
    top, pair = max(i for i, _ in want.values()), min(want)
    assert _merge(wh, [(*pair, float(want[pair][1]))]) == first  # nothing new: the version stays

    version = _merge(wh, [(*pair, 1.25)])
    want[pair] = want[pair][0], "1.25"
    (path,) = set(version) - {first}
    assert len(version[path]) == 1 and len(version[first]) == wh.fact_buckets - 1
    assert spark.read.parquet(path).count() < len(want) / 8
    assert _rows(wh) == want

    # Into the mixed version: one pair of the new folder again, and new pairs with the next ids.
    version = _merge(wh, [(*pair, None), (10**9, 2, 3.0), (10**9, 1, float("inf"))])
    assert path not in version and first in version
    want |= {pair: (want[pair][0], "None"), (10**9, 1): (top + 1, "inf"), (10**9, 2): (top + 2, "3.0")}
    assert _rows(wh) == want
    named = spark.sql(f"SELECT * FROM {wh.namespace}.ratings")
    assert {(r.user_id, r.movie_id): (r.user_movie_id, str(r.rating)) for r in named.collect()} == want
    assert not set(wh.unused_folders()) & {*version}

    again = W.Warehouse(spark, wh.root, wh.namespace)
    again.create()
    again.refresh(*inputs)
    assert again.row_counts().filter("table_name = 'ratings'").first().row_count == len(want)
    assert sorted(again.drop_all()) == sorted(W.TABLE_NAMES)


def test_restore_brings_back_rows_and_ids(spark, inputs):
    wh = W.open_scratch_warehouse(spark)
    wh.refresh(*inputs)
    before, seq = _state(wh), wh.latest_commit()["seq"]
    top = max(r[0] for r in before["ratings"])
    _merge(wh, [(10**9, 1, 3.0), (1, 10**9, 2.0)])
    wh.restore(seq)
    wh.restore(seq)  # started again after a stop
    assert _state(wh) == before
    _merge(wh, [(10**9, 7, 4.0)])
    assert _rows(wh)[10**9, 7] == (top + 1, "4.0")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_first_load_shuffles_the_exported_ratings_once(spark):
    rows = [(2, 5, 3.0, 10), (1, 9, 4.0, 11), (2, 5, 1.0, 12), (1, 3, None, 13)]
    exported = spark.createDataFrame(rows, "userId int, movieId int, rating double, timestamp long")
    fact = ratings_fact(exported)
    assert _plan(fact.orderBy("user_id", "movie_id")).count("Exchange") == 1
    wh = W.open_scratch_warehouse(spark, "first-load")
    merged = wh.merge_table("ratings", fact, wh.latest_commit())
    assert "Join" not in _plan(merged)
    assert sorted(map(tuple, merged.collect())) == [(1, 1, 3, None), (2, 1, 9, 4.0), (3, 2, 5, 1.0)]
