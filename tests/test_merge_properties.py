"""Merge laws under generated inputs: ids are stable, unique and do not depend
on partitioning; repeating a merge changes nothing."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.merge import assign_surrogate_keys, number_in_key_order, upsert, upsert_keep_surrogate

pairs = st.lists(st.tuples(st.integers(-5, 40), st.integers(0, 30)), min_size=0, max_size=60, unique=True)
ratings = st.lists(
    st.tuples(st.integers(0, 20), st.integers(0, 20), st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 5.0]))),
    max_size=40,
    unique_by=lambda t: (t[0], t[1]),
)

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(keys=pairs)
def test_numbering_ignores_partitioning(spark, keys):
    df = spark.createDataFrame(keys, "user_id int, movie_id int")
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 7):
        got = {(r[0], r[1]): r[2] for r in number_in_key_order(df, ["user_id", "movie_id"], "id", 0, parts).collect()}
        assert got == want


@FAST
@given(existing=pairs, wanted=pairs)
def test_existing_ids_kept_and_new_ids_follow(spark, existing, wanted):
    ex = spark.createDataFrame([(u, m, i + 1) for i, (u, m) in enumerate(sorted(existing))],
                               "user_id int, movie_id int, id long")
    w = spark.createDataFrame(wanted, "user_id int, movie_id int")
    got = {(r[0], r[1]): r[2] for r in assign_surrogate_keys(w, ex, ["user_id", "movie_id"], "id").collect()}
    old = {k: i + 1 for i, k in enumerate(sorted(existing))}
    fresh = sorted(k for k in set(wanted) if k not in old)
    want = {k: old[k] for k in set(wanted) if k in old}
    want.update({k: len(existing) + i + 1 for i, k in enumerate(fresh)})
    assert got == want
    assert len(set(got.values())) == len(got)


@FAST
@given(target=ratings, batch=ratings)
def test_rating_merge_is_idempotent(spark, target, batch):
    t = spark.createDataFrame([(i + 1, u, m, r) for i, (u, m, r) in enumerate(sorted(target, key=lambda x: x[:2]))],
                              "user_movie_id long, user_id int, movie_id int, rating double")
    s = spark.createDataFrame(batch, "user_id int, movie_id int, rating double")
    once = upsert_keep_surrogate(t, s, ["user_id", "movie_id"], "user_movie_id", ["rating"]).cache()
    twice = upsert_keep_surrogate(once, s, ["user_id", "movie_id"], "user_movie_id", ["rating"])
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    keys = [(r[1], r[2]) for r in a]
    assert len(keys) == len(set(keys)) == len({(u, m) for u, m, _ in target} | {(u, m) for u, m, _ in batch})
    for i, (u, m, r) in enumerate(sorted(target, key=lambda x: x[:2])):
        row = next(x for x in a if (x[1], x[2]) == (u, m))
        assert row[0] == i + 1


def test_empty_batch_is_a_no_op(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    s = spark.createDataFrame([], "k int, v string")
    assert sorted(tuple(r) for r in upsert(t, s, ["k"]).collect()) == [(1, "a"), (2, "b")]
