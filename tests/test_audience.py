"""Histories, fair scores, returning users and recommendations."""

import numpy as np
import pytest
from reelhouse.operators.effects import movie_effects
from reelhouse.operators.history import earlier_totals


def test_earlier_totals_leave_out_the_same_time(spark):
    rows = [("a", 0, 1.0), ("a", 0, 2.0), ("a", 9, 4.0), ("a", 10, 8.0), ("a", 35, 16.0), ("b", 10, 1.0)]
    events = spark.createDataFrame(rows, "key string, time long, value double")
    got = earlier_totals(events, ["key"], "time", "value", "n", "total", span=10).collect()
    assert {(r.key, r.time, r.value): (r.n, r.total) for r in got} == {
        ("a", 0, 1.0): (0, None), ("a", 0, 2.0): (0, None), ("a", 9, 4.0): (2, 3.0), ("a", 10, 8.0): (3, 7.0),
        ("a", 35, 16.0): (4, 15.0), ("b", 10, 1.0): (0, None),
    }


def test_steps_towards_the_effects_move_no_single_ratings(spark, monkeypatch):
    rows = [(u, 3 * m, 1.0 + (u * m + u) % 5) for u in range(40) for m in range(12) if (u + m * m) % 4]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    plans, cut = [], type(ratings).checkpoint
    monkeypatch.setattr(type(ratings), "checkpoint", lambda df, *a: plans.append(df._jdf.queryExecution().toString()) or cut(df, *a))
    mean, effects = movie_effects(ratings)
    got = {r.movie_id: r.effect for r in effects.collect()}
    assert len(plans) > 1 and not any("user_id" in plan for plan in plans[1:])
    design = np.zeros((len(rows), 52))
    for i, (u, m, _) in enumerate(rows):
        design[i, u] = design[i, 40 + m // 3] = 1
    offsets = np.linalg.solve(design.T @ design + 10 * np.eye(52), design.T @ (np.array([r for *_, r in rows]) - mean))
    assert np.allclose([got[3 * m] for m in range(12)], offsets[40:], atol=1e-7)


def test_no_ratings_give_no_effects(spark):
    mean, effects = movie_effects(spark.createDataFrame([], "user_id int, movie_id int, rating double"))
    assert mean == 0 and effects.count() == 0
