"""The mix of sources against its targets, step-by-step resharing and a numeric integral of the schedules."""

import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelhouse.llm.curriculum import SCHEDULES, WEIGHTS, mix, moment, source_targets, training_order, word_count
from texts import COLUMNS, prose, rows


def shared(sizes, weights, volume, repeats):
    """Targets by resharing the excess again and again."""
    total, capped = volume * sum(sizes), set()
    while True:
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        left = total - sum(repeats * sizes[i] for i in capped)
        target = [repeats * s if i in capped else left * w / weight for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        above = {i for i, t in enumerate(target) if t > repeats * sizes[i] * (1 + 1e-12)}
        if not above:
            return target
        capped |= above


def documents():
    """Sources of very different sizes, one of them with a third of all rows."""
    own = [(1000 + i, prose(i, 5 + i % 90), "en", f"s{i % 4}" if i % 3 else "big", 1, 1, "n") for i in range(600)]
    return rows() + own


def test_mix_meets_its_targets(spark):
    docs = documents()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for d in docs:
        sizes[d[3]] += words(d[1])
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = dict(zip(names, shared([sizes[s] for s in names], [WEIGHTS[i % 3] for i in range(len(names))], 1.5, 2.0), strict=True))
    mixed = mix(spark.createDataFrame(docs, COLUMNS).repartition(7)).collect()
    assert sorted(((r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in mixed), key=str) == sorted(
        ((d[0], words(d[1]), sizes[d[3]], round(target[d[3]], 3)) for d in docs), key=str
    )
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    taken = defaultdict(int)
    for r in mixed:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - t) <= 0.5 for (_, t), n in taken.items())
    again = mix(spark.createDataFrame(docs[::-1], COLUMNS).repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_order_follows_the_schedules(spark):
    docs = spark.createDataFrame([(i, prose(i, 20), f"s{i % 3}") for i in range(900)], "doc_id long, text string, source string")
    order = [(r.doc_id % 3, r.moment, r.words) for r in training_order(mix(docs)).collect()]
    assert [m for _, m, _ in order] == sorted(m for _, m, _ in order)
    for source, (early, late) in enumerate(SCHEDULES):
        all_words = sum(n for s, _, n in order if s == source)
        for end in (0.25, 0.5, 0.75):
            steps = [(i + 0.5) / 1000 for i in range(int(1000 * end))]
            want = sum(early + (late - early) * t for t in steps) / 1000 / ((early + late) / 2)
            assert sum(n for s, m, n in order if s == source and m < end) / all_words == pytest.approx(want, abs=0.02)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.sampled_from([0.5, 1.0, 2.0, 5.0])), min_size=1, max_size=8), st.sampled_from([0.5, 1.5, 2.0]))
def test_targets_match_repeated_resharing(spark, sources, volume):
    table = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(sources)], "key int, source_size long, weight double")
    got = {r.key: r.target for r in source_targets(table, volume, 2.0).collect()}
    want = shared([s for s, _ in sources], [w for _, w in sources], volume, 2.0) if any(s for s, _ in sources) else [0.0] * len(sources)
    assert [got[i] for i in range(len(sources))] == pytest.approx(want)


def test_words_and_empty_tables(spark):
    texts = ["", None, " a", "a\tb\x0bc\r\n", "x\u00a0y z\x1f", "\n \t"]
    rows_ = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows_] == [0, 0, 1, 3, 2, 0]
    assert mix(spark.createDataFrame([], COLUMNS)).collect() == []
    at = spark.range(1).select(moment(F.lit(1.0), F.lit(0.0), F.lit(2.0)), moment(F.lit(0.0), F.lit(0.0), F.lit(2.0))).first()
    assert tuple(at) == (1.0, 0.0)
