"""Near words and forms against every pair of words compared."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelhouse.llm.spelling import letter_runs, near_pairs, near_words, spelling_forms, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(n, seed=0, letters="abé", longest=12):
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", max_size=6), max_size=30))
def test_scan_finds_all_pairs(words):
    words = sorted(words)
    want = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
    got = list(near_pairs(words))
    assert len(got) == len(set(got))
    assert set(got) == want


def test_lists_cover_all_pairs(spark):
    words = [*variants(1500), "x" * 3000, "x" * 3001, "y" + "x" * 3000, "日本語日本", "日本語本", "a\U0001f600bcd", "abcd"]
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = {(a, b, j) for a in words for j, b in enumerate(words) if abs(len(a) - len(b)) < 2 and one_edit(a, b)}
    for list_words in (20_000, 30):
        got = [tuple(r) for r in near_words(table, list_words).collect()]
        assert len(got) == len(set(got))
        assert set(got) == want


def test_forms_lead_to_the_most_frequent_word(spark):
    rng = random.Random(1)
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 20, 50, 200]) for w in variants(600, 3, "ab", 9)}
    best = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form = (near[0][1], -near[0][0]) if near and -near[0][0] >= 2 * n else (None, None)
        best[w] = (*form, len(near))
    def root(w):
        while best[w][0]:
            w = best[w][0]
        return w
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    got = {tuple(r) for r in spelling_forms(table).collect()}
    assert got == {(w, best[w][0], root(w), n, best[w][2], best[w][1]) for w, n in counts.items()}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Ärger, ärger DON'T x×y 日本abc",), (None,), ("",), ("other other other Other",)], "text string")
    runs = docs.select(letter_runs("text").alias("r"))
    assert [r.r for r in runs.collect()] == [["Ärger", "ärger", "don", "t", "x×y", "abc"], [], [], ["other"] * 4]
    assert [tuple(r) for r in vocabulary(runs.select(F.explode("r").alias("word"))).collect()] == [("other", 4)]


def test_empty_vocabulary(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
