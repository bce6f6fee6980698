"""Near-duplicate classes and benchmark leaks against brute force over shingle sets."""

import re

import pytest

from reelhouse.llm.decontaminate import find_leaks
from reelhouse.llm.ngram_join import choose_bands, keep_one_of_each, similar_groups
from texts import COLUMNS, prose, rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {("short", *words)}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def brute_classes(docs):
    label = list(range(len(docs)))
    links = [(i, j) for i in range(len(docs)) for j in range(i) if jaccard(docs[i][1], docs[j][1]) >= 0.8]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    groups = {}
    for i, of in enumerate(label):
        groups.setdefault(of, []).append(docs[i][0])
    # Spark orders nulls first.
    return sorted(((i, None if None in ids else min(ids)) for ids in groups.values() for i in ids), key=str)


def test_classes_match_brute_force(spark):
    docs = rows()
    got = similar_groups(spark.createDataFrame(docs, COLUMNS)).collect()
    assert sorted(((r.doc_id, r.class_id) for r in got), key=str) == brute_classes(docs)


def test_chain_of_near_copies_is_one_class_and_counts_links(spark):
    words, chain = prose(9, 200).split(), []
    for i in range(60):  # neighbours differ in one word, the ends in many
        words[3 * i] = f"new{i}"
        chain.append((i, " ".join(words)))
    got = {r.doc_id: r for r in similar_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()}
    assert {r.class_id for r in got.values()} == {0}
    for i, text in chain:
        assert got[i].n_links == sum(jaccard(text, other) >= 0.8 for j, other in chain if j != i)


def test_one_row_of_each_class_stays_with_its_columns(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = {(r.doc_id, r.text) for r in kept.collect()}
    assert len(got) == kept.count()
    assert not any(a != b and jaccard(a[1], b[1]) >= 0.8 for a in got for b in got)
    assert all(any(jaccard(row[1], text) >= 0.8 for _, text in got) for row in rows())


@pytest.mark.parametrize(("similarity", "recall"), [(0.8, 0.999), (0.8, 0.9), (0.9, 0.99)])
def test_bands_reach_the_recall(similarity, recall):
    bands, size = choose_bands(similarity, recall)
    assert 1 - (1 - similarity**size) ** bands >= recall


def test_leaks_match_brute_force(spark):
    items = [(i, prose(100 + i, 6 + 5 * i)) for i in range(12)] + [(50, "too short"), (51, None), (None, prose(200, 20))]
    docs = rows()
    for i, (_, item) in enumerate(items[:12]):
        hidden = item.split()
        if i % 3 == 2:
            hidden[0] = "other"
        docs.append((100 + i, f"{prose(300 + i, 2000)}, {' '.join(hidden).upper()}! {prose(400 + i, 700)}", "en", "s", 1, 1, "n"))
    docs.append((200, prose(200, 20), "en", "s", 1, 1, "n"))
    want = {
        (d[0], item_id) for d in docs for item_id, item in items
        if len((item or "").split()) >= 5 and len(shingles(item) & shingles(d[1])) >= 0.8 * len(shingles(item))
    }
    got = find_leaks(spark.createDataFrame(docs, COLUMNS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(want) >= 9


def test_typographic_signs_separate_words(spark):
    plain = prose(70, 40).split()
    plain[10:10], plain[25:25] = ["it's"], ["don't - \"so\""]
    plain = " ".join(plain)
    curly = plain.replace("'", "\u2019").replace(" - ", "\u2014").replace('"so"', "\u201cso\u201d").replace(" ", "\u00a0", 5)
    benchmark = spark.createDataFrame([(1, plain)], "item_id long, text string")
    docs = spark.createDataFrame([(1, plain), (2, f"{prose(71)} {curly} {prose(72)}"), (3, curly)], "doc_id long, text string")
    assert {(r.doc_id, r.containment) for r in find_leaks(docs, benchmark).collect()} == {(1, 1.0), (2, 1.0), (3, 1.0)}
    assert {r.doc_id: r.class_id for r in similar_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}
