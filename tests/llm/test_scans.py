"""Personal data, secrets and text statistics against plain regular expressions."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from reelhouse.llm import spans
from reelhouse.llm.quality_rules import COUNTS, apply_quality_rules, count_text
from reelhouse.llm.sanitise import find_private_spans, identifiers, sanitise
from reelhouse.llm.secret_scan import find_secrets
from reelhouse.llm.words import WORD_BYTES, slices
from texts import COLUMNS, prose, rows


def luhn(value):
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", value))]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def size(value):
    return len(re.sub("[^0-9]", "", value))


PRIVATE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= size(v) <= 19 and luhn(v)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= size(v) <= 15),
]


def test_identifiers_match_plain_patterns(spark):
    # Made-up addresses, numbers and fragments of them.
    rng, pieces = random.Random(4), ["a@b.c", ".", "@", "_", "4111111111111111", " ", "+1", "(555)", "0123", "12.3.4.5", "é", "😀", "256", "-", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(500)] + ["1" * 50_000, "a" * 50_000 + "@", None]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in table.select("text", spans.write(identifiers("text")).alias("found")).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, p, ok in PRIVATE for m in re.finditer(p, row.text or "") if ok(m[0])]
        assert row.found == ",".join(want)


def test_word_that_always_stands_by_an_address_is_removed(spark):
    # A made-up nickname beside a made-up address, in different surroundings, and the same address alone.
    docs = [(i, f"{prose(i, 30)} Zorblax wrote from zed@example.org and {prose(50 + i, 30)}", f"s{i}") for i in range(6)]
    docs += [(100 + i, prose(100 + i, 60), "s") for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string, base string")
    terms = {s.value for r in find_private_spans(table).collect() for s in r.terms}
    assert "zorblax" in terms
    clean = {r.doc_id: r.text for r in sanitise(table).collect()}
    assert all("[term]" in clean[i] and "[email]" in clean[i] and "Zorblax" not in clean[i] for i in range(6))
    assert all(clean[i] == text for i, text, _ in docs[6:])


def test_names_beside_identifiers_seen_once_are_removed(spark):
    # Made-up people: each address and number occurs once, first names are shared, and one document has a near copy.
    first, docs = ["ann", "bob", "mia"], []
    for i in range(12):
        name = first[i % 3]
        docs.append((i, f"{prose(i, 40)} {name.title()} Q{'uxyz'[i % 4]}{'abc'[i % 3]}ill: {name}.{i}@example.org {prose(50 + i, 40)}"))
    docs += [(20, f"{prose(90, 40)} call Ann at +1 555 010 9{100 + i} {prose(91, 40)}") for i in range(2)]
    docs += [(100 + i, f"{prose(100 + i, 80)} of") for i in range(300)]
    clean = {r.doc_id: r.text for r in sanitise(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert not any(re.search("ann|bob|mia", clean[i], re.I) for i in [*range(12), 20])
    words = lambda texts: sum(len(t.split()) for t in texts)
    removed = sum(t.count("[term]") for t in clean.values()) - 13
    assert removed < 0.01 * words(clean.values())
    assert clean[20].count("[term]") < 5  # its near copy is no second place


def test_many_matches_in_one_text(spark):
    """Made-up addresses by the thousand: replaced one by one, in time that grows with their number."""
    text = "".join(f"é{i}, a{i}@b.cd " for i in range(20_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = table.select(spans.replace(F.col("text"), identifiers("text")).alias("t"), F.size(identifiers("text")).alias("n")).first()
    assert row.n == 20_000 and row.t == re.sub(r"a[0-9]+@b\.cd", "[email]", text)


def test_secrets_of_one_owner_look_live(spark):
    # Made-up credentials: one copied by many sources, one with a single owner.
    shared, own, random_key = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "OWNERS77" * 2, "xK9fQ2mZ7pL4vB8nR1tY6wC3"
    docs = [(i, f"see {shared} here", f"s{i}") for i in range(5)] + [(9, f"use {own} with {random_key}", "s1"), (10, None, None)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert [got[i].n_live for i in (0, 4, 9, 10)] == [0, 0, 2, 0]
    assert [s.kind for s in got[9].base] == ["access"] and [s.value for s in got[9].added] == [random_key]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples, repeated = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if triples[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_statistics_match_brute_force():
    rng, pieces = random.Random(5), ["a", "b", "é", " ", "  ", "\n", "\n\n", "#", "|", "\x1c", "\xa0", "a b a\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(500)] + [r[1] for r in rows()]
    got = count_text(pa.array(texts, pa.string())).to_pylist()
    assert [[g[c] for c in COUNTS[:5]] for g in got] == [brute_counts(t) for t in texts]


def test_regular_patterns_of_letters_do_not_collide():
    """Words of two letters in Thue-Morse order and its opposite, on which polynomial hashes modulo 2**64 agree."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    one, two = "".join("ab"[s] for s in signs), "".join("ba"[s] for s in signs)
    (part,) = slices(pa.array([f"{one} {two} {one}", "x" * (5 << 19) + f" {two}"]), 1 << 30)
    starts, ends, _ = part.spans(WORD_BYTES[part.data])
    first, second, third, _, last = part.hashes(starts, ends)
    assert first == third != second == last
    assert count_text(pa.array([f"{one}\n{two}"]))[0].as_py()["n_dup_lines"] == 0


def test_rules_reject_what_the_labels_mark(spark):
    good = [(i, prose(i, 80)) for i in range(80)]
    bad = [(100 + i, prose(i + 200, 80).replace(" ", "### ")) for i in range(40)]
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(None, 1), (5, None)]
    docs = spark.createDataFrame(good + bad + [(999, None)], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in apply_quality_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert all(got[i] for i, _ in good) and not any(got[i] for i, _ in bad) and got[999] is False


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    for table in (docs, docs.limit(0)):
        n = table.count()
        assert find_private_spans(table).count() == n and find_secrets(table).count() == n
        assert sanitise(table).columns == docs.columns
        assert apply_quality_rules(table, spark.createDataFrame([], "doc_id long, quality int")).count() == n
