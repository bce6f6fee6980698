"""Toxicity: a learned lexicon, matched with misspellings and read in context.

The lexicon is learned from labelled documents. Words and word beginnings that
occur in toxic documents far more often than chance allows become its terms;
occurrences count by the word before them, so a sentence that was copied a
thousand times counts once. The terms form a trie, which is intersected with a
Levenshtein automaton of distance one: reading a word letter by letter keeps the
set of trie nodes that it can still reach. These sets are numbered as they
occur, so a word costs one lookup per letter and most words end after a few.

A term counts as abuse unless the window around it shows a quotation. A logistic
model over the counts of a text, fitted on labelled documents, gives its score.
Null and empty texts hold no term and get the score of such texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import fold, label_sample, read_table
from reelhouse.llm.words import letter_bytes, slices
from reelhouse.session import checkpoint_root

MIN_TERM, MIN_FUZZY = 4, 5
FEATURES = ["exact", "misspelled", "quoted", "density"]
# Languages open and close with different signs, so their sides decide; an apostrophe has a letter on its outer side.
_OPENING = re.compile(r"(?<!\w)(?:[\"“”„‘’`»](?=\S)|«)")
_CLOSING = re.compile(r"(?:(?<=\S)[\"“”‘’`«]|»)(?!\w)")


class LexiconAutomaton:
    """Finds words that begin with a term or differ from one by a single edit."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.length = [0]  # of the term that ends at a node, else 0
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.length.append(0)
                node = self.children[node][letter]
            self.length[node] = len(term)
        start = frozenset([(0, 0, "")])
        self.numbers = {start: 0}
        self.sets = [start]
        self.onward: list[dict[str, int]] = [{}]
        self.found = [self._found(start)]

    def _found(self, reached: frozenset) -> tuple[bool, bool]:
        """Whether a term has been read exactly, and whether a word that ends here is one edit from a term."""
        exact = any(not edits and not wait and self.length[node] for node, edits, wait in reached)
        near = any(not wait and self.length[node] >= MIN_FUZZY for node, _, wait in reached) or any(
            self.length[child] >= MIN_FUZZY
            for node, edits, wait in reached
            if not edits and not wait
            for child in self.children[node].values()
        )
        return exact, near

    def _step(self, reached: frozenset, letter: str) -> frozenset:
        """Trie nodes after one more letter, each with its edits and a letter owed by a swap."""
        out = set()
        for node, edits, wait in reached:
            if wait:
                if letter == wait:
                    out.add((node, edits, ""))
                continue
            below = self.children[node]
            if letter in below:
                out.add((below[letter], edits, ""))
            if not edits:
                out.add((node, 1, ""))
                for other, child in below.items():
                    out.add((child, 1, ""))
                    if letter in self.children[child]:
                        out.add((self.children[child][letter], 1, ""))
                        out.add((self.children[child][letter], 1, other))
        return frozenset(out)

    def match(self, word: str) -> int:
        """2: the word begins with a term; 1: it is one edit from a term; 0: neither."""
        state = 0
        for letter in word:
            onward = self.onward[state].get(letter)
            if onward is None:
                reached = self._step(self.sets[state], letter)
                onward = self.numbers.get(reached)
                if onward is None:
                    onward = self.numbers[reached] = len(self.sets)
                    self.sets.append(reached)
                    self.onward.append({})
                    self.found.append(self._found(reached))
                self.onward[state][letter] = onward
            state = onward
            if self.found[state][0]:
                return 2
            if not self.sets[state]:
                return 0
        return int(self.found[state][1])


@dataclass
class ToxicityModel:
    """Terms, innocent words that resemble them, and the weights of the counts."""

    terms: list[str]
    innocent: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES)))
    bias: float = -10.0
    _automaton: LexiconAutomaton | None = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def match(self, word: str) -> int:
        if self._automaton is None:
            self._automaton = LexiconAutomaton(self.terms)
        kind = self._automaton.match(word)
        return 0 if kind == 1 and word in self.innocent else kind

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: log counts of abusive, misspelled and quoted terms, and terms to a thousand words."""
        out = np.zeros((len(texts), len(FEATURES)))
        if not self.terms:
            return out
        for part in slices(pc.utf8_lower(texts)):
            starts, ends, first = part.spans(letter_bytes(part.data))
            _, example, word = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
            whole = part.data.tobytes()
            spans = zip(starts[example].tolist(), ends[example].tolist(), strict=True)
            kinds = np.array([self.match(whole[a:b].decode("utf-8", "replace")) for a, b in spans], np.int8)[word]
            for i in np.flatnonzero(kinds):
                row = int(np.searchsorted(first, i, "right") - 1)
                # With the words around the window, whose letters tell apostrophes from quotation marks.
                low = starts[i - 5] if i - 5 >= first[row] else part.offsets[row]
                high = ends[i + 5] if i + 5 < first[row + 1] else part.offsets[row + 1]
                column = 2 if self._quoted(whole[low : ends[i]], whole[starts[i] : high]) else 2 - int(kinds[i])
                out[part.first_row + row, column] += 1
            at = slice(part.first_row, part.first_row + part.rows)
            out[at, 3] = 1000 * out[at, :2].sum(axis=1) / np.maximum(np.diff(first), 1)
        return np.log1p(out)

    @staticmethod
    def _quoted(before: bytes, after: bytes) -> bool:
        """Whether a quotation opens in the text up to a word and closes in the text from it on."""
        before, after = before.decode("utf-8", "replace"), after.decode("utf-8", "replace")
        return bool(_OPENING.search(before) and _CLOSING.search(after))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights + self.bias)))


def _term_counts(sample: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: different words before it in toxic and in clean documents."""
    words = sample.select("label", F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+").alias("w"))
    pairs = words.select(
        "label",
        F.inline(F.transform("w", lambda x, i: F.struct(x.alias("word"), F.when(i > 0, F.get("w", i - 1)).alias("before")))),
    )
    contexts = pairs.filter(F.length("word") >= MIN_TERM).groupBy("word", F.xxhash64("before").alias("before")).agg(
        F.max("label").alias("toxic"), F.max(1 - F.col("label")).alias("clean")
    )
    return contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _choose_terms(counts: DataFrame, max_terms: int, chance: float) -> list[str]:
    """Word beginnings found in toxic documents only, more often than ``chance`` allows, without their extensions."""
    total = counts.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).first()
    if not total.t or not total.c:
        return []
    least = max(3, int(np.ceil(np.log(chance) / np.log(total.t / (total.t + total.c)))))
    stems = counts.filter("toxic > 0").select(
        F.explode(F.sequence(F.lit(MIN_TERM), F.length("word"))).alias("n"), "word"
    ).select(F.substring("word", F.lit(1), F.col("n")).alias("stem")).distinct()
    every = counts.select(F.explode(F.sequence(F.lit(MIN_TERM), F.length("word"))).alias("n"), "word", "toxic", "clean")
    sums = every.groupBy(F.substring("word", F.lit(1), F.col("n")).alias("stem")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    good = sums.join(stems, "stem", "left_semi").filter((F.col("toxic") >= least) & (F.col("clean") * 50 <= F.col("toxic")))
    rows = {r.stem: r.toxic for r in good.orderBy(F.desc("toxic"), "stem").limit(max_terms).collect()}
    chosen: dict[str, int] = {}
    for stem in sorted(rows, key=lambda s: (len(s), s)):
        parent = next((stem[:n] for n in range(len(stem) - 1, MIN_TERM - 1, -1) if stem[:n] in chosen), None)
        if parent is None:
            chosen[stem] = rows[stem]
        elif rows[stem] >= 0.95 * chosen[parent]:  # nearly the same occurrences, spelled out further
            del chosen[parent]
            chosen[stem] = rows[stem]
    return sorted(chosen)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method; abusive counts never lower a score."""
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    ridge = np.diag([penalty * len(x)] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + ridge + 1e-9 * np.eye(len(w)), x1.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return w[:-1], float(w[-1])


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, keep: Column | None = None, max_rows: int = 5_000, max_terms: int = 5_000,
    chance: float = 1e-7,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents of each label.

    ``keep`` restricts the labels, for example to training folds. Without
    documents of both labels the model scores every text near zero.
    """
    checkpoint_root(documents.sparkSession)
    sample = label_sample(labels.filter("toxic = 1"), "toxic", max_rows, keep).unionByName(
        label_sample(labels.filter("toxic = 0"), "toxic", max_rows, keep)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label").distinct().checkpoint()
    counts = _term_counts(texts).checkpoint()
    model = ToxicityModel(_choose_terms(counts, max_terms, chance))
    if not model.terms:
        return model

    def resembles(words: pa.Array) -> pa.Array:
        return pa.array([model.match(w) == 1 for w in words.to_pylist()], pa.bool_())

    near = counts.filter("clean > 0").filter(F.arrow_udf(resembles, "boolean")("word"))
    innocent = {r.word for r in near.select("word").collect()}
    model = ToxicityModel(model.terms, innocent)

    def features(values: pa.Array) -> pa.Array:
        return pa.array(list(model.features(values)), pa.list_(pa.float64()))

    rows = texts.select(F.arrow_udf(features, "array<double>")("text").alias("x"), "label").toPandas()
    model.weights, model.bias = _fit(np.stack(rows["x"]), rows["label"].to_numpy(float))
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that each text is toxic."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out third."""
    documents = read_table(spark, source_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, source_dir, "labels"), fold("doc_id", 3) != 1)
    scored = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
