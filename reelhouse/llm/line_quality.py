"""Quality classifier: a linear-chain conditional random field over the lines of a text.

Junk comes in runs of lines: menus, tables of symbols, repeated phrases. Every
line is labelled good or bad from what it looks like, what its neighbours look
like and how labels follow each other. Forward-backward gives each line's
probability to be good; weighted by length, these make up the text's quality,
which a logistic curve turns into a score.

Only whole documents carry labels, so training starts with a document's label
on all its lines. Lines of bad documents that look good to the first model are
then relabelled, and the model is fitted again.

Empty texts and texts without a line count as bad as the emptiest line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import fold, label_sample, read_table
from reelhouse.llm.words import WORD_BYTES, byte_table, repeats, rows_of, slices

_SHARES = [byte_table(b"#*$%&|<>"), byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_table(b"0123456789"), byte_table(b"!?"), byte_table(b".,;:")]
OWN = len(_SHARES) + 5
NEIGHBOUR = [*range(len(_SHARES)), OWN - 2, OWN - 1]
WIDTH = OWN + 2 * (len(NEIGHBOUR) + 1)


@dataclass
class Lines:
    """The lines of some texts: features, lengths and each text's first line."""

    features: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def read_lines(part) -> Lines:
    """Features of all lines of a slice, neighbours included."""
    data = part.data
    begin, end, first = part.spans(data != 10)
    length = end - begin
    out = np.zeros((len(begin), OWN))

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[end] - total[begin]

    for i, members in enumerate(_SHARES):
        out[:, i] = np.sqrt(inside(members[data]) / np.maximum(length, 1))
    starts, ends, first_word = part.spans(WORD_BYTES[data])
    words = part.hashes(starts, ends)
    line = np.searchsorted(begin, starts, "right") - 1
    count = np.bincount(line, minlength=len(begin))
    out[:, -5] = np.log1p(length) / 5
    out[:, -4] = np.minimum(np.bincount(line, ends - starts, len(begin)) / np.maximum(count, 1), 30) / 10
    out[:, -3] = np.log1p(count) / 3
    out[:, -2] = np.bincount(line[repeats(words, line)[1]], minlength=len(begin)) / np.maximum(count, 1)
    out[:, -1] = repeats(part.hashes(begin, end), rows_of(first))[0]
    text = rows_of(first)
    near = np.column_stack([out[:, NEIGHBOUR], np.ones(len(out))])
    before, after = np.zeros_like(near), np.zeros_like(near)
    if len(out) > 1:
        same = (text[1:] == text[:-1])[:, None]
        before[1:] = near[:-1] * same
        after[:-1] = near[1:] * same
    return Lines(np.column_stack([out, before, after]), length, first)


def marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of each transition.

    ``emission`` is the log odds of good. All texts advance together, one line
    a step; sorted by length, those still running are always the first ones.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), "left")
    weight = np.exp(transition)
    score = np.column_stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))])
    forward, backward = np.ones((len(emission), 2)), np.ones((len(emission), 2))
    for t in range(longest):
        at = begins[: active[t]] + t
        value = score[at] if t == 0 else (forward[at - 1] @ weight) * score[at]
        forward[at] = value / value.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = begins[: active[t + 1]] + t
        onward = score[at + 1] * backward[at + 1]
        value = onward @ weight.T
        backward[at] = value / value.sum(axis=1, keepdims=True)
        pair = forward[at][:, :, None] * weight * onward[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


@dataclass
class LineModel:
    weights: np.ndarray
    bias: float
    transition: np.ndarray
    slope: float = 1.0
    level: float = 0.0

    def quality(self, lines: Lines) -> np.ndarray:
        """Length-weighted share of good lines in each text; 0 for a text without lines."""
        good, _ = marginals(lines.features @ self.weights + self.bias, lines.first, self.transition)
        text, n = rows_of(lines.first), len(lines.first) - 1
        return np.bincount(text, good * lines.lengths, n) / np.maximum(np.bincount(text, lines.lengths, n), 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        quality = np.concatenate([np.zeros(0), *(self.quality(read_lines(part)) for part in slices(texts))])
        return 1 / (1 + np.exp(-(self.slope * quality + self.level)))


def fit_field(lines: Lines, good: np.ndarray, steps: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the line labels by gradient steps with momentum per weight (Adam)."""
    x = np.column_stack([lines.features, np.ones(len(lines.features))])
    inner = np.ones(len(good), bool)
    inner[lines.first[:-1][np.diff(lines.first) > 0]] = False
    seen = np.zeros((2, 2))
    at = np.flatnonzero(inner)
    np.add.at(seen, (good[at - 1], good[at]), 1)
    w = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, expected = marginals(x @ w[:-4], lines.first, w[-4:].reshape(2, 2))
        gradient = np.concatenate([x.T @ (good - p), (seen - expected).ravel()]) / len(good) - penalty * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(w[:-5], float(w[-5]), w[-4:].reshape(2, 2))


def _calibrate(model: LineModel, quality: np.ndarray, label: np.ndarray) -> None:
    """Fit the logistic curve from quality to the share of good documents."""
    x = np.column_stack([quality, np.ones(len(quality))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-2])
        w += np.clip(np.linalg.solve(hessian, x.T @ (label - p) - 1e-2 * w), -5, 5)
    model.slope, model.level = max(float(w[0]), 0.0), float(w[1])


def learn_line_quality(documents: DataFrame, labels: DataFrame, keep: Column | None = None, max_rows: int = 2_000) -> LineModel:
    """Fit the model on at most ``max_rows`` labelled documents of each label.

    ``keep`` restricts the labels, for example to training folds. With a single
    label, or none, every text gets the same middling score.
    """
    sample = label_sample(labels.filter("quality = 0"), "quality", max_rows, keep).unionByName(
        label_sample(labels.filter("quality = 1"), "quality", max_rows, keep)
    )

    def described(texts: pa.Array) -> pa.Array:
        features, lengths = [], []
        for part in slices(texts):
            lines = read_lines(part)
            for a, b in zip(lines.first[:-1], lines.first[1:], strict=True):
                features.append(lines.features[a:b].astype(np.float32).ravel())
                lengths.append(lines.lengths[a:b])
        return pa.StructArray.from_arrays(
            [pa.array(features, pa.list_(pa.float32())), pa.array(lengths, pa.list_(pa.int64()))], ["features", "lengths"]
        )

    shape = F.arrow_udf(described, "features array<float>, lengths array<long>")
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("doc_id", shape("text").alias("d"), "label").select("doc_id", "d.*", "label").toPandas()
    rows = rows[rows["lengths"].map(len) > 0].sort_values("doc_id", kind="stable")
    if rows["label"].nunique() < 2:
        return LineModel(np.zeros(WIDTH), 0.0, np.zeros((2, 2)), 0.0, 0.0)
    counts = rows["lengths"].map(len).to_numpy()
    lines = Lines(
        np.concatenate(rows["features"].to_list()).reshape(-1, WIDTH).astype(float),
        np.concatenate(rows["lengths"].to_list()), np.concatenate([[0], np.cumsum(counts)]),
    )
    label = rows["label"].to_numpy(int)
    good = np.repeat(label, counts)
    model = fit_field(lines, good)
    p, _ = marginals(lines.features @ model.weights + model.bias, lines.first, model.transition)
    model = fit_field(lines, np.where(good == 1, 1, (p > 0.7).astype(int)))
    _calibrate(model, model.quality(lines), label)
    return model


def quality_score(text: Column | str, model: LineModel) -> Column:
    """The probability that each text is of good quality."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth."""
    documents = read_table(spark, source_dir, "documents")
    model = learn_line_quality(documents, read_table(spark, source_dir, "labels"), fold("doc_id", 5) != 0)
    scored = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
