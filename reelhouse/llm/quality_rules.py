"""Quality rules: a learned decision list over statistics of each text.

The statistics are plain counts (words, symbols, repeated lines and phrases,
...), so a verdict can be read and argued with. The list is learned by
sequential covering from labelled documents: a rule is a conjunction of
thresholds, grown one condition at a time on two thirds of the rows for the
best information gain, then pruned from its end on the other third. Rows that a
rule covers are set aside and the next rule is learned from the rest, until no
further rule is right more often than wrong. The result is an ordered
``CASE WHEN`` expression that Spark evaluates without Python.

Null and empty texts count as texts without words and fail the basic check.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.labelled import label_sample, read_table
from reelhouse.llm.words import WORD_BYTES, byte_table, repeats, rows_of, shingle_hashes, slices
from reelhouse.session import checkpoint_root

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct"]
_SYMBOLS = byte_table(b"#*$%&|<>")
_UPPER = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = byte_table(b"!?.,;:\"'()[]{}-_/\\")


def count_text(texts: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for every text of an Arrow column."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for part in slices(texts):
        at = slice(part.first_row, part.first_row + part.rows)
        inside = WORD_BYTES[part.data]
        starts, ends, first = part.spans(inside)
        words, of_word = part.hashes(starts, ends), rows_of(first)
        count = lambda rows: np.bincount(rows, minlength=part.rows)
        out["n_words"][at] = np.diff(first)
        out["word_chars"][at] = part.per_text(inside & ((part.data & 0xC0) != 0x80))
        out["n_symbols"][at] = part.per_text(_SYMBOLS[part.data])
        out["n_upper"][at] = part.per_text(_UPPER[part.data])
        out["n_marks"][at] = part.per_text(_MARKS[part.data])
        out["n_distinct"][at] = count(of_word[~repeats(words, of_word)[1]])
        line_starts, line_ends, first_line = part.spans(part.data != 10)
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines, of_line = part.hashes(line_starts[has_word], line_ends[has_word]), rows_of(first_line)[has_word]
        out["n_lines"][at] = count(of_line)
        out["n_dup_lines"][at] = count(of_line[repeats(lines, of_line)[1]])
        triples, first_triple = shingle_hashes(words, first, 3)
        often = np.flatnonzero(repeats(triples, rows_of(first_triple))[0])
        begin = often + np.repeat(first[:-1] - first_triple[:-1], np.diff(first_triple))[often]
        repeated = np.zeros(len(words), bool)
        for i in range(3):
            repeated[begin + i] = True
        out["n_repeat_words"][at] = count(of_word[repeated])
    return pa.StructArray.from_arrays([pa.array(out[name]) for name in COUNTS], COUNTS)


def text_statistics(text: Column | str) -> Column:
    """A struct of the counts in ``COUNTS`` for each whole text."""

    def counted(texts: pa.Array) -> pa.Array:
        return count_text(texts)

    return F.arrow_udf(counted, ", ".join(f"{name} long" for name in COUNTS))(text)


def measures() -> dict[str, Column]:
    """What rules compare with thresholds: shares of the counts, so that length alone decides little."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "symbol_share": F.col("n_symbols") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / chars,
        "mark_share": F.col("n_marks") / chars,
        "distinct_share": F.col("n_distinct") / words,
        "word_length": F.col("word_chars") / words,
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for condition in rule:
        out &= condition.covers(rows)
    return out


def _grow(rows: pd.DataFrame, bad: np.ndarray, candidates: list[Condition], max_conditions: int) -> Rule:
    """Add the condition with the best information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    masks = [c.covers(rows) for c in candidates]
    while len(rule) < max_conditions and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        now = np.log2(max(p, 1e-9) / (p + n))
        gains = []
        for mask in masks:
            p1, n1 = (mask & inside & bad).sum(), (mask & inside & ~bad).sum()
            gains.append(p1 * (np.log2(p1 / (p1 + n1)) - now) if p1 else 0.0)
        best = int(np.argmax(gains)) if gains else 0
        if not gains or gains[best] <= 1e-9:
            break
        rule, inside = (*rule, candidates[best]), inside & masks[best]
    return rule


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    inside = _covered(rule, rows)
    return float((inside & bad).sum() - (inside & ~bad).sum()) / max(int(inside.sum()), 1)


def _cuts(values: np.ndarray, bad: np.ndarray, count: int) -> np.ndarray:
    """Thresholds halfway between neighbouring quantiles of both labels, so that a gap between them is cut in its middle."""
    places = np.linspace(0, 1, count)
    marks = np.unique(np.concatenate([np.quantile(values[side], places) for side in (bad, ~bad) if side.any()]))
    return (marks[1:] + marks[:-1]) / 2


def learn_rules(rows: pd.DataFrame, max_rules: int = 16, max_conditions: int = 4, cuts: int = 48) -> list[Rule]:
    """Rules that reject a text, learned from measures with a 0/1 ``label`` (1: good).

    Without rows of both labels there is nothing to learn and the list is empty.
    """
    rows = rows.reset_index(drop=True)
    rules: list[Rule] = []
    names = list(measures())
    while len(rules) < max_rules and rows["label"].nunique() == 2:
        grow_part = np.arange(len(rows)) % 3 != 2
        grow, prune = rows[grow_part], rows[~grow_part]
        bad_grow, bad_prune = (grow["label"] == 0).to_numpy(), (prune["label"] == 0).to_numpy()
        if not bad_grow.any() or not len(prune):
            break
        candidates = [
            Condition(name, above, float(cut))
            for name in names
            for cut in _cuts(grow[name].to_numpy(), bad_grow, cuts)
            for above in (True, False)
        ]
        rule = _grow(grow, bad_grow, candidates, max_conditions)
        while len(rule) > 1 and _worth(rule[:-1], prune, bad_prune) >= _worth(rule, prune, bad_prune):
            rule = rule[:-1]
        if not rule or _worth(rule, prune, bad_prune) <= 0:
            break
        rules.append(rule)
        rows = rows[~_covered(rule, rows)].reset_index(drop=True)
    return rules


def rule_expression(rules: list[Rule]) -> Column:
    """The list as an ordered conditional: false at the first rule that holds, else true."""
    out = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def apply_quality_rules(documents: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict for every document.

    Reads ``doc_id`` and ``text`` of ``documents``, and ``doc_id`` and
    ``quality`` of ``labels``; at most ``max_training_rows`` labelled documents
    train the rules. One row per input row, repeated and null ids included.
    """
    checkpoint_root(documents.sparkSession)
    counted = documents.select("doc_id", text_statistics("text").alias("s")).select("doc_id", "s.*").checkpoint()
    sample = label_sample(labels, "quality", max_training_rows)
    training = counted.join(sample, "doc_id").select(*[m.alias(name) for name, m in measures().items()], "label", "doc_id")
    rules = learn_rules(training.toPandas().sort_values(["doc_id", "word_length"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id",
        *COUNTS[:5],
        failed.alias("base_failed"),
        (~failed & rule_expression(rules)).alias("kept"),
    )


def document_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the basic checks and the learned quality rules, with the counts behind the verdict."""
    return apply_quality_rules(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
