"""Quality classifier: a sparse ensemble of rules on text statistics.

A small forest is grown on labelled documents. Every path from a root to a node
is a rule, a conjunction of comparisons such as ``upper > 0.4 and words > 30``.
A logistic regression with a lasso penalty gives most rules weight zero, and
the rest are compiled into one Spark column expression, so that scoring is plain
arithmetic on the statistics of a text.

Training uses at most ``MAX_LABELLED`` documents; every text is scored.

Defined cases: a null or empty text has statistics of 0 and is scored by the same
rules; very long texts are read whole; repeated rows score alike; with labels of
one class only the score is that class, without labels it is 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm import text as T

MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002
THRESHOLD = 0.5

#: Shares are of all bytes of a text, those of words and lines of their own number.
STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "marks", "bars", "new_words", "new_lines", "line_words")
_CLASSES = {
    "upper": T.byte_table(range(65, 91)),
    "digits": T.byte_table(range(48, 58)),
    "symbols": T.byte_table(b"#*$%&<>@^~_=+{}[]\\/"),
    "marks": T.byte_table(b".,;:!?"),
    "bars": T.byte_table(b"|"),
}


class Rule(NamedTuple):
    """A conjunction of (statistic, above, threshold) and its weight."""

    tests: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        found = F.lit(True)
        for name, above, threshold in self.tests:
            found = found & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
        return found


class Ensemble(NamedTuple):
    rules: tuple[Rule, ...]
    offset: float


def _measure(piece: pa.RecordBatch) -> dict[str, np.ndarray]:
    data, offsets = T.utf8(piece.column("text"))
    words, lines = T.runs(data, offsets), T.runs(data, offsets, T.NOT_NEWLINE)
    n_bytes, n_words, n_lines = (np.maximum(np.diff(x), 1) for x in (offsets, words.rows, lines.rows))
    first = [T.per_row(~T.repeated(x.hashes, x.row_of())[1], x.rows) for x in (words, lines)]
    return {
        "words": np.diff(words.rows).astype(float),
        "word_length": T.per_row(words.ends - words.starts, words.rows) / n_words,
        **{name: T.per_row(members[data], offsets) / n_bytes for name, members in _CLASSES.items()},
        "new_words": first[0] / n_words,
        "new_lines": first[1] / n_lines,
        "line_words": np.diff(words.rows) / n_lines,
    }


def add_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``STATISTICS``."""
    return T.add_columns(docs, _measure, ", ".join(f"{x} double" for x in STATISTICS), keep)


def _paths(node, tests: tuple = ()) -> set[tuple]:
    """Conjunctions that lead to the nodes of a tree, the root excepted."""
    found = {tests} if tests else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), (*tests, (name, False, at))) | _paths(node.rightChild(), (*tests, (name, True, at)))
    return found


def fit(labelled: DataFrame, seed: int = 7) -> Ensemble:
    """Train on rows of (text, label). Their number must be bounded by the caller."""
    rows = add_statistics(labelled, ["label"]).checkpoint()
    classes = [r["label"] for r in rows.select("label").distinct().collect()]
    if len(classes) < 2:
        return Ensemble((), {(1,): 40.0, (0,): -40.0}.get(tuple(classes), 0.0))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(rows)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    rules = [Rule(tests) for tests in sorted(set().union(*(_paths(tree._call_java("rootNode")) for tree in forest.trees)))]
    names = [f"rule{k}" for k in range(len(rules))]
    held = rows.select("label", *[r.holds().cast("double").alias(n) for r, n in zip(rules, names, strict=True)])
    vectors = VectorAssembler(inputCols=names, outputCol="held").transform(held).select("label", "held")
    lasso = LogisticRegression(featuresCol="held", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, maxIter=40).fit(vectors)
    weighted = (r._replace(weight=float(w)) for r, w in zip(rules, lasso.coefficients, strict=True))
    return Ensemble(tuple(r for r in weighted if r.weight), float(lasso.intercept))


def compile_score(ensemble: Ensemble) -> Column:
    """The probability of label 1 as an expression over the columns ``STATISTICS``."""
    total = F.lit(ensemble.offset)
    for rule in ensemble.rules:
        total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, ensemble: Ensemble, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with their statistics, ``score`` and ``predicted`` (1 from ``THRESHOLD`` on)."""
    return add_statistics(docs, keep).withColumn("score", compile_score(ensemble)).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
