"""Document quality as a sparse ensemble of rules over text statistics, scored by column expressions."""

from __future__ import annotations

import re
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents to learn from; those with the smallest hash of their id are taken.
FIT_DOCUMENTS = 10_000
TREES, DEPTH, LASSO, SEED = 20, 3, 0.002, 17

#: A statistic's name, whether it is above or at most a value, and that value.
Condition = tuple[str, bool, float]


class Rules(NamedTuple):
    """Log-odds of good quality: a constant, and a weight for each rule whose conditions all hold."""

    intercept: float
    weights: dict[frozenset[Condition], float]


def statistics(text: Column) -> dict[str, Column]:
    """Numbers about a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    return {
        "log_chars": F.log1p(F.length(text)),
        "chars_in_word": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / chars,
        "capitals": F.regexp_count(text, F.lit(r"[A-Z]")) / chars,
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        "lines": F.regexp_count(text, F.lit(r"\n")) / F.size(words),
    }


def with_statistics(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select("doc_id", *more, *(c.cast("double").alias(name) for name, c in statistics(F.col("text")).items()))


def tree_paths(description: str, names: list[str]) -> list[frozenset[Condition]]:
    """Every path from a root of the described trees to one of its nodes, as the conditions along it."""
    paths: dict[frozenset[Condition], None] = {}
    open_: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        while open_ and open_[-1][0] >= depth:
            open_.pop()
        if found := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            open_.append((depth, (names[int(found[1])], found[2] == ">", float(found[3]))))
            paths[frozenset(condition for _, condition in open_)] = None
    return list(paths)


def holds(rule: frozenset[Condition]) -> Column:
    return reduce(and_, [F.col(name) > value if above else F.col(name) <= value for name, above, value in sorted(rule)])


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Rules:
    """Learns from at most ``most`` rows of ``labels`` (doc_id, quality 0 or 1).

    A small forest proposes its paths as rules; a lasso logistic regression
    keeps the few that matter.  With labels of one kind or none, no rule is left.
    """
    chosen = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # Bounded by ``most``.
    rows = with_statistics(docs.join(F.broadcast(chosen), "doc_id"), "label").persist()
    try:
        good, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
        if good in (0, n):
            return Rules(3.0 if n and good == n else -3.0 if n else 0.0, {})
        names = list(statistics(F.lit("")))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, featuresCol="stats")
        trees = forest.fit(VectorAssembler(inputCols=names, outputCol="stats").transform(rows))
        rules = tree_paths(trees.toDebugString, names)
        marks = rows.select("label", *(holds(rule).cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)))
        marks = VectorAssembler(inputCols=marks.columns[1:], outputCol="features").transform(marks).select("label", "features")
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False).fit(marks)
        return Rules(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients, strict=True) if w})
    finally:
        rows.unpersist()


def score(docs: DataFrame, rules: Rules) -> DataFrame:
    """doc_id and score (0 to 1, higher for better quality) of every document; repeated rows are scored each."""
    odds = reduce(add, [F.when(holds(rule), w).otherwise(0.0) for rule, w in rules.weights.items()], F.lit(rules.intercept))
    return with_statistics(docs).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
