"""A quality classifier made of readable rules.

Small trees are grown on statistics of labelled texts.  Every path from a root is
a rule: a conjunction such as ``symbol_share > 0.02 AND distinct_share <= 0.4``.
A logistic regression with a lasso penalty weighs the rules, and most get weight
zero.  The rest compile into one column expression, so scoring a corpus needs no
model files and no Python.

Defined results: null and empty texts have all statistics 0 and get a score like
any text; when the labels hold a single class every score is that class, and
without labels it is 0.5; rows with a null label or id don't take part in
learning; repeated rows give repeated rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipflow.llm.expressions import let, whole_text, words
from zipflow.sinks.store import materialize

STATISTICS = ("log_words", "word_length", "distinct_share", "short_share", "repeat_share", "symbol_share",
              "upper_share", "digit_share", "mark_share", "line_repeat_share")


def statistics(text: Column) -> Column:
    """A struct of the statistics, all finite and independent of language."""
    text = whole_text(text)

    def measure(w: Column) -> Column:
        n, chars = F.greatest(F.size(w), F.lit(1)), F.greatest(F.char_length(text), F.lit(1))
        repeats = F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False))))
        lines = F.filter(F.split(text, "\n", -1), lambda line: line != "")

        def share(pattern: str) -> Column:
            return F.char_length(F.regexp_replace(text, f"[^{pattern}]+", "")) / chars

        values = (F.log1p(F.size(w).cast("double")), F.char_length(F.array_join(w, "")) / n,
                  F.size(F.array_distinct(w)) / n, F.size(F.filter(w, lambda x: F.char_length(x) <= 3)) / n,
                  repeats / n, share(r"#*$%&|<>@~^_=+\\{}\[\]"), share(r"\p{Lu}"), share(r"\p{N}"), share(".,;:!?"),
                  let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))) / F.greatest(F.size(x), F.lit(1))))
        return F.struct(*[v.alias(name) for name, v in zip(STATISTICS, values)])

    return let(words(text), measure)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is it above?, threshold) with its weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, stats: Column) -> Column:
        condition = F.lit(True)
        for name, above, limit in self.terms:
            condition = condition & (stats[name] > limit if above else stats[name] <= limit)
        return condition

    def __str__(self) -> str:
        return " AND ".join(f"{n} {'>' if above else '<='} {limit:g}" for n, above, limit in self.terms)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and a constant; the score is the logistic function of their sum."""

    rules: tuple[Rule, ...]
    constant: float

    def score(self, text: Column) -> Column:
        def value(stats: Column) -> Column:
            total = F.lit(self.constant)
            for rule in self.rules:
                total = total + F.when(rule.holds(stats), rule.weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))
        return let(statistics(text), value)


def tree_rules(description: str) -> list[Rule]:
    """Every path below a root in a forest's textual description, each once."""
    line = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)$")
    path: list[tuple[int, tuple[str, bool, float]]] = []
    found: dict[tuple, None] = {}
    for text in description.splitlines():
        if text.strip().startswith("Tree"):
            path = []
        elif match := line.match(text):
            depth, feature, sign, limit = match.groups()
            path = [p for p in path if p[0] < len(depth)]
            path.append((len(depth), (STATISTICS[int(feature)], sign == ">", float(limit))))
            found[tuple(sorted({term for _, term in path}))] = None
    return [Rule(terms) for terms in found]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          most_rows: int = 40_000, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn a rule model from labelled documents (label 0 or 1).

    With more than ``most_rows`` labels, about that many are used, chosen by a
    hash of the id.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max(label).cast("double").alias("label"))
    share = most_rows / max(marked.count(), 1)
    if share < 1:
        marked = marked.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    learned = materialize(docs.join(materialize(marked, "labels"), doc_id).select(
        "label", statistics(F.col(text)).alias("s")).select("label", "s.*"), "labelled-statistics")
    sums = learned.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    if not sums["n"] or sums["ones"] in (0, sums["n"]):
        return RuleModel((), 0.0 if not sums["n"] else (20.0 if sums["ones"] else -20.0))

    data = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(learned)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(data)
    rules = tree_rules(forest.toDebugString)
    stats = F.struct(*[F.col(s) for s in STATISTICS])
    fired = learned.select("label", *[r.holds(stats).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(fired)
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        fired.select("label", "features"))
    weighted = [Rule(r.terms, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleModel(tuple(weighted), float(lasso.intercept))
