"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

A random forest of shallow trees generates candidate rules: each path from a root is a conjunction of feature
thresholds. L1-regularized (lasso) logistic regression then selects and weights a small subset. The resulting model
is a short sum of ``CASE`` terms, which is human-readable and compiles like any other Spark column expression.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    """A comparison (``<=`` or ``>``) of one feature against a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"`{self.statistic}` {self.comparison} {self.threshold!r}D"

    def holds(self, features: Column) -> Column:
        """Return a boolean column that evaluates the condition on a feature struct."""
        value = features[self.statistic]
        return (
            value > self.threshold
            if self.comparison == ">"
            else value <= self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a feature struct."""
        terms = (
            F.when(
                reduce(and_, (condition.holds(features) for condition in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        log_odds = F.aggregate(
            F.array(F.lit(self.intercept), *terms),
            F.lit(0.0),
            lambda acc, term: acc + term,
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda term: -abs(term[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(
                    f"{weight:+.3f} if {_rule_to_sql(rule)}"
                    for rule, weight in ranked_rules
                ),
            ]
        )

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        """Deserialize a model from the output of ``to_json``."""
        model = json.loads(json_str)
        return cls(
            model["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in model["rules"]
            },
        )


def fit_rules(
    examples: DataFrame,
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to rows with a ``label`` of 0 or 1. All other columns are features and must be non-null.

    A higher ``penalty`` selects fewer rules. If no rules are generated, as with single-class or empty input, the
    model predicts the smoothed prior of label 1. The examples are scanned many times.
    """
    feature_names = [name for name in examples.columns if name != "label"]
    [(num_positive, num_negative)] = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).collect()
    rules = []
    if num_positive and num_negative:
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=2,
            seed=seed,
        )
        forest_model = forest.fit(
            examples.select(
                "label", array_to_vector(F.array(*feature_names)).alias("features")
            )
        )
        rules = sorted(set(tree_paths(forest_model.toDebugString, feature_names)))
        if forest_model.totalNumNodes > num_trees and not rules:
            raise RuntimeError(
                "the forest has splits, but Spark describes them in a form that is not known here"
            )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})
    rule_indicators = F.expr(
        f"array({', '.join(f'double({_rule_to_sql(rule)})' for rule in rules)})"
    )
    # Disable standardization so that low-support rules are penalized the most.
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=penalty,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    lasso_model = lasso.fit(
        examples.select("label", array_to_vector(rule_indicators).alias("features"))
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def tree_paths(description: str, feature_names: Sequence[str]) -> Iterator[Rule]:
    """Parse a tree model's ``toDebugString`` and yield the path to each node, keeping only the tightest bounds."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH.findall(description):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison, float(threshold)
        )
        tightest = {
            (condition.statistic, condition.comparison): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest.values()))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
