"""Train a random forest with Spark ML and compile it to a SQL expression for inference."""

import re
from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")


def fit_forest(
    examples: DataFrame, num_trees: int, max_depth: int
) -> RandomForestRegressionModel:
    """Fit a random forest that predicts the probability that `label` is 1 from the `features` array.

    With 0/1 labels, regression trees choose the same splits as Gini trees, and their leaf values are probabilities.
    """
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    return regressor.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )


def forest_expression(forest: RandomForestRegressionModel, features_expr: str) -> str:
    """Return a SQL expression for the forest's prediction on the array `features_expr`.

    Unlike the model, the expression can score the elements of an array column inside a higher-order function.
    """
    tree_exprs = [
        _parse_subtree(iter(tree.toDebugString.splitlines()[1:]), features_expr)
        for tree in forest.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"


def _parse_subtree(lines: Iterator[str], features_expr: str) -> str:
    line = next(lines).strip()
    if leaf := _LEAF_PATTERN.fullmatch(line):
        return f"{leaf[1]}D"
    feature, threshold = _SPLIT_PATTERN.fullmatch(line).groups()
    left_expr = _parse_subtree(lines, features_expr)
    next(lines)
    return f"IF({features_expr}[{feature}] <= {threshold}D, {left_expr}, {_parse_subtree(lines, features_expr)})"
