"""A random forest trained with Spark MLlib and compiled to a single SQL expression for inference."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class Split(NamedTuple):
    """An internal node of a decision tree. A leaf is represented by its predicted class, 0 or 1."""

    feature: int
    threshold: float
    at_most: "Split | int"
    above: "Split | int"


@dataclass(frozen=True)
class Forest:
    trees: tuple[Split | int, ...]

    def sql(self, features: Sequence[str]) -> str:
        """Return SQL for the fraction of trees that predict 1, given a SQL expression for each feature."""

        def node_to_sql(node: Split | int) -> str:
            if isinstance(node, int):
                return str(node)
            return f"IF({features[node.feature]} <= {node.threshold!r}D, {node_to_sql(node.at_most)}, {node_to_sql(node.above)})"

        return f"({' + '.join(map(node_to_sql, self.trees))}) / {len(self.trees)}"


def fit_forest(
    training_df: DataFrame, n_trees: int, max_depth: int, seed: int
) -> Forest:
    """Fit a random forest to a non-empty DataFrame with `features` (an array of doubles) and `label` (0 or 1)."""
    vectorized_df = training_df.select(
        array_to_vector(training_df["features"]).alias("features"), "label"
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        vectorized_df
    )
    return Forest(
        tuple(
            _parse_tree(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
    )


def _parse_tree(lines: Iterator[str]) -> Split | int:
    """Parse a tree from its debug string, since PySpark exposes the nodes only as text.

    A node is either `If`, a subtree, `Else` and another subtree, or a `Predict: <class>` leaf.
    """
    line = next(lines)
    if not (split_match := _SPLIT_PATTERN.search(line)):
        return int(float(line.split("Predict:")[1]))
    left_subtree = _parse_tree(lines)
    next(lines)
    return Split(
        int(split_match[1]), float(split_match[2]), left_subtree, _parse_tree(lines)
    )
