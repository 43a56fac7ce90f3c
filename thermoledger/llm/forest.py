"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thermoledger.storage import create_work_folder


def _subtree_to_sql(nodes: dict[int, Row], node_id: int) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
    condition = (
        f"f[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    )
    return f"IF({condition}, {_subtree_to_sql(nodes, node.leftChild)}, {_subtree_to_sql(nodes, node.rightChild)})"


@dataclass(frozen=True)
class SqlForest:
    """A random forest stored as portable text, with one SQL expression per tree over a feature array ``f``."""

    trees: tuple[str, ...]

    @classmethod
    def train(
        cls, training_df: DataFrame, num_trees: int, max_depth: int, seed: int
    ) -> SqlForest:
        """Fit on (features array<double>, label boolean). With empty input, the forest always predicts 1."""
        if training_df.isEmpty():
            return cls(("1D",))
        spark = training_df.sparkSession
        estimator = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            seed=seed,
            featureSubsetStrategy="onethird",
        )
        vectors_df = training_df.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        # Save the model and read it back to get leaf class counts without using private APIs.
        model_path = f"{create_work_folder(spark, 'forest')}/model"
        estimator.fit(vectors_df).save(model_path)
        nodes_by_tree: dict[int, dict[int, Row]] = {
            tree_id: {} for tree_id in range(num_trees)
        }
        for row in spark.read.parquet(f"{model_path}/data").collect():
            nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
        return cls(tuple(_subtree_to_sql(tree, 0) for tree in nodes_by_tree.values()))

    def probability(self, features_column: str) -> Column:
        """Return the positive-class probability for the named feature array column, averaged over all trees."""
        return F.expr(
            f"transform(array(`{features_column}`), f -> ({' + '.join(self.trees)}) / {len(self.trees)})[0]"
        )
