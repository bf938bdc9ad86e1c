"""Forests stored as a table with one row per tree node and scored with generated SQL expressions."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import collect_at_most, create_local_dataframe
from creditgrove.functions.evaluation import large_array
from creditgrove.functions.numbers import double_sql, double_array_sql, sum_sql
from creditgrove.models.base import Forest
from creditgrove.models.features import required_value
from creditgrove.operators.columns import block_filter_pushdown
from creditgrove.schema import FEATURES, to_ddl

NODE_TYPES = {
    "node_id": "bigint",
    "tree_id": "bigint",
    "left_id": "bigint",
    "right_id": "bigint",
    "feature_slot": "int",
    "threshold": "double",
    "class_counts": "array<double>",
}
LEAF = -1

# The forest is embedded in the query plan sent to each task, so its size is checked on load.
MAX_NODES = 50_000


@dataclass(frozen=True)
class Node:
    """A decision tree node. Rows go left if the feature at index ``feature_slot`` is at most the threshold."""

    node_id: int
    tree_id: int
    left_id: int
    right_id: int
    feature_slot: int
    threshold: float
    class_counts: Sequence[float]

    @property
    def is_leaf(self) -> bool:
        """Whether the node is a leaf, in which case its child IDs and threshold are unused."""
        return self.feature_slot == LEAF

    @property
    def shares(self) -> list[float]:
        """The class proportions of the training rows that reached this node."""
        total = sum(self.class_counts)
        return [count / total for count in self.class_counts]


Path = tuple[Node, ...]


class NodeForest(Forest):
    """A forest over the 20 features that exposes its nodes for explaining predictions and recomputing class counts."""

    features = FEATURES

    def __init__(self, name: str, nodes: Iterable[Node]) -> None:
        self.name = name
        self.nodes = {node.node_id: node for node in nodes}
        split_nodes = [node for node in self.nodes.values() if not node.is_leaf]
        child_ids = {
            child_id
            for node in split_nodes
            for child_id in (node.left_id, node.right_id)
        }
        self.roots = sorted(
            (self.nodes[key] for key in self.nodes.keys() - child_ids),
            key=lambda root: root.tree_id,
        )
        if (
            not self.roots
            or not child_ids <= self.nodes.keys()
            or len(child_ids) != 2 * len(split_nodes)
        ):
            raise ValueError(f"model {name} does not consist of whole trees")

    @classmethod
    def from_table(cls, table: DataFrame, name: str | None = None) -> "NodeForest":
        """Load the named forest from a node table. ``name`` is optional if the table contains only one model."""
        model_df = table if name is None else table.where(F.col("model_name") == name)
        rows = collect_at_most(
            model_df.select("model_name", *NODE_TYPES), MAX_NODES, "the forest"
        )
        model_names = sorted({row.model_name for row in rows})
        if len(model_names) != 1:
            raise ValueError(
                f"expected one model{f' named {name}' if name else ''}, but found {model_names}"
            )
        return cls(model_names[0], (Node(*row[1:]) for row in rows))

    @property
    def num_trees(self) -> int:
        return len(self.roots)

    @cached_property
    def paths(self) -> list[list[Path]]:
        """The root-to-leaf paths of each tree. A leaf's index is its position in its tree's list."""
        return [list(self._paths_below((root,))) for root in self.roots]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the forest to a DataFrame with one row per node."""
        rows = ((self.name, *astuple(node)) for node in self.nodes.values())
        return create_local_dataframe(
            spark, rows, to_ddl({"model_name": "string"} | NODE_TYPES)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path, mode="overwrite")

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add a ``leaves`` column with the row's leaf index in each tree. A missing feature fails the job."""
        feature_exprs = {
            f"_{index}": required_value(name)
            for index, name in enumerate(self.features)
        }
        return (
            rows.withColumns(feature_exprs)
            .withColumn("leaves", self._leaves)
            .drop(*feature_exprs)
        )

    def sum_over_trees(
        self, path_to_vector: Callable[[Path], Sequence[float]]
    ) -> Column:
        """Return the element-wise sum of ``path_to_vector`` over the decision paths that end in a row's ``leaves``."""
        terms = defaultdict(list)
        for tree_index, paths in enumerate(self.paths):
            for dim, leaf_values in enumerate(zip(*map(path_to_vector, paths))):
                terms[dim] += (
                    [f"get({double_array_sql(leaf_values)}, get(leaves, {tree_index}))"]
                    if any(leaf_values)
                    else []
                )
        return large_array(map(sum_sql, terms.values())).cast("array<double>")

    def _with_votes(self, rows: DataFrame) -> DataFrame:
        return block_filter_pushdown(
            self.with_leaves(rows).withColumn("votes", self._votes).drop("leaves"),
            ["votes"],
        )

    @cached_property
    def _votes(self) -> Column:
        return self.sum_over_trees(lambda path: path[-1].shares)

    @cached_property
    def _leaves(self) -> Column:
        leaf_indices = {
            path[-1].node_id: index
            for paths in self.paths
            for index, path in enumerate(paths)
        }

        def to_sql(node: Node) -> str:
            if node.is_leaf:
                return str(leaf_indices[node.node_id])
            split_condition = f"_{node.feature_slot} <= {double_sql(node.threshold)}"
            return f"IF({split_condition}, {to_sql(self.nodes[node.left_id])}, {to_sql(self.nodes[node.right_id])})"

        return large_array(map(to_sql, self.roots))

    def _paths_below(self, path: Path) -> Iterator[Path]:
        if path[-1].is_leaf:
            yield path
            return
        for child_id in (path[-1].left_id, path[-1].right_id):
            yield from self._paths_below((*path, self.nodes[child_id]))
