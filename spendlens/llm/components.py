"""Connected components of a graph whose edges are a DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import persist_table

#: Edges that a task contracts in memory.
TASK_EDGES = 500_000


class Forest:
    """Union-find over integer nodes; the smallest node of a set is its root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        top = node
        while (up := self.parent.get(top, top)) != top:
            top = up
        while node != top:
            self.parent[node], node = top, self.parent[node]
        return top

    def join(self, a: int, b: int) -> bool:
        """Merge two sets; False if they were one."""
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by one edge from each node to the smallest it is connected to."""
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column("node").to_pylist(), batch.column("root").to_pylist(), strict=True):
            forest.join(a, b)
    nodes = np.array([x for x in forest.parent if forest.root(x) != x], np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array([forest.root(x) for x in nodes.tolist()], pa.int64())], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node that is not its own root.

    `edges` has the integer columns `a` and `b`. Each round contracts the edges within partitions, links
    the roots that a node has in several partitions, and replaces roots by their own roots. A node has at
    most one row per partition, so no group grows with its component; these rows are equal in the end.
    """
    edges = persist_table(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "edges")
    while True:
        tasks = 1 + edges.count() // TASK_EDGES
        stars = persist_table(edges.coalesce(tasks).mapInArrow(_contract, "node long, root long"), "components")
        least = stars.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other"))
        up = least.select(F.col("node").alias("root"), F.col("root").alias("top"))
        open_ = least.where("root <> other").limit(1).count() or stars.join(up, "root", "left_semi").limit(1).count()
        if not open_:
            return stars.distinct()
        links = stars.join(least.select("node", F.col("root").alias("least")), "node")
        links = links.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")).select("e.*")
        jumped = links.join(up, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        edges = jumped.union(up.select(F.col("root").alias("node"), F.col("top").alias("root"))).where("node <> root").distinct()
        edges = persist_table(edges, "edges")
