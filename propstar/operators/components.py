"""Connected components of a graph given as an edge list.

Edges are rewritten until every node points directly to the smallest node in its component. The rewrites are the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten
paths geometrically and never add edges. Between rounds, each task runs a local union-find on its own edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.operators.joins import skew_safe_join
from propstar.runtime import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the smallest connected node.

    The smallest node of each component is omitted. Each task buffers about ``edges_per_chunk`` edges at a time.
    """
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    parent_edges = valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        partitioned_edges = parent_edges.distinct().repartitionByRange("parent", "node")
        parent_edges = materialize(
            _merge_within_partitions(partitioned_edges, edges_per_chunk), "links"
        )
        if _has_converged(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to a DataFrame with one row per node. Isolated nodes are singletons."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("component_size")
    )
    labelled = nodes.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
    return skew_safe_join(labelled, sizes, ["component"]).fillna(1, "component_size")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    with_grandparents = skew_safe_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return with_grandparents.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return skew_safe_join(edges, _min_parents(edges), ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest: no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (member, as_child, as_parent)"
    )
    role_counts = endpoints.groupBy("member").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("ties")
    )
    return role_counts.filter(F.col("ties") > 1).isEmpty()


def _merge_within_partitions(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Run union-find on each chunk of edges, pointing every node to the smallest node in its chunk-local component."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def union_find(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        chunk = pa.Table.from_batches(batches)
        node_ids = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(chunk[column], node_ids).to_numpy()
            for column in ("node", "parent")
        )
        root = np.arange(len(node_ids))
        while not np.array_equal(root[src], root[dst]):
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(non_roots), "parent": node_ids.take(root[non_roots])}
        )

    def merge_chunks(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                buffer.append(batch.slice(start, edges_per_chunk))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_per_chunk:
                    yield union_find(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield union_find(buffer)

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(merge_chunks, f"node {node_type}, parent {node_type}")
