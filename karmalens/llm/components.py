"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from karmalens.llm.frames import stored
from karmalens.session import get_shuffle_partitions, create_local_df

_MIN_HUB_DEGREE = 64


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its component's smallest node, the ``root``.

    Roots themselves are omitted. The algorithm takes O(log^2 n) iterations for n nodes, and the
    edge count never grows. To limit skew, hubs (nodes with more than one partition's share of the
    edges) are salted across several tasks.
    """
    edges_df = stored(_canonicalize_edges(pairs_df), "edges")
    hub_threshold = max(
        2 * edges_df.count() / get_shuffle_partitions(pairs_df.sparkSession),
        _MIN_HUB_DEGREE,
    )
    while True:
        converged, hubs_df = _check_convergence_and_find_hubs(edges_df, hub_threshold)
        if converged:
            return edges_df
        edges_df = stored(_small_star(_large_star(edges_df, hubs_df), hubs_df), "edges")


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return edges_df.filter(col("node") != col("root")).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "root", "root", "node").alias("node", "other")
    )


def _check_convergence_and_find_hubs(
    edges_df: DataFrame, hub_threshold: float
) -> tuple[bool, DataFrame]:
    """Return whether the graph has converged, and a broadcast DataFrame of its hubs.

    The graph has converged when every node with a smaller neighbor has degree 1. There are fewer
    hubs than shuffle partitions, so they are safe to collect.
    """
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("lowest"))
    )
    is_converged = (col("links") == 1) | (col("lowest") > col("node"))
    num_salts = ceil(col("links") / hub_threshold)
    hub = when(num_salts > 1, struct("node", "lowest", num_salts))
    num_unconverged, hub_rows = node_stats_df.agg(
        count_if(~is_converged), collect_list(hub)
    ).collect()[0]
    ddl = "node bigint, hub_lowest bigint, salts bigint"
    return not num_unconverged, broadcast(
        create_local_df(edges_df.sparkSession, hub_rows, ddl)
    )


def _add_min_neighbor(adjacency_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of ``other`` per node, or per salt bucket for hubs."""
    salted_window = Window.partitionBy("node", pmod(xxhash64("other"), "salts"))
    return adjacency_df.join(hubs_df, "node", "left").withColumn(
        "lowest", F.min("other").over(salted_window)
    )


def _large_star(edges_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors_df = _add_min_neighbor(
        _symmetrize_edges(edges_df), hubs_df
    ).filter(col("other") > col("node"))
    return larger_neighbors_df.select(
        "other", least("node", "lowest", "hub_lowest")
    ).toDF("node", "root")


def _small_star(edges_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    neighbors_df = _add_min_neighbor(
        edges_df.withColumnRenamed("root", "other"), hubs_df
    )
    src_node = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return _canonicalize_edges(
        neighbors_df.select(src_node.alias("a"), col("lowest").alias("b"))
    )
