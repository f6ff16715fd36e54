"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from notecast.llm.steps import store, materialize_and_sum, stored_step


@stored_step
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. Root nodes have no output row. The number of iterations
    is logarithmic in the node count.
    """
    src, dst = edges.columns
    links = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        links = store(links.distinct())
        neighbours = links.union(links.select("root", "node")).groupBy("node")
        # Converged (all components are stars) once every node with a smaller neighbour has degree 1.
        min_neighbours, num_unconverged = materialize_and_sum(
            neighbours.agg(F.min("root").alias("lowest"), count("*").alias("degree")),
            (col("lowest") < col("node")) & (col("degree") > 1),
        )
        if not num_unconverged:
            return links
        links = _small_star(_large_star(links, min_neighbours))


def _large_star(links: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_by_root = min_neighbours.select(col("node").alias("root"), "lowest")
    return links.join(min_by_root, "root").select(
        "node", least("root", "lowest").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = store(links.groupBy("node").agg(F.min("root").alias("lowest")))
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return links.join(min_neighbours, "node").select(
        relinked_node.alias("node"), col("lowest").alias("root")
    )
