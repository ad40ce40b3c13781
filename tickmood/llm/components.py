"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps is logarithmic in the component size, and no step collects a node's neighbours into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from tickmood.llm.frames import Materializer, salted_join


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``id`` in the edge list ``pairs_df`` (``a``, ``b``) to its ``component``.

    A component is identified by its minimum id, which does not get a row of its own.
    """
    oriented_df = pairs_df.filter("a <> b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges_df = materialize(oriented_df.distinct())
    while True:
        reversed_df = edges_df.select(
            col("other").alias("node"), col("node").alias("other")
        )
        nodes_df = materialize(_find_min_neighbours(edges_df.union(reversed_df)))
        # Converged once the graph is a star forest: every node with a smaller neighbour has degree 1.
        if nodes_df.filter("smallest < node AND count > 1").isEmpty():
            return edges_df.toDF("id", "component")
        edges_df = materialize(_relink_edges(reversed_df, nodes_df))
        nodes_df = _find_min_neighbours(edges_df)
        edges_df = materialize(
            _relink_edges(edges_df, nodes_df)
            .union(nodes_df.select("node", "smallest"))
            .distinct()
        )


def relabel_by_component(
    df: DataFrame, id_col: str, components_df: DataFrame, by: str
) -> DataFrame:
    """Replace each id in ``id_col`` with its component, if any. ``by`` is used to salt rows that share an id."""
    labelled_df = salted_join(
        df, components_df.toDF(id_col, "_component"), [id_col], by, how="left"
    )
    return labelled_df.withColumn(id_col, coalesce("_component", id_col)).drop(
        "_component"
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(
        F.min("other").alias("smallest"), count("*").alias("count")
    )


def _relink_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Link each edge's ``other`` endpoint to the minimum id among its ``node`` and that node's neighbours."""
    joined_df = salted_join(edges_df, nodes_df, ["node"], by="other", uses=nodes_df)
    relinked_df = joined_df.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )
    return relinked_df.filter("node <> other")
