"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct

from gridtally.operators.skew import with_group_aggregate
from gridtally.session import checkpoint


def connected_components(
    edges_df: DataFrame, keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each node (`src_col`) to its component's smallest node (`dst_col`), which has no row.

    Edges are undirected and only connect nodes with the same `keys`.
    """

    def emit_edges(df: DataFrame, *endpoint_cols: tuple[str, str]) -> DataFrame:
        edge_structs = [
            struct(col(src).alias(src_col), col(dst).alias(dst_col))
            for src, dst in endpoint_cols
        ]
        return df.select(*keys, inline(array(*edge_structs)))

    def checkpoint_descending_edges(df: DataFrame) -> DataFrame:
        return checkpoint(df.filter(col(src_col) > col(dst_col)).distinct())

    def symmetrize(df: DataFrame) -> DataFrame:
        return emit_edges(df, (src_col, dst_col), (dst_col, src_col))

    def with_neighbourhood_min(df: DataFrame) -> DataFrame:
        df = df.withColumn("smallest", least(src_col, dst_col))
        return with_group_aggregate(
            df, [*keys, src_col], F.min, "smallest", spread_by=dst_col
        )

    def is_star_forest(df: DataFrame) -> bool:
        neighbours = symmetrize(df).groupBy(*keys, src_col)
        is_leaf_or_root = (count("*") == 1) | (F.min(dst_col) > col(src_col))
        return (
            neighbours.agg(is_leaf_or_root.alias("fits")).filter(~col("fits")).isEmpty()
        )

    edges_df = checkpoint_descending_edges(symmetrize(edges_df))
    while not is_star_forest(edges_df):
        larger_neighbours_df = with_neighbourhood_min(symmetrize(edges_df)).filter(
            col(dst_col) > col(src_col)
        )
        edges_df = checkpoint_descending_edges(
            emit_edges(larger_neighbours_df, (dst_col, "smallest"))
        )
        edges_df = checkpoint_descending_edges(
            emit_edges(
                with_neighbourhood_min(edges_df),
                (src_col, "smallest"),
                (dst_col, "smallest"),
            )
        )
    return edges_df
