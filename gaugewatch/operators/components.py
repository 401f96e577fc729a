"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This shrinks any
graph, including long chains, by a constant factor. Iteration stops once the remaining edges fit in one small task.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewatch.operators.joins import lookup_join
from gaugewatch.sources.folders import materialize

MAX_TASK_EDGES = 50_000


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return one row per ``node`` in the edge list (``a``, ``b``), with a representative node as its ``component``."""
    contractions = []
    for iteration in itertools.count():
        edges_df = materialize(edges_df)
        if edges_df.count() <= max_task_edges:
            break
        contractions.append(materialize(_label_by_min_neighbour(edges_df, iteration)))
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", contractions[-1]), "b", contractions[-1]
        ).where(F.col("a") != F.col("b"))
        edges_df = edges_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    schema = edges_df.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).schema
    labels_df = edges_df.groupBy().applyInPandas(_label_in_task, schema)
    for contraction_df in reversed(contractions):
        labels_df = _relabel_nodes(contraction_df, "component", labels_df)
    return labels_df


def union_sets(parent: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find over ``edges`` (a 2 x N array of nodes). ``parent`` maps each node to the smallest in its set."""
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _label_by_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_priority("a"), build_priority("b")).alias("best"),
    )
    return endpoints_df.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, leaving unlabelled nodes unchanged."""
    mapping_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_new")
    )
    return (
        lookup_join(df, mapping_df, [node_col])
        .withColumn(node_col, F.coalesce("_new", node_col))
        .drop("_new")
    )


def _label_in_task(edges_pdf: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges_pdf["a"], edges_pdf["b"]]))
    return pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[union_sets(np.arange(len(nodes)), codes.reshape(2, -1))],
        }
    )
