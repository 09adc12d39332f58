"""Connected components and subtree sums for each tenant's graph.

Supply lanes and organisations have long chains and high-degree nodes, so these algorithms avoid hop-by-hop traversal
and enumerating neighbour pairs. Each iteration is materialized in the shared scratch folder to survive executor loss.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.session import materialize, materialize_with_metrics, portable

_ENDPOINT_COLUMNS = ("origin", "destination")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that appears in an edge with its connected ``component``.

    Each iteration merges every node into the lowest-hash node found to be connected to it, then drops
    the edges within merged groups. On average, this removes a constant fraction of the nodes.
    """
    active_edges_df = materialize(edges_df.select("tenant_id", "origin", "destination"))
    label_stack = []
    for seed in count():
        hashes = {
            f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in _ENDPOINT_COLUMNS
        }
        batch_labels_df = active_edges_df.withColumns(hashes).mapInPandas(
            _find_batch_components,
            "tenant_id string, node string, hash long, component string",
        )
        labels_df = materialize(
            batch_labels_df.groupBy("tenant_id", "node").agg(
                F.min(F.struct("hash", "component"))["component"].alias("component")
            )
        )
        label_stack.append(labels_df)
        for endpoint in _ENDPOINT_COLUMNS:
            active_edges_df = _relabel_nodes(active_edges_df, endpoint, labels_df)
        cross_group_edges_df = active_edges_df.where(
            F.col("origin") != F.col("destination")
        ).distinct()
        active_edges_df, edge_count = materialize_with_metrics(
            cross_group_edges_df, F.count("*")
        )
        if not edge_count:
            break
    components_df = label_stack.pop()
    while label_stack:
        components_df = materialize(
            _relabel_nodes(label_stack.pop(), "component", components_df)
        )
    return components_df


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unmatched nodes unchanged."""
    lookup_df = labels_df.select(
        "tenant_id", F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined_df = skew_safe_join(df, lookup_df, ["tenant_id", column])
    return joined_df.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


@portable
def _find_batch_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node in an Arrow batch of edges with the lowest-hash node connected to it within that batch."""
    for edges_pdf in batches:
        endpoints_pdf = pd.concat(
            edges_pdf[["tenant_id", endpoint, f"{endpoint}_hash"]].set_axis(
                ["tenant_id", "node", "hash"], axis=1
            )
            for endpoint in _ENDPOINT_COLUMNS
        )
        node_indices = (
            endpoints_pdf.groupby(["hash", "tenant_id", "node"]).ngroup().to_numpy()
        )
        nodes_pdf = endpoints_pdf.iloc[np.unique(node_indices, return_index=True)[1]]
        roots = find_component_roots(*np.split(node_indices, 2), len(nodes_pdf))
        yield nodes_pdf.assign(
            hash=nodes_pdf["hash"].to_numpy()[roots],
            component=nodes_pdf["node"].to_numpy()[roots],
        )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, given zero-based edge endpoints ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def compute_subtree_sums(
    nodes_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Sum ``value_columns`` over each node and its descendants, given rows of ``tenant_id``, ``node`` and ``parent``.

    Uses pointer doubling: after k iterations a node has summed 2^k levels and points to its 2^k-th ancestor, which
    receives its sums next. There is one row per node throughout. Pointers that never become null end up on a cycle;
    every node on a cycle gets the total of the cycle and all its descendants, counting each node once.
    """
    keys = ["tenant_id", "node"]
    sum_columns = [f"sum_{name}" for name in value_columns]
    parents_df = nodes_df.select(
        "tenant_id", F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    state_df = materialize(
        skew_safe_join(nodes_df, parents_df, ["tenant_id", "parent"]).select(
            *keys,
            "ancestor",
            F.col("node").alias("least"),
            *value_columns,
            *(F.col(v).alias(s) for v, s in zip(value_columns, sum_columns)),
        )
    )
    ancestor_count = None
    for iteration in count(1):
        ancestors_df = state_df.select(
            "tenant_id",
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "least").alias("above"),
        )
        descendant_sums_df = state_df.groupBy(
            "tenant_id", F.col("ancestor").alias("node")
        ).agg(
            F.struct(*(F.try_sum(name).alias(name) for name in sum_columns)).alias(
                "handed"
            )
        )
        next_state_df = (
            skew_safe_join(state_df, ancestors_df, ["tenant_id", "ancestor"])
            .join(descendant_sums_df, keys, "left")
            .select(
                *keys,
                "above.ancestor",
                F.least("least", "above.least").alias("least"),
                *value_columns,
                *(
                    F.try_add(name, F.zeroifnull(f"handed.{name}")).alias(name)
                    for name in sum_columns
                ),
                F.col("handed").isNotNull().alias("is_pointed_at"),
            )
        )
        previous_ancestor_count = ancestor_count
        state_df, pointer_count, ancestor_count = materialize_with_metrics(
            next_state_df, F.count("ancestor"), F.count_if("is_pointed_at")
        )
        if not pointer_count:
            return state_df.select(*keys, *sum_columns).toDF(*keys, *value_columns)
        if ancestor_count == previous_ancestor_count and 2**iteration >= ancestor_count:
            break

    # Only cycle nodes are still referenced as ancestors, and each holds its cycle's minimum node in "least".
    cycle_nodes_df = state_df.where("is_pointed_at").select(
        *keys, F.col("least").alias("cycle")
    )
    cycle_descendants_df = skew_safe_join(
        state_df,
        cycle_nodes_df.withColumnRenamed("node", "ancestor"),
        ["tenant_id", "ancestor"],
        "inner",
    )
    cycle_totals_df = cycle_descendants_df.groupBy("tenant_id", "cycle").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    acyclic_sums_df = (
        state_df.where(~F.col("is_pointed_at"))
        .select(*keys, *sum_columns)
        .toDF(*keys, *value_columns)
    )
    return union_all(
        [
            acyclic_sums_df,
            skew_safe_join(
                cycle_nodes_df, cycle_totals_df, ["tenant_id", "cycle"]
            ).drop("cycle"),
        ]
    )
