"""Nearest-source search on each tenant's directed graph, given as ``tenant_id``, ``origin``, ``destination`` edges.

The graph is preprocessed once for all items into a contraction hierarchy (Geisberger et al., 2008). A shortest path
goes up from its source to a hub, may cross the dense core, and goes down to its target. Sources and targets are
therefore joined on a few hubs each rather than pairwise. Every iteration is materialized in the shared scratch directory.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import total, to_wide_decimal
from tallylake.operators.keyed import skew_safe_join, top_n_per_group, union_all
from tallylake.session import materialize, materialize_with_metrics

_EDGE_KEYS = ["tenant_id", "origin", "destination"]
# Nodes above this degree are not contracted, so shortcuts never outnumber the edges they replace.
_BYPASS_DEGREE = 4
# Maximum jump edges of each length per core node. They only speed up the search and never change its result.
_JUMPS_PER_NODE = 4
# Jumps do not pass through nodes above this out-degree, as that would cross join a hub's neighbours.
_JUMP_DEGREE = 32


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, targets: DataFrame, item: str
) -> DataFrame:
    """Find each target's nearest ``source`` of the same item by ``hops``, breaking ties by the smallest source.

    Sources and targets have the columns ``tenant_id``, ``item`` and ``node``. Unreachable targets are dropped.
    Items with the same set of sources share one search.
    """
    sources = sources.select("tenant_id", item, "node").distinct()
    digests = (
        F.sum(to_wide_decimal(F.xxhash64("node", F.lit(seed)))) for seed in (1, 2)
    )
    searches = materialize(
        sources.groupBy("tenant_id", item).agg(
            F.concat_ws(" ", *digests).alias("search")
        )
    )
    start_nodes, targets = (
        skew_safe_join(df, searches, ["tenant_id", item], "inner")
        for df in (sources, targets)
    )
    upward_edges, core = _build_contraction_hierarchy(edges)
    hub_distances = _compute_hub_distances(upward_edges)

    def expand_to_hubs(df: DataFrame, forward: bool) -> DataFrame:
        df = df.drop(item).distinct()
        reachable_hubs = (
            hub_distances.filter(F.col("forward") == forward)
            .select(*_EDGE_KEYS, "hops")
            .toDF("tenant_id", "node", "hub", "hops")
        )
        self_paths = df.withColumns({"hub": F.col("node"), "hops": F.lit(0)})
        return self_paths.unionByName(
            skew_safe_join(df, reachable_hubs, ["tenant_id", "node"], "inner")
        )

    source_paths = _select_nearest(
        expand_to_hubs(start_nodes, forward=True).withColumnRenamed("node", "source"),
        "hub",
    )
    target_paths = expand_to_hubs(targets, forward=False).withColumnRenamed(
        "hops", "descent"
    )
    if core is not None:
        target_paths = materialize(target_paths)
        source_paths = _propagate_through_core(
            materialize(source_paths), core, target_paths
        )
    nearest = _select_nearest(
        _extend_to_targets(target_paths, source_paths, "inner"), "node"
    )
    return skew_safe_join(
        targets, nearest, ["tenant_id", "search", "node"], "inner"
    ).drop("search")


def _select_nearest(paths: DataFrame, node_column: str) -> DataFrame:
    keys = ["tenant_id", "search", node_column]
    return (
        paths.groupBy(*keys)
        .agg(F.min(F.struct("hops", "source")).alias("best"))
        .select(*keys, "best.*")
    )


def _extend_to_targets(
    target_paths: DataFrame, source_paths: DataFrame, how: str
) -> DataFrame:
    joined = skew_safe_join(
        target_paths, source_paths, ["tenant_id", "search", "hub"], how
    )
    return joined.withColumn("hops", F.col("hops") + F.col("descent"))


def _join_paths(
    left: DataFrame, right: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Extend each ``left`` path with each adjoining ``right`` path, whose columns are kept in the ``onward`` struct."""
    next_paths = right.select(
        "tenant_id",
        *extra_keys,
        F.col("origin").alias("destination"),
        F.struct("*").alias("onward")
    )
    extended = skew_safe_join(
        left, next_paths, ["tenant_id", *extra_keys, "destination"], "inner"
    ).withColumns(
        {
            "destination": F.col("onward.destination"),
            "hops": F.col("hops") + F.col("onward.hops"),
        }
    )
    return extended.filter(F.col("origin") != F.col("destination"))


def _build_contraction_hierarchy(
    edges: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Replace low-degree nodes with shortcuts until none remain. Each iteration contracts about a third of a chain.

    Returns the upward edges and the remaining core edges, or None if the core is empty. Upward edges connect each
    contracted node to its then-uncontracted neighbours, in the original edge's direction (``forward``) or in reverse.
    """
    is_upward = F.col("forward").isNotNull()
    is_remaining = F.col("forward").isNull() & F.col("origin").isNotNull()
    remaining = materialize(edges.select(*_EDGE_KEYS, F.lit(1).alias("hops")))
    upward_edges = []
    for seed in count():
        contracted, edge_count, marker_count = materialize_with_metrics(
            _contract_nodes(remaining, seed),
            F.count_if(is_remaining),
            F.count_if(F.col("origin").isNull()),
        )
        upward_edges.append(contracted.filter(is_upward))
        remaining = contracted.filter(is_remaining).drop("forward")
        if not (edge_count and marker_count):
            return union_all(upward_edges), remaining if edge_count else None


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction iteration and return the new upward edges and the remaining edges (null ``forward``).

    The result also has a marker row (null ``origin``) for each tenant that had a low-degree node. Such a node is
    contracted only if its hash is lower than all its neighbours', so adjacent nodes are never contracted together.
    """
    node = F.col("node")
    incident_edges = F.col("links")

    def get_priority(node_id: Column) -> Column:
        return F.struct(
            F.xxhash64(node_id, F.lit(seed)).alias("hash"), node_id.alias("name")
        )

    def build_edge(
        origin: Column | None,
        destination: Column | None,
        hops: Column | int,
        forward: Column | None = None,
    ):
        fields = zip(
            (origin, destination, hops, forward),
            ("origin", "destination", "hops", "forward"),
        )
        return F.struct(*(F.lit(value).alias(name) for value, name in fields))

    def build_tombstone(edge: Column) -> Column:
        return F.when(edge["forward"], build_edge(node, edge["other"], 0)).otherwise(
            build_edge(edge["other"], node, 0)
        )

    def build_shortcuts(in_edge: Column) -> Column:
        out_edges = F.filter(incident_edges, lambda edge: edge["forward"])
        next_edges = F.filter(
            out_edges,
            lambda out_edge: ~in_edge["forward"]
            & (out_edge["other"] != in_edge["other"]),
        )
        return F.transform(
            next_edges,
            lambda out_edge: build_edge(
                in_edge["other"], out_edge["other"], in_edge["hops"] + out_edge["hops"]
            ),
        )

    endpoints = edges.selectExpr(
        "tenant_id",
        "hops",
        "stack(2, origin, destination, true, destination, origin, false) AS (node, other, forward)",
    )
    low_degree_nodes = (
        top_n_per_group(
            endpoints, ["tenant_id", "node"], ["other", "forward"], _BYPASS_DEGREE + 1
        )
        .groupBy("tenant_id", node)
        .agg(F.collect_list(F.struct("other", "hops", "forward")).alias("links"))
        .filter(F.size(incident_edges) <= _BYPASS_DEGREE)
    )
    marker = F.array(build_edge(None, None, 1))
    upward_edges = F.transform(
        incident_edges,
        lambda edge: build_edge(node, edge["other"], edge["hops"], edge["forward"]),
    )
    changes = F.concat(
        marker,
        upward_edges,
        F.transform(incident_edges, build_tombstone),
        F.flatten(F.transform(incident_edges, build_shortcuts)),
    )
    should_contract = F.forall(
        incident_edges, lambda edge: get_priority(node) < get_priority(edge["other"])
    )
    updated_edges = union_all(
        [
            low_degree_nodes.select(
                "tenant_id",
                F.inline(F.when(should_contract, changes).otherwise(marker)),
            ),
            edges,
        ]
    )
    return (
        updated_edges.groupBy(*_EDGE_KEYS, "forward")
        .agg(F.min("hops").alias("hops"))
        .filter(F.col("hops") > 0)
    )


def _compute_hub_distances(upward_edges: DataFrame) -> DataFrame:
    """Compute the minimum hops from each node to the hubs above it. A node in a chain has about log n hubs.

    The longest upward path has one edge per hierarchy level, and each iteration doubles the path length covered.
    """
    paths, *metrics = materialize_with_metrics(
        upward_edges, F.count("*"), total("hops")
    )
    while True:
        extended = paths.unionByName(
            _join_paths(paths, paths, ["forward"]).drop("onward")
        )
        previous_metrics = metrics
        shortest = extended.groupBy(*_EDGE_KEYS, "forward").agg(
            F.min("hops").alias("hops")
        )
        paths, *metrics = materialize_with_metrics(
            shortest, F.count("*"), total("hops")
        )
        if metrics == previous_metrics:
            return paths


def _with_shortcuts(core: DataFrame) -> DataFrame:
    """Add a few jump edges of 2, 4, 8, ... hops per node to speed up traversal of a large-diameter core.

    The destinations reached by the fewest walks are kept, as those are the farthest away.
    """
    max_node_count = (
        core.groupBy("tenant_id")
        .agg(F.count_distinct("origin").alias("nodes"))
        .agg(F.max("nodes"))
        .first()[0]
    )
    levels = [core.withColumn("walks", F.lit(1.0))]
    for _ in range((max_node_count // _BYPASS_DEGREE).bit_length() - 1):
        high_degree_nodes = (
            levels[-1]
            .groupBy("tenant_id", "origin")
            .count()
            .filter(F.col("count") > _JUMP_DEGREE)
        )
        doubled_paths = _join_paths(
            levels[-1],
            skew_safe_join(
                levels[-1], high_degree_nodes, ["tenant_id", "origin"], "left_anti"
            ),
        )
        candidates = doubled_paths.groupBy(*_EDGE_KEYS).agg(
            F.min("hops").alias("hops"),
            F.sum(F.col("walks") * F.col("onward.walks")).alias("walks"),
        )
        new_candidates = candidates.join(union_all(levels), _EDGE_KEYS, "left_anti")
        farthest = top_n_per_group(
            new_candidates,
            _EDGE_KEYS[:2],
            ["walks", F.xxhash64(*_EDGE_KEYS)],
            _JUMPS_PER_NODE,
        ).drop("row_rank")
        jumps, jump_count = materialize_with_metrics(farthest, F.count("*"))
        if not jump_count:
            break
        levels.append(jumps)
    return union_all(levels).drop("walks")


def _propagate_through_core(
    source_paths: DataFrame, core: DataFrame, target_paths: DataFrame
) -> DataFrame:
    """Relax core edges until no target's path can improve. Each iteration materializes only new or improved paths.

    Once a search has reached all its targets below the core, paths longer than the largest target distance are pruned.
    """
    hub_keys = ["tenant_id", "search", "hub"]
    frontiers = [source_paths]
    core_edges = (
        _with_shortcuts(core)
        .select(*_EDGE_KEYS, "hops")
        .toDF("tenant_id", "hub", "destination", "step")
    )
    core_destinations = core.select(
        "tenant_id", F.col("destination").alias("hub")
    ).distinct()
    target_paths = materialize(
        skew_safe_join(
            target_paths, core_destinations, ["tenant_id", "hub"], "left_semi"
        )
    )
    while True:
        known_paths = union_all(frontiers)
        target_distances = (
            _extend_to_targets(target_paths, known_paths, "left")
            .groupBy(*hub_keys[:2], "node")
            .agg(F.min("hops").alias("hops"))
        )
        upper_bounds = target_distances.groupBy(*hub_keys[:2]).agg(
            F.max(F.coalesce("hops", F.lit(float("inf")))).alias("limit")
        )
        extended = (
            skew_safe_join(
                skew_safe_join(frontiers[-1], upper_bounds, hub_keys[:2], "inner"),
                core_edges,
                ["tenant_id", "hub"],
                "inner",
            )
            .withColumns(
                {"hub": F.col("destination"), "hops": F.col("hops") + F.col("step")}
            )
            .filter(F.col("hops") <= F.col("limit"))
        )
        candidates = union_all(
            [
                known_paths.withColumn("is_new", F.lit(False)),
                extended.withColumn("is_new", F.lit(True)),
            ]
        )
        shortest = candidates.groupBy(*hub_keys).agg(
            F.min(F.struct("hops", "source", "is_new")).alias("best")
        )
        frontier, frontier_size = materialize_with_metrics(
            shortest.filter("best.is_new").select(
                *hub_keys, "best.hops", "best.source"
            ),
            F.count("*"),
        )
        if not frontier_size:
            return known_paths
        frontiers.append(frontier)
