"""Approximate nearest neighbour search by cosine similarity, using stable random projections (SRS; Sun et al., 2014).

Under ``m`` Gaussian projections, the squared distance between two unit vectors is scaled by a chi-square
variable with ``m`` degrees of freedom. The search therefore scans candidates in order of projected distance,
verifies each against the full vectors, and stops early once the chi-square distribution makes it unlikely
that any remaining candidate improves on the current results.

The projections are indexed by a single kd-tree. Its top levels are built from a bounded sample and assign all
rows to cells; each task builds the lower levels for its own cell. To handle skew, oversized cells, such as one
with a heavily duplicated vector, are split into partitions and their queries into blocks, so task size does
not grow with the table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import named
from tallylake.llm.examples import is_sample_candidate, sampling_order
from tallylake.llm.kd_tree import KdCells, KdTree
from tallylake.llm.text import to_list_array
from tallylake.operators.keyed import skew_safe_join, top_n_per_group
from tallylake.session import materialize, materialize_with_metrics

# Minimum and target number of sampled points per cell.
_SAMPLED_PER_CELL, _AMPLE_PER_CELL = 16, 256
_ROUTING_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchConfig:
    neighbours: int = 5
    projections: int = 12
    confidence: float = 0.98
    """Minimum probability of finding each true neighbour. At 1 the search is exact."""
    part_rows: int = 16_384
    """Approximate number of indexed rows, and of queries, that a task holds in memory at a time."""
    sample_rows: int = 32_768
    """Maximum number of rows sampled to build the top levels of the tree. All rows are still indexed."""
    seed: int = 0


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Return the inverse CDF of the chi-square distribution at ``probability``."""
    if probability >= 1:
        return math.inf

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    config: SearchConfig = SearchConfig(),
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's nearest rows as ``query_id``, one-based ``rank``, ``neighbour_id`` and exact cosine ``score``.

    Both inputs need an integer ``key_col`` and an array ``vector_col``; other columns are ignored. A row never
    matches a query with the same key, ties are broken by the smaller key, and duplicate rows count once.
    Rows are skipped if the key is null or the vector is null, empty, zero or contains a null or non-finite value.
    Only vectors of the same dimension are compared. A query with too few candidates returns all of them, and
    empty inputs return no rows.
    """
    index_df, row_count = materialize_with_metrics(
        _project_vectors(rows, key_col, vector_col, config), F.count("*")
    )
    cells = _build_kd_cells(index_df, row_count, config)
    radius_scale = chi_square_quantile(config.projections, config.confidence)

    @F.arrow_udf("long")
    def assign_cell(points: pa.Array) -> pa.Array:
        return pa.array(cells.home(_matrix(points)))

    @F.arrow_udf("array<long>")
    def find_cells_in_radius(points: pa.Array, min_scores: pa.Array) -> pa.Array:
        centres = _matrix(points)
        radii = _squared_radius(min_scores.to_numpy(), radius_scale)
        batches = (
            slice(start, start + _ROUTING_BATCH_SIZE)
            for start in range(0, len(radii), _ROUTING_BATCH_SIZE)
        )
        matches = (
            (*cells.within(centres[batch], radii[batch]), len(radii[batch]))
            for batch in batches
        )
        return pa.concat_arrays(
            [
                to_list_array(pa.array(cell_ids), query_idx, size)
                for query_idx, cell_ids, size in matches
            ]
        )

    index_df = index_df.withColumn("cell", assign_cell("point"))
    partitions_df = materialize(_count_partitions_per_cell(index_df, "parts", config))
    query_df = _project_vectors(queries, key_col, vector_col, config)
    query_df = materialize(
        query_df.withColumns({"cell": assign_cell("point"), "floor": F.lit(-math.inf)})
    )
    initial_df = materialize(
        _select_top_k(
            _search_cells(query_df, index_df, partitions_df, config, radius_scale),
            config,
        )
    )

    # The k-th best score in a query's own cell is a lower bound, which the chi-square test uses to prune other cells.
    min_scores_df = initial_df.filter(F.col("rank") == config.neighbours).select(
        F.col("query_id").alias("id"), "score"
    )
    probe_df = (
        skew_safe_join(query_df, min_scores_df, ["id"])
        .withColumn("floor", F.coalesce("score", "floor"))
        .withColumnRenamed("cell", "home")
        .withColumn("cell", F.explode(find_cells_in_radius("point", "floor")))
        .filter(F.col("cell") != F.col("home"))
        .select(*query_df.columns)
    )
    return _select_top_k(
        initial_df.drop("rank").unionByName(
            _search_cells(probe_df, index_df, partitions_df, config, radius_scale)
        ),
        config,
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    scaled = _matrix(vectors)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _squared_radius(
    score: np.ndarray | float, radius_scale: float
) -> np.ndarray | float:
    """Return the squared projected distance beyond which the chi-square test rules out a cosine above ``score``."""
    return radius_scale * np.maximum(2 - 2 * score, 1e-15)


def _project_vectors(
    rows: DataFrame, key_col: str, vector_col: str, config: SearchConfig
) -> DataFrame:
    """Return the valid rows as ``id``, ``vector``, its ``length`` and its projected ``point``."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        points = np.zeros((len(vectors), config.projections))
        for length in np.unique(lengths):
            directions = np.random.default_rng(config.seed).standard_normal(
                (config.projections, length)
            )
            points[lengths == length] = np.einsum(
                "ij,kj->ik",
                _l2_normalise(vectors.filter(lengths == length)),
                directions,
            )
        return pa.FixedSizeListArray.from_arrays(
            points.ravel(), config.projections
        ).cast(pa.list_(pa.float64()))

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda value: value != 0)
    )
    valid_df = rows.select(
        named(key_col).cast("long").alias("id"), named(vector_col).alias("vector")
    ).filter(is_valid)
    return valid_df.withColumns(
        {"length": F.size("vector"), "point": project("vector")}
    )


def _build_kd_cells(
    index_df: DataFrame, row_count: int, config: SearchConfig
) -> KdCells:
    target_depth = (max(1, math.ceil(row_count / config.part_rows)) - 1).bit_length()
    sample_size = min(config.sample_rows, _AMPLE_PER_CELL << target_depth)
    candidates_df = index_df.filter(is_sample_candidate("id", sample_size, row_count))
    sample = (
        candidates_df.orderBy(sampling_order("id"), "point")
        .limit(sample_size)
        .select("point")
        .toArrow()
    )
    if not len(sample):
        return KdCells(np.zeros((0, config.projections)), 0)
    depth = min(target_depth, max(1, len(sample) // _SAMPLED_PER_CELL).bit_length() - 1)
    return KdCells(_matrix(sample["point"].combine_chunks()), depth)


def _count_partitions_per_cell(
    rows: DataFrame, output_col: str, config: SearchConfig
) -> DataFrame:
    return rows.groupBy("length", "cell").agg(
        F.ceil(F.count("*") / config.part_rows).alias(output_col)
    )


def _search_cells(
    query_df: DataFrame,
    index_df: DataFrame,
    partitions_df: DataFrame,
    config: SearchConfig,
    radius_scale: float,
) -> DataFrame:
    """Search every index partition of a cell with every block of queries routed to that cell."""
    grid_df = materialize(
        partitions_df.join(
            _count_partitions_per_cell(query_df, "blocks", config), ["length", "cell"]
        )
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
        salted_df = skew_safe_join(
            rows, grid_df, ["length", "cell"], "inner"
        ).withColumn(salt_col, F.pmod(F.xxhash64("id"), f"{salt_col}s"))
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "length", "cell", "part", "block"
        )

    def search_partition(queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(index_rows):
            partition = _IndexPartition(index_rows)
            vectors = _l2_normalise(queries["vector"].combine_chunks())
            points = _matrix(queries["point"].combine_chunks())
            for query_id, min_score, vector, point in zip(
                queries["id"].to_numpy(), queries["floor"].to_numpy(), vectors, points
            ):
                ids, scores = partition.nearest(
                    query_id, vector, point, min_score, config.neighbours, radius_scale
                )
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "neighbour_id", "score"],
        )

    cogrouped = salt_and_group(query_df, "block", "part").cogroup(
        salt_and_group(index_df, "part", "block")
    )
    return cogrouped.applyInArrow(
        search_partition, "query_id long, neighbour_id long, score double"
    )


class _IndexPartition:
    """One partition of the indexed rows, with a kd-tree over their projections."""

    def __init__(self, rows: pa.Table):
        ids = rows["id"].to_numpy()
        points = _matrix(rows["point"].combine_chunks())
        unique_indices = np.unique(
            np.column_stack([ids, points.view(np.int64)[:, 0]]),
            axis=0,
            return_index=True,
        )[1]
        self._ids = ids[unique_indices]
        self._units = _l2_normalise(rows["vector"].combine_chunks())[unique_indices]
        self._tree = KdTree(points[unique_indices])

    def nearest(
        self,
        query_id: int,
        unit_vector: np.ndarray,
        point: np.ndarray,
        min_score: float,
        k: int,
        radius_scale: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to ``k`` rows scoring at least ``min_score``, highest first."""
        ids = self._ids[:0]
        scores = np.zeros(0)
        batch_size = 8 * k
        for indices, distances in self._tree.nearest_first(point):
            while len(indices):
                num_in_radius = np.searchsorted(
                    distances[:batch_size],
                    _squared_radius(min_score, radius_scale),
                    side="right",
                )
                if not num_in_radius:
                    return ids, scores
                candidates = indices[:num_in_radius]
                indices = indices[num_in_radius:]
                distances = distances[num_in_radius:]
                similarities = np.einsum(
                    "ij,j->i", self._units.take(candidates, axis=0), unit_vector
                )
                is_eligible = (similarities >= min_score) & (
                    self._ids[candidates] != query_id
                )
                ids = np.append(ids, self._ids[candidates[is_eligible]])
                scores = np.append(scores, similarities[is_eligible])
                top_k = np.lexsort((ids, -scores))[:k]
                ids = ids[top_k]
                scores = scores[top_k]
                batch_size = min(2 * batch_size, 1024)
                min_score = scores[-1] if len(scores) == k else min_score
        return ids, scores


def _select_top_k(candidates_df: DataFrame, config: SearchConfig) -> DataFrame:
    deduplicated_df = candidates_df.groupBy("query_id", "neighbour_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_n_per_group(
        deduplicated_df,
        ["query_id"],
        [F.desc("score"), "neighbour_id"],
        config.neighbours,
        "rank",
    )
    return ranked_df.select("query_id", "rank", "neighbour_id", "score")
