"""Near-duplicate vector detection using sorted passes over random projections (Charikar, STOC 2002).

Each pass sorts all vectors by a key built from the signs of their projections onto 64 random hyperplanes. Similar
vectors tend to sort close together, so each is compared only with a sliding window of its successors. The verified
edges from all passes are merged into connected components, and the edges within each are then counted exactly.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gaugewell.llm.batches import Columns, map_batches
from gaugewell.llm.steps import split_groups_into_blocks, materialize_and_clean_shuffle
from gaugewell.operators.components import connected_components
from gaugewell.operators.joins import FEW_SALTS, salted_join
from gaugewell.sources.storage import create_small_df

WINDOW = 256
BLOCK_VECTORS = 512

_KEY_BITS = 64
# Limits how many copies of the vectors are held in shuffle files at once.
_PASSES_PER_BATCH = 3
_SCAN_SCHEMA = "node bigint, other bigint, run int, position bigint"


class _Vectors(NamedTuple):
    """Double-precision vectors, zero-padded and scaled by powers of two so that products cannot overflow."""

    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array) -> Self:
        lengths = embeddings.value_lengths().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()))
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        return cls(
            np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]),
            lengths,
        )

    def linked(self, other: Self, threshold: float) -> np.ndarray:
        width = min(self.matrix.shape[1], other.matrix.shape[1])
        norms = np.outer(
            np.linalg.norm(self.matrix, axis=1), np.linalg.norm(other.matrix, axis=1)
        )
        cosines = self.matrix[:, :width] @ other.matrix[:, :width].T / norms
        return (cosines >= threshold) & (self.lengths[:, None] == other.lengths)


def estimate_num_passes(
    vectors: int, threshold: float, window: int, recall: float
) -> int:
    """The passes that find a pair right at the threshold with chance ``recall``, among evenly spread vectors.

    A pass finds a pair that agrees in so many leading bits that only a window's worth of vectors share them.
    """
    hit_prob = (1 - math.acos(threshold) / math.pi) ** math.log2(
        max(vectors / window, 1)
    )
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - hit_prob)) if hit_prob < 1 else 1
    )


def _sort_keys(passes: range) -> Column:
    def project(embeddings: pa.Array) -> pa.Array:
        matrix = _Vectors.of(embeddings).matrix
        planes = np.hstack(
            [
                np.random.default_rng(n).standard_normal((matrix.shape[1], _KEY_BITS))
                for n in passes
            ]
        )
        keys = np.packbits(matrix @ planes > 0).view(">i8").astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(0, len(keys) + 1, len(passes), dtype=np.int32), keys
        )

    return arrow_udf(project, "array<bigint>")("embedding")


def _to_star_edges(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce edges, given as indices into ``nodes``, to one node-to-root edge per non-root, preserving connectivity."""
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}


def _find_window_edges(
    rows: pa.RecordBatch,
    positions: np.ndarray,
    offset: int,
    window: int,
    threshold: float,
) -> Columns:
    """Compare each row from ``offset`` onward with the rows up to ``window`` positions before it."""
    is_match = _Vectors.of(rows["embedding"][offset:]).linked(
        _Vectors.of(rows["embedding"]), threshold
    )
    new_idx, prev_idx = np.nonzero(is_match)
    distance = positions[new_idx + offset] - positions[prev_idx]
    in_window = (distance > 0) & (distance <= window)
    return _to_star_edges(
        rows["node"].to_numpy(), new_idx[in_window] + offset, prev_idx[in_window]
    )


def _scan_sorted_partitions(
    sorted_df: DataFrame, window: int, threshold: float
) -> DataFrame:
    """Slide the window over each sorted partition, emitting edges and the rows within ``window`` of either boundary."""
    embedding_schema = sorted_df.select("embedding").schema

    def to_boundary_rows(rows: pa.RecordBatch, offset: int) -> Columns:
        partition_ids = np.full(len(rows), TaskContext.get().partitionId())
        positions = np.arange(len(rows)) + offset
        return {
            "node": rows["node"],
            "run": partition_ids,
            "position": positions,
            "embedding": rows["embedding"],
        }

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lookback, num_seen = None, 0
        for chunk in (
            batch[start : start + window]
            for batch in batches
            for start in range(0, len(batch), window)
        ):
            rows = pa.concat_batches([lookback, chunk]) if num_seen else chunk
            yield _find_window_edges(
                rows, np.arange(len(rows)), len(rows) - len(chunk), window, threshold
            )
            if num_seen < window:
                yield to_boundary_rows(chunk[: window - num_seen], num_seen)
            lookback = rows[-window:]
            num_seen = num_seen + len(chunk)
        if num_seen > window:
            tail = lookback[max(2 * window - num_seen, 0) :]
            yield to_boundary_rows(tail, num_seen - len(tail))

    def scan_with_null_padding(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for columns in scan_partition(batches):
            yield dict.fromkeys(
                ("other", "run", "position", "embedding"), [None] * len(columns["node"])
            ) | columns

    return map_batches(
        sorted_df,
        scan_with_null_padding,
        f"{_SCAN_SCHEMA}, {embedding_schema.toNullable().toDDL()}",
    )


def _find_cross_partition_edges(
    boundary_rows: DataFrame, window: int, threshold: float
) -> DataFrame:
    """Find the edges in windows that span two or more partitions."""
    sizes = (
        boundary_rows.groupBy("run")
        .agg((F.max("position") + 1).alias("size"))
        .orderBy("run")
        .collect()
    )
    offsets = accumulate((row.size for row in sizes), initial=0)
    starts = [{"run": row.run, "start": start} for row, start in zip(sizes, offsets)]
    indexed = boundary_rows.join(
        broadcast(
            create_small_df(boundary_rows.sparkSession, starts, "run int, start bigint")
        ),
        "run",
    )
    position = col("start") + col("position")
    buckets = explode(array(floor(position / window), floor(position / window) + 1))
    indexed = indexed.select(
        "node", "embedding", position.alias("position"), buckets.alias("stretch")
    )

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        rows = bucket.combine_chunks().to_batches()[0]
        return pa.table(
            _find_window_edges(rows, rows["position"].to_numpy(), 0, window, threshold)
        )

    return indexed.groupBy("stretch").applyInArrow(
        find_bucket_edges, "node bigint, other bigint"
    )


def _find_edges_for_passes(
    nodes: DataFrame, passes: range, window: int, threshold: float
) -> DataFrame:
    """Find edges for ``passes``. Range partitioning spreads large clusters across tasks; each pass reorders ties."""
    sort_cols = ["pass", "key", "tie"]
    keyed = nodes.select(
        "node", "embedding", posexplode(_sort_keys(passes)).alias("pass", "key")
    )
    keyed = keyed.withColumn("tie", xxhash64("embedding", col("pass") + passes.start))
    sorted_df = (
        keyed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("node", "embedding")
    )
    scanned = materialize_and_clean_shuffle(
        _scan_sorted_partitions(sorted_df, window, threshold)
    )
    cross_partition_edges = _find_cross_partition_edges(
        scanned.filter(isnull("other")), window, threshold
    )
    return scanned.select("node", "other").dropna().union(cross_partition_edges)


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _find_component_members(
    nodes: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes that have edges, with their component's ``root`` and whether they are in its ``core``.

    Core nodes lie within half the threshold angle of the centroid, so any two of them are guaranteed to match.
    """
    roots = connected_components(edges)
    members = nodes.join(roots.union(roots.select("root", "root").distinct()), "node")
    centroid = vector_to_array(
        Summarizer.mean(array_to_vector(col("embedding")))
    ).alias("centre")
    members = salted_join(
        members, members.groupBy("root").agg(centroid), ["root"], salts=FEW_SALTS
    )
    norms = sqrt(_dot("embedding", "embedding")) * sqrt(_dot("centre", "centre"))
    in_core = try_divide(_dot("embedding", "centre"), norms).between(
        math.sqrt((1 + threshold) / 2) + 1e-9, 2
    )
    return members.select(
        "node",
        "copies",
        "embedding",
        "vec_id",
        "root",
        coalesce(in_core, lit(False)).alias("core"),
    )


def _count_non_core_matches(
    members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Count the ``matches`` of each ``node`` within its component, excluding pairs where both are in the core."""
    rows = members.select("node", "copies", "embedding", "root", "core")
    blocks = split_groups_into_blocks(rows, ["root", "core"], lit(1 / block_vectors))
    non_core = blocks.filter(~col("core")).select(
        "root", col("part").alias("own"), col("members").alias("left")
    )
    block_pairs = (
        non_core.join(blocks, "root")
        .filter(col("core") | (col("own") <= col("part")))
        .repartition("root", "core", "own", "part")
        .select(
            "left", "members", (col("core") | (col("own") < col("part"))).alias("apart")
        )
    )

    def count_block_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for left, right, is_cross_block in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            left_nodes, left_copies, left_vectors = left.values.flatten()
            right_nodes, right_copies, right_vectors = right.values.flatten()
            is_match = _Vectors.of(left_vectors).linked(
                _Vectors.of(right_vectors), threshold
            )
            is_match |= left_nodes.to_numpy()[:, None] == right_nodes.to_numpy()
            yield {"node": left_nodes, "matches": is_match @ right_copies.to_numpy()}
            if is_cross_block.as_py():
                yield {
                    "node": right_nodes,
                    "matches": left_copies.to_numpy() @ is_match,
                }

    partial_counts = map_batches(
        block_pairs, count_block_matches, "node bigint, matches bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("matches").alias("matches"))


def _compute_component_stats(
    members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return each member ``node`` with its component's ``least_id`` and its number of ``matches``, including itself."""
    in_core = col("core").cast("int")
    totals = members.groupBy("root").agg(
        F.min("vec_id").alias("least_id"), F.sum(in_core * col("copies")).alias("n")
    )
    return (
        salted_join(
            members.select("node", "root", "core"), totals, ["root"], salts=FEW_SALTS
        )
        .join(
            _count_non_core_matches(members, threshold, block_vectors), "node", "left"
        )
        .select(
            "node",
            "least_id",
            (in_core * col("n") + coalesce("matches", lit(0))).alias("matches"),
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    window: int = WINDOW,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (minimum connected id) and ``kept`` (true for that id).

    Two rows match if their ``embedding`` cosine similarity is at least ``threshold`` in double precision. There are no
    false positives; the passes can only fail to merge two components. ``recall`` sets the number of passes (see
    ``estimate_num_passes``). Exact duplicates are searched once. A component costs O(size * non-core vectors).

    Returns one row per input row. Vectors that are null, empty or zero, or have a null or non-finite element, match
    nothing, and vectors of different lengths never match. Duplicate rows match each other. Null ids match normally
    but sort last. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window must be positive"
        )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    content_hash = struct(
        *(xxhash64(lit(seed), "embedding").alias(f"hash{seed}") for seed in range(2))
    )
    rows = vectors.select(
        "vec_id", "embedding", when(is_valid, content_hash).alias("content")
    )
    nodes = rows.filter(col("content").isNotNull()).groupBy("content", "embedding")
    nodes = nodes.agg(count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    nodes = materialize_and_clean_shuffle(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    passes = range(estimate_num_passes(nodes.count(), threshold, window, recall))
    pass_batches = (
        passes[start : start + _PASSES_PER_BATCH]
        for start in passes[::_PASSES_PER_BATCH]
    )
    edges = reduce(
        DataFrame.union,
        (
            _find_edges_for_passes(nodes, batch, window, threshold)
            for batch in pass_batches
        ),
    )
    stats = _compute_component_stats(
        materialize_and_clean_shuffle(_find_component_members(nodes, edges, threshold)),
        threshold,
        block_vectors,
    )
    stats_by_hash = nodes.join(stats, "node", "left").select(
        "content",
        (coalesce("matches", "copies") - 1).alias("n_links"),
        coalesce("least_id", "vec_id").alias("least_id"),
    )
    component_id = coalesce("least_id", "vec_id")
    return salted_join(
        rows.drop("embedding"), stats_by_hash, ["content"], "left", FEW_SALTS
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
