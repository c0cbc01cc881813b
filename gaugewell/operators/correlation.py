"""Correlation between the metrics of a device and between the devices of a site."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugewell.functions.clock import to_micros, round_down, window_start
from gaugewell.functions.values import MIN_SPAN, span
from gaugewell.operators.components import connected_components
from gaugewell.operators.joins import lookup_join, salted_join
from gaugewell.operators.ordering import TIME, Order, with_running_totals, with_time
from gaugewell.schemas import SERIES_KEY
from gaugewell.sources.storage import materialize

WINDOW = timedelta(seconds=10)

_WINDOWS_PER_PANEL = 1024
_DEVICE_INDEX_BUCKETS = 256
_TASKS_PER_CORE = 2
_TILE_KEY = ("site", "site_size", "left", "right")


def metric_correlations(
    readings: DataFrame, width: timedelta = WINDOW, min_windows: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of window means per device and pair of metrics that have a spec."""
    start = window_start("event_time", width).alias("start")
    means = readings.groupBy(*SERIES_KEY, start).agg(avg("value").alias("mean"))
    # The collected list is bounded: at most one mean per metric spec, regardless of the reading count.
    windows = means.groupBy("device_id", "start").agg(
        collect_list(struct("metric", "mean")).alias("means")
    )
    pearson = try_divide(
        covar_pop("a.mean", "b.mean"), stddev_pop("a.mean") * stddev_pop("b.mean")
    )
    has_variance = (span("a.mean") >= MIN_SPAN) & (span("b.mean") >= MIN_SPAN)
    return (
        windows.withColumn("a", explode("means"))
        .withColumn("b", explode("means"))
        .filter(col("a.metric") < col("b.metric"))
        .groupBy(
            "device_id",
            col("a.metric").alias("metric_a"),
            col("b.metric").alias("metric_b"),
        )
        .agg(
            F.count("*").alias("window_count"),
            when(has_variance, F.round(pearson, 9)).alias("correlation"),
        )
        .filter(col("window_count") >= min_windows)
    )


def _to_dense_matrix(cells: pa.ListScalar, num_devices: int) -> np.ndarray:
    """Convert a block's means for one panel to a devices-by-windows matrix, with NaN for missing values."""
    device_index, window_index, mean = (
        column.to_numpy() for column in cells.values.flatten()
    )
    matrix = np.full((num_devices, _WINDOWS_PER_PANEL), np.nan)
    matrix[device_index, window_index] = mean
    return matrix


class _PairwiseStats:
    """Running statistics for one side of each device pair, over the windows where both devices have data."""

    def __init__(self, shape: tuple[int, int]):
        self.origin = np.full((shape[0], 1), np.nan)
        self.sum = np.zeros(shape)
        self.squares = np.zeros(shape)
        self.least = np.full(shape, np.inf)
        self.greatest = np.full(shape, -np.inf)

    def varies(self) -> np.ndarray:
        return self.greatest - self.least >= MIN_SPAN

    def add(
        self, means: np.ndarray, peer_present: np.ndarray, shared_counts: np.ndarray
    ) -> np.ndarray:
        """Accumulate one panel and return its means shifted by each device's origin, which keeps the sums small."""
        needs_range_update = (shared_counts > 0) & ~self.varies()
        for row in np.flatnonzero(needs_range_update.any(axis=1)):
            peer_mask = needs_range_update[row]
            window_mask = ~np.isnan(means[row])
            shared_means = np.where(
                peer_present[np.ix_(peer_mask, window_mask)],
                means[row, window_mask],
                np.nan,
            )
            self.least[row, peer_mask] = np.fmin(
                self.least[row, peer_mask], np.fmin.reduce(shared_means, axis=1)
            )
            self.greatest[row, peer_mask] = np.fmax(
                self.greatest[row, peer_mask], np.fmax.reduce(shared_means, axis=1)
            )
        self.origin = np.where(
            np.isnan(self.origin),
            np.fmax.reduce(means, axis=1, keepdims=True),
            self.origin,
        )
        centred = np.nan_to_num(means - self.origin)
        self.sum += centred @ peer_present.T
        self.squares += centred**2 @ peer_present.T
        return centred


def _compute_adjacency(
    panels: Iterable[tuple],
    shape: tuple[int, int],
    min_windows: int,
    min_correlation: float,
) -> np.ndarray:
    """Compute the boolean adjacency matrix of correlated devices from the panels of two blocks."""
    left = _PairwiseStats(shape)
    right = _PairwiseStats(shape[::-1])
    count, products = np.zeros(shape), np.zeros(shape)
    for left_cells, right_cells in panels:
        a = _to_dense_matrix(left_cells, shape[0])
        b = _to_dense_matrix(right_cells, shape[1])
        window_mask = ~(np.isnan(a).all(axis=0) | np.isnan(b).all(axis=0))
        if window_mask.any():
            a, b = a[:, window_mask], b[:, window_mask]
            a_present = 1.0 - np.isnan(a)
            b_present = 1.0 - np.isnan(b)
            shared_counts = a_present @ b_present.T
            count += shared_counts
            products += (
                left.add(a, b_present, shared_counts)
                @ right.add(b, a_present, shared_counts.T).T
            )
    variance_product = (count * left.squares - left.sum**2) * (
        count * right.squares.T - right.sum.T**2
    )
    is_correlated = (
        count * products - left.sum * right.sum.T
        >= min_correlation * np.sqrt(np.abs(variance_product))
    )
    return (count >= min_windows) & left.varies() & right.varies().T & is_correlated


def _summarise_links(
    edge_mask: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> list[np.ndarray]:
    """Return the index, degree and component root (smallest connected index) of each linked device in a tile."""
    indices = np.union1d(left_indices, right_indices)
    adjacency = np.zeros((len(indices), len(indices)), bool)
    adjacency[
        np.ix_(indices.searchsorted(left_indices), indices.searchsorted(right_indices))
    ] = edge_mask
    adjacency = np.triu(adjacency, 1)
    adjacency = adjacency | adjacency.T
    roots, next_roots = None, indices
    while not np.array_equal(roots, next_roots):
        roots, next_roots = next_roots, np.where(
            adjacency, next_roots, next_roots[:, None]
        ).min(axis=1)
    degrees = adjacency.sum(axis=1)
    return [column[degrees > 0] for column in (indices, degrees, roots)]


def _index_devices(roster: DataFrame) -> DataFrame:
    """Assign each device a zero-based index within its site (``seat``) and add the site's device count."""
    devices = roster.select("device_id", "site").dropna()
    buckets = devices.withColumn(
        "bucket", pmod(xxhash64("device_id"), _DEVICE_INDEX_BUCKETS)
    )
    numbered = with_running_totals(
        buckets, Order(["site"], "bucket", 1, ["device_id"]), {"seat": (F.sum, lit(1))}
    )
    sizes = devices.groupBy("site").agg(F.count("*").alias("site_size"))
    return salted_join(
        numbered.select("device_id", "site", (col("seat") - 1).alias("seat")),
        sizes,
        ["site"],
    )


def _build_tiles(
    readings: DataFrame, indexed_devices: DataFrame, width: timedelta, block_size: int
) -> DataFrame:
    """Pack window means into panels of bounded size, and replicate each to every tile that includes its block."""
    window = (round_down(TIME, to_micros(width)) / to_micros(width)).cast("bigint")
    means = (
        with_time(readings)
        .groupBy("device_id", window.alias("window"))
        .agg(avg("value").alias("mean"))
    )
    block = round_down("seat", block_size)
    panel = round_down("window", _WINDOWS_PER_PANEL)
    cell = struct(
        (col("seat") - block).cast("short"),
        (col("window") - panel).cast("short"),
        "mean",
    )
    # Tiles are CPU-heavy for their size in bytes, so derive the partition count from cores instead of relying on AQE.
    num_partitions = (
        _TASKS_PER_CORE * readings.sparkSession.sparkContext.defaultParallelism
    )
    return (
        lookup_join(means, indexed_devices, ["device_id"])
        .groupBy("site", "site_size", block.alias("block"), panel.alias("panel"))
        .agg(collect_list(cell).alias("cells"))
        .withColumn(
            "partner", explode(sequence(lit(0), col("site_size") - 1, lit(block_size)))
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .repartition(num_partitions, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "panel", "block")
        .select(*_TILE_KEY, "panel", "cells")
    )


def _iter_tile_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            zip(*(batch[name].to_pylist() for name in _TILE_KEY)),
            batch["panel"].to_pylist(),
            batch["cells"],
        )


def _iter_panel_pairs(rows: Iterable[tuple], same_block: bool) -> Iterator[tuple]:
    """Yield the cells of a tile's left and right blocks for each panel where both have data."""
    for _, panel_rows in groupby(rows, itemgetter(1)):
        cells = [row[2] for row in panel_rows]
        if same_block or len(cells) == 2:
            yield cells[0], cells[-1]


def find_correlated_device_groups(
    readings: DataFrame,
    roster: DataFrame,
    metric: str = "TEMPERATURE",
    width: timedelta = WINDOW,
    min_windows: int = 5,
    min_correlation: float = 0.9,
    block_size: int = 256,
) -> DataFrame:
    """Group each site's devices into connected components, linking those with strongly correlated window means.

    All device pairs in a site are compared exactly, without materializing a row per pair. Devices are split
    into blocks, and each pair of blocks (a tile) is compared by matrix multiplication, one chunk of windows
    (a panel) at a time. A tile emits at most one row per device: its degree within the tile and one edge that
    preserves connectivity. A large site therefore runs as many evenly sized tasks in bounded memory.
    """

    def correlate_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (site, site_size, left, right), rows in groupby(
            _iter_tile_rows(batches), itemgetter(0)
        ):
            indices = [
                np.arange(start, min(start + block_size, site_size))
                for start in (left, right)
            ]
            edge_mask = _compute_adjacency(
                _iter_panel_pairs(rows, left == right),
                tuple(map(len, indices)),
                min_windows,
                min_correlation,
            )
            columns = _summarise_links(edge_mask, *indices)
            yield pa.record_batch(
                [pa.repeat(site, len(columns[0])), *columns],
                ["site", "seat", "links", "root_seat"],
            )

    indexed_devices = materialize(_index_devices(roster))
    id_lookup = indexed_devices.drop("site_size")
    tiles = _build_tiles(
        readings.filter(col("metric") == metric), indexed_devices, width, block_size
    )
    edges = materialize(
        tiles.mapInArrow(
            correlate_tiles, "site string, seat bigint, links bigint, root_seat bigint"
        )
        .join(id_lookup, ["site", "seat"])
        .join(
            id_lookup.withColumnsRenamed(
                {"seat": "root_seat", "device_id": "linked_to"}
            ),
            ["site", "root_seat"],
        )
    )
    roots = connected_components(
        edges.select("device_id", "linked_to")
    ).withColumnRenamed("node", "device_id")
    members = (
        edges.groupBy("device_id", "site")
        .agg(F.sum("links").alias("link_count"))
        .join(roots, "device_id", "left")
        .withColumn("group_id", coalesce("root", "device_id"))
    )
    sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return salted_join(members, sizes, ["group_id"]).select(
        "device_id", "site", "group_id", "group_size", "link_count"
    )
