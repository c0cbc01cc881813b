"""Classify readings by fault type with a model trained on labelled examples."""

import json
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    substring,
    try_divide,
    when,
)

from gaugewell.functions.clock import to_micros, seconds_between
from gaugewell.functions.values import is_finite, min_max_scaled_value
from gaugewell.operators.ordering import (
    IS_SLICE_OWNER,
    TIME,
    Order,
    with_overlap,
    with_time,
)
from gaugewell.operators.readings import get_first_deliveries
from gaugewell.operators.validation import with_metric_specs
from gaugewell.schemas import POSITION_COLUMNS, SERIES_KEY
from gaugewell.sources.storage import Storage, cached

NORMAL = "normal"

# Row offsets of the neighbours that each reading is compared with. Positive offsets are later readings.
_NEIGHBOUR_OFFSETS = [offset for offset in range(-6, 7) if offset]
_NEAR_OFFSETS = [-2, -1, 1, 2]
_MAX_NEIGHBOUR_GAP = timedelta(seconds=30)
_HOLDOUT_ID_SUFFIXES = ["0", "1", "2", "3"]
_MISSING_VALUE = -1.0


def _build_base_features(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute row-level features for each reading's first delivery, scaled to be comparable across metrics."""
    first_deliveries = with_metric_specs(
        get_first_deliveries(readings.drop("unit")), specs
    )
    return with_time(first_deliveries, "arrival_time").select(
        "reading_id",
        *SERIES_KEY,
        *POSITION_COLUMNS,
        TIME,
        col("value").isNull().alias("missing"),
        when(is_finite("value"), try_divide("value", "hi")).alias("size"),
        when(col("in_range"), min_max_scaled_value()).alias("level"),
        seconds_between("timestamp", "arrival_time").alias("delay"),
    )


def _with_neighbour_deltas(df: DataFrame) -> DataFrame:
    """Add ``level<offset>`` and ``delay<offset>``: the reading's level or delay minus its neighbour's.

    Neighbours more than ``_MAX_NEIGHBOUR_GAP`` away give null. The window is ordered by arrival time, which is
    unaffected by backdating, and split by topic partition, which separates physical units that share a device id.
    """
    order = Order([*SERIES_KEY, "partition_id"], ties=["msg_offset"])
    max_gap = to_micros(_MAX_NEIGHBOUR_GAP)
    window = order.in_slice()

    def neighbour_delta(name: str, offset: int) -> Column:
        is_within_gap = F.abs(lead(TIME, offset).over(window) - col(TIME)) <= max_gap
        return when(is_within_gap, col(name) - lead(name, offset).over(window))

    level_deltas = {
        f"level{offset}": neighbour_delta("level", offset)
        for offset in _NEIGHBOUR_OFFSETS
    }
    delay_deltas = {
        f"delay{offset}": neighbour_delta("delay", offset) for offset in _NEAR_OFFSETS
    }
    return (
        with_overlap(df, order, max_gap, max_gap)
        .withColumns(level_deltas | delay_deltas)
        .filter(IS_SLICE_OWNER)
    )


def build_fault_features(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return ``reading_id`` and a ``features`` array for each reading's first delivery.

    Stuck values and glitches can only be detected by comparing neighbours in a series: a stuck value equals
    several of its neighbours, while a glitch is far from all of them.
    """
    distances = {offset: F.abs(f"level{offset}") for offset in _NEIGHBOUR_OFFSETS}
    repeat_flags = {
        offset: distances[offset].eqNullSafe(0).cast("int")
        for offset in _NEIGHBOUR_OFFSETS
    }
    prev_distance = coalesce(distances[-1], distances[-2], distances[-3])
    next_distance = coalesce(distances[1], distances[2], distances[3])
    # Negate and sort descending to get the smallest distances first and nulls last.
    sorted_neg_distances = sort_array(
        array(*(-distance for distance in distances.values())), asc=False
    )
    features = [
        col("missing"),
        col("size"),
        col("delay"),
        greatest(*(f"delay{offset}" for offset in _NEAR_OFFSETS)),
        prev_distance,
        next_distance,
        least(prev_distance, next_distance),
        least(*distances.values()),
        -get(sorted_neg_distances, 2),
        sum(repeat_flags[offset] for offset in _NEIGHBOUR_OFFSETS if offset < 0),
        sum(repeat_flags.values()),
        col("metric") == "BATTERY",
    ]
    imputed = (
        coalesce(feature.cast("double"), lit(_MISSING_VALUE)) for feature in features
    )
    return _with_neighbour_deltas(_build_base_features(readings, specs)).select(
        "reading_id", array(*imputed).alias("features")
    )


def resolve_fault_labels(labels: DataFrame) -> DataFrame:
    """Return the ``known_fault`` of each reading, dropping readings with conflicting labels."""
    unanimous_label = when(F.min("fault") == F.max("fault"), F.min("fault"))
    return (
        labels.groupBy("reading_id").agg(unanimous_label.alias("known_fault")).dropna()
    )


def with_known_faults(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``known_fault`` where available, and flag about a quarter of the ids as ``held_out``."""
    is_holdout = substring("reading_id", -1, 1).isin(_HOLDOUT_ID_SUFFIXES)
    return features.join(resolve_fault_labels(labels), "reading_id", "left").withColumn(
        "held_out", is_holdout
    )


@dataclass(frozen=True)
class FaultClassifier:
    """A random forest trained on ``build_fault_features`` output. ``forest`` is None with fewer than two classes."""

    verdicts: list[str]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int = 20, max_depth: int = 7, seed: int = 7
    ) -> "FaultClassifier":
        """Train on the labelled rows of ``with_known_faults`` output, excluding the holdout set."""
        train_df = examples.filter(col("known_fault").isNotNull() & ~col("held_out"))
        # The forest samples rows by position, so reproducible training needs deterministic partitioning and ordering.
        parallelism = examples.sparkSession.sparkContext.defaultParallelism
        with cached(
            train_df.repartition(parallelism, "reading_id").sortWithinPartitions(
                "reading_id"
            )
        ) as train_df:
            classes = sorted(
                row.known_fault
                for row in train_df.select("known_fault").distinct().collect()
            )
            if len(classes) < 2:
                return cls(classes or [NORMAL], None)
            label = array_position(lit(classes), col("known_fault")) - 1
            labelled = train_df.select(
                label.alias("label"), array_to_vector("features").alias("features")
            )
            estimator = RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=max_depth,
                maxBins=64,
                featureSubsetStrategy="0.5",
                seed=seed,
            )
            return cls(classes, estimator.fit(labelled))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the forest under a unique name, then update ``model.json`` to point to it."""
        name = self.forest and f"forest-{uuid.uuid4().hex}"
        if name:
            self.forest.save(f"{folder}/{name}")
        metadata = json.dumps({"verdicts": self.verdicts, "forest": name})
        Storage(spark, folder).publish_text(
            f"{folder}/model.json", [metadata], replace=True
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FaultClassifier":
        metadata = json.loads(Storage(spark, folder).read_text(f"{folder}/model.json"))
        name = metadata["forest"]
        return cls(
            metadata["verdicts"],
            name and RandomForestClassificationModel.load(f"{folder}/{name}"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_fault`` and drop ``features``."""
        passthrough = [name for name in df.columns if name != "features"]
        if self.forest is None:
            return df.select(
                *passthrough, lit(self.verdicts[0]).alias("predicted_fault")
            )
        scored = self.forest.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        return scored.select(
            *passthrough,
            lit(self.verdicts)[col("prediction").cast("int")].alias("predicted_fault"),
        )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision and recall on the labelled holdout readings."""
    holdout_df = predictions.filter(col("held_out") & col("known_fault").isNotNull())
    actual = col("known_fault") == col("verdict")
    predicted = col("predicted_fault") == col("verdict")
    return (
        holdout_df.withColumn(
            "verdict", explode(array_distinct(array("known_fault", "predicted_fault")))
        )
        .groupBy("verdict")
        .agg(
            count_if(actual).alias("examples"),
            try_divide(count_if(actual & predicted), count_if(predicted)).alias(
                "precision"
            ),
            try_divide(count_if(actual & predicted), count_if(actual)).alias("recall"),
        )
    )
