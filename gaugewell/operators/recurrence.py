"""Stateful rules that scan a series row by row, where each decision depends on the previous ones.

These rules cannot be expressed as window functions. A typical series is sorted and scanned in a single task, but
some series are too large for that. Large series are range-partitioned by their sort key, which balances tasks
regardless of skew. The entry states of all partitions are then resolved together, using either
``SpeculationStrategy`` or ``TransitionStrategy``. The result is identical to a sequential scan.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewell.operators.group_sizes import transform_by_group_size
from gaugewell.sources.storage import materialize_partitions

_PARTITION = "_partition"
_INITIAL_STATE_JSON = json.dumps(None)
_ROWS_PER_BATCH = 10_000
# Limit lookahead to this multiple of the last two jobs' progress, to bound the work wasted on wrong predictions.
_SPECULATION_FACTOR = 8

# Maps (partition id, series key) to the JSON-encoded state of that series at the start of the partition.
_EntryStates = Mapping[tuple[int, str], str]


@dataclass(frozen=True)
class SpeculationStrategy:
    """Resolves entry states speculatively, for rules whose state has a transient part and a slowly changing part.

    ``guess(known_state, approx_state)`` combines the slowly changing part of an earlier, correct state with the rest
    of an approximate one. Partitions evaluate their predictions in parallel, costing about two jobs per slow change.
    """

    guess: Callable[[list, list], list]


@dataclass(frozen=True)
class TransitionStrategy:
    """Precomputes transitions, for rules whose state changes only on selecting a row and depends only on that row.

    ``exits(rows)`` yields, in order, each candidate for the first selected row, paired with the resulting exit state.
    A single task replays these few transitions for each series, so the number of jobs is constant.
    """

    exits: Callable[[Iterator[tuple]], Iterable[tuple[tuple, list]]]


@dataclass(frozen=True)
class RecurrenceRule:
    """A rule whose ``step(state, rows)`` returns the next state and each selected row's index and ``outputs``.

    Each row is a tuple of ``inputs``. The state is ``None`` at the start of a series, then a JSON-serializable list.
    """

    step: Callable[[list | None, Iterable[tuple]], tuple[list, list[Sequence]]]
    inputs: Sequence[str]
    outputs: str
    handover: SpeculationStrategy | TransitionStrategy


@dataclass(frozen=True)
class Splitting:
    """Settings for splitting series over ``above_rows`` rows into ``partitions`` tasks. Defaults adapt to the data."""

    above_rows: int | None = None
    partitions: int | None = None


def _split_batch_by_series(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple[int, str], int, pa.RecordBatch]]:
    """Split a sorted batch into one segment per series, yielding ((partition id, series key), start offset, rows)."""
    key_changed = np.zeros(batch.num_rows - 1, bool)
    for name in keys:
        key_changed |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]):
        series_key = json.dumps([batch[name][start].as_py() for name in keys])
        yield (batch[_PARTITION][0].as_py(), series_key), start, batch[start:end]


def _iter_input_rows(segment: pa.RecordBatch, rule: RecurrenceRule) -> Iterator[tuple]:
    return zip(
        *(segment[name].to_numpy(zero_copy_only=False).tolist() for name in rule.inputs)
    )


def _map_to_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def _compute_exit_states(
    parts: DataFrame,
    keys: Sequence[str],
    rule: RecurrenceRule,
    candidates: Mapping[tuple[int, str], Collection[str]] | None,
) -> list[Row]:
    """Compute exit states per partition and series from candidate entry states, or the initial state if ``None``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for segment_key, segments in groupby(
            (item for batch in batches for item in _split_batch_by_series(batch, keys)),
            itemgetter(0),
        ):
            states = {
                entry: json.loads(entry)
                for entry in (
                    [_INITIAL_STATE_JSON]
                    if candidates is None
                    else candidates.get(segment_key, ())
                )
            }
            for _, _, segment in segments:
                states = {
                    entry: rule.step(state, _iter_input_rows(segment, rule))[0]
                    for entry, state in states.items()
                }
            yield from (
                (*segment_key, entry, json.dumps(state))
                for entry, state in states.items()
            )

    filtered_df = (
        parts
        if candidates is None
        else parts.where(
            col(_PARTITION).isin({partition_id for partition_id, _ in candidates})
        )
    )
    return _map_to_rows(
        filtered_df, scan_partition, "number int, key string, entry string, exit string"
    ).collect()


def _resolve_states_by_speculation(
    parts: DataFrame, keys: Sequence[str], rule: RecurrenceRule
) -> _EntryStates:
    exit_states = {
        (row.number, row.key): {_INITIAL_STATE_JSON: row.exit}
        for row in _compute_exit_states(parts, keys, rule, None)
    }
    segment_keys_per_series = [
        list(group)
        for _, group in groupby(
            sorted(exit_states, key=itemgetter(1, 0)), itemgetter(1)
        )
    ]
    resolved_counts: list[int] = []
    while True:
        entry_states, candidates = {}, {}
        recent_progress = (
            resolved_counts[-1] - resolved_counts[-3]
            if len(resolved_counts) > 2
            else len(exit_states)
        )
        for segment_keys in segment_keys_per_series:
            state, resolved_index = _INITIAL_STATE_JSON, 0
            while (
                resolved_index + 1 < len(segment_keys)
                and state in exit_states[segment_keys[resolved_index]]
            ):
                state = exit_states[segment_keys[resolved_index]][state]
                resolved_index = resolved_index + 1
                entry_states[segment_keys[resolved_index]] = state
            known_state = json.loads(state)
            for segment_key in segment_keys[resolved_index:-1][
                : _SPECULATION_FACTOR * recent_progress
            ]:
                cached_exits = exit_states[segment_key]
                predicted_state = json.dumps(
                    rule.handover.guess(known_state, json.loads(state))
                )
                candidates[segment_key] = {state, predicted_state}.difference(
                    cached_exits
                )
                state = (
                    cached_exits.get(state)
                    or cached_exits.get(predicted_state)
                    or cached_exits[next(reversed(cached_exits))]
                )
        if not candidates:
            return entry_states
        resolved_counts.append(len(entry_states))
        for row in _compute_exit_states(
            parts,
            keys,
            rule,
            {
                segment_key: states
                for segment_key, states in candidates.items()
                if states
            },
        ):
            exit_states[row.number, row.key][row.entry] = row.exit


def _resolve_states_by_transitions(
    parts: DataFrame, keys: Sequence[str], rule: RecurrenceRule
) -> _EntryStates:
    def compute_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for segment_key, segments in groupby(
            (item for batch in batches for item in _split_batch_by_series(batch, keys)),
            itemgetter(0),
        ):
            rows = chain.from_iterable(
                _iter_input_rows(segment, rule) for _, _, segment in segments
            )
            yield from (
                (*segment_key, index, json.dumps(transition))
                for index, transition in enumerate(rule.handover.exits(rows))
            )

    def replay_transitions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for series_key, series_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
        ):
            state = None
            for partition_id, partition_rows in groupby(
                series_rows, itemgetter("number")
            ):
                yield partition_id, series_key, json.dumps(state)
                transitions = (
                    json.loads(record["shortcut"]) for record in partition_rows
                )
                state = next(
                    (
                        exit_state
                        for row, exit_state in transitions
                        if rule.step(state, [row])[0] != state
                    ),
                    state,
                )

    transitions_df = _map_to_rows(
        parts, compute_transitions, "number int, key string, order int, shortcut string"
    )
    sorted_df = transitions_df.repartition("key").sortWithinPartitions(
        "key", "number", "order"
    )
    entry_state_rows = _map_to_rows(
        sorted_df, replay_transitions, "number int, key string, entry string"
    ).collect()
    return {(row.number, row.key): row.entry for row in entry_state_rows}


def _apply_rule(
    parts: DataFrame,
    keys: Sequence[str],
    rule: RecurrenceRule,
    entry_states: _EntryStates,
) -> DataFrame:
    output_fields = StructType.fromDDL(rule.outputs)
    arrow_fields = to_arrow_schema(output_fields)

    def select_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            selected_rows = []
            for segment_key, start, segment in _split_batch_by_series(batch, keys):
                if segment_key != current_key:
                    current_key = segment_key
                    state = json.loads(
                        entry_states.get(segment_key, _INITIAL_STATE_JSON)
                    )
                state, matches = rule.step(state, _iter_input_rows(segment, rule))
                selected_rows += (
                    (start + index, *outputs) for index, *outputs in matches
                )
            if selected_rows:
                indexes, *columns = zip(*selected_rows)
                batch = batch.take(list(indexes)).drop_columns(_PARTITION)
                for field, values in zip(arrow_fields, columns):
                    batch = batch.append_column(field, pa.array(values, field.type))
                yield batch

    return parts.mapInArrow(
        select_rows, StructType([*parts.drop(_PARTITION).schema, *output_fields])
    )


def apply_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    rule: RecurrenceRule,
    split_config: Splitting = Splitting(),
) -> DataFrame:
    """Return the rows of ``df`` selected by ``rule``, with its output columns appended. Keys must not be null.

    Rows are deduplicated on ``keys`` and ``order_cols`` before the rule is applied.
    """
    sort_key = [*keys, *order_cols]

    def sort_and_tag_partitions(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(sort_key).withColumn(
            _PARTITION, spark_partition_id()
        )

    def scan_small_series(series_df: DataFrame) -> DataFrame:
        return _apply_rule(
            sort_and_tag_partitions(series_df.dropDuplicates(sort_key)), keys, rule, {}
        )

    def scan_large_series(series_df: DataFrame) -> DataFrame:
        partition_args = [split_config.partitions] if split_config.partitions else []
        parts = materialize_partitions(
            sort_and_tag_partitions(
                series_df.dropDuplicates(sort_key).repartitionByRange(
                    *partition_args, *sort_key
                )
            )
        )
        resolve_states = (
            _resolve_states_by_speculation
            if isinstance(rule.handover, SpeculationStrategy)
            else _resolve_states_by_transitions
        )
        projected_df = parts.select(*dict.fromkeys([_PARTITION, *keys, *rule.inputs]))
        return _apply_rule(parts, keys, rule, resolve_states(projected_df, keys, rule))

    return transform_by_group_size(
        df, keys, scan_small_series, scan_large_series, split_config.above_rows
    )
