"""Deadband compression: store a reading if it leaves the band around the last stored one or a heartbeat is due.

Each row is ``(reading_id, time, level, band)``. The state is the id, time and level of the last stored reading.
"""

import math
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import takewhile

from gaugewell.operators.ordering import TIME
from gaugewell.operators.recurrence import RecurrenceRule, TransitionStrategy

STORE_REASONS = ("first", "change", "heartbeat")

_FIRST, _CHANGE, _OVERDUE = range(len(STORE_REASONS))


def _deadband_step(
    heartbeat: int, stored: list | None, rows: Iterable[tuple]
) -> tuple[list, list[list]]:
    stored_id, stored_time, stored_level = stored or (None, None, None)
    emitted = []
    for index, (reading_id, time, level, band) in enumerate(rows):
        if stored_id is None:
            reason = _FIRST
        elif abs(level - stored_level) > band:
            reason = _CHANGE
        else:
            reason = _OVERDUE if time - stored_time >= heartbeat else None
        if reason is not None:
            stored_id = reading_id
            stored_time = time
            stored_level = level
        if reason is not None or not emitted:
            emitted.append([index, reason, stored_id, 0])
        emitted[-1][-1] += 1
    return [stored_id, stored_time, stored_level], emitted


def _compute_exit_states(
    heartbeat: int, rows: Iterator[tuple]
) -> list[tuple[tuple, list]]:
    """Compute the exit state for every row that could be the first one stored.

    All candidate paths are simulated in a single pass, and paths that store the same row are merged.
    A candidate falls within one heartbeat, and is either the first row at its timestamp or a new min or max.
    """
    paths: OrderedDict[tuple, list[tuple]] = OrderedDict()
    first_time = previous_time = None
    min_level = min_stored_level = math.inf
    max_level = max_stored_level = -math.inf
    for row in rows:
        _, time, level, band = row
        expired_states = list(
            takewhile(lambda stored: time - stored[1] >= heartbeat, paths)
        )
        to_merge = [paths.pop(stored) for stored in expired_states]
        if level - min_stored_level > band or max_stored_level - level > band:
            to_merge += [
                paths.pop(stored)
                for stored in list(paths)
                if abs(level - stored[2]) > band
            ]
            levels = [level, *(stored[2] for stored in paths)]
            min_stored_level = min(levels)
            max_stored_level = max(levels)
        first_time = time if first_time is None else first_time
        in_first_heartbeat = (
            previous_time is None or previous_time - first_time < heartbeat
        )
        if in_first_heartbeat and (
            time != previous_time or not min_level <= level <= max_level
        ):
            to_merge.append([row])
        previous_time = time
        min_level = min(min_level, level)
        max_level = max(max_level, level)
        if to_merge:
            *smaller, largest = sorted(to_merge, key=len)
            largest.extend(start for starts in smaller for start in starts)
            paths[row[:3]] = largest
            min_stored_level = min(min_stored_level, level)
            max_stored_level = max(max_stored_level, level)
    transitions = (
        (start, list(stored)) for stored, starts in paths.items() for start in starts
    )
    return sorted(
        transitions, key=lambda transition: (transition[0][1], transition[0][0])
    )


def build_deadband_rule(heartbeat: int) -> RecurrenceRule:
    """Build a rule that emits each stored reading with its ``STORE_REASONS`` index and represented reading count.

    If the count continues into a later batch, a suppressed reading is emitted with a null reason to carry it.
    """
    output_schema = "reason int, stored_id string, represented bigint"
    input_cols = ["reading_id", TIME, "level", "band"]
    return RecurrenceRule(
        partial(_deadband_step, heartbeat),
        input_cols,
        output_schema,
        TransitionStrategy(partial(_compute_exit_states, heartbeat)),
    )
