"""Order-dependent operations per key that never process a whole hot key in one task.

Regular keys use a single window. Hot keys are split into slices and processed in two stages: first within each
slice, then across slices, using a few summary rows from each.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    lead,
    lit,
    row_number,
    when,
    xxhash64,
)

from winback.plans.joins import union_by_name
from winback.plans.skew import SLICE_COLUMN, HotKeys, repartition_by_slice

# An aggregate function that can merge its own partial results, such as ``F.sum``, ``F.min`` or ``F.max``.
MergeFunction = Callable[[Column | str], Column]


def aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fns: Mapping[str, MergeFunction],
) -> DataFrame:
    """Replace each column in ``agg_fns`` with its aggregate over the key's preceding rows (null for the first row).

    ``df`` comes from :meth:`HotKeys.parts`. If it is sliced, a carry-in row with the aggregate of all earlier slices
    is prepended to each slice, so that a window over one slice covers the key's full history.
    """
    if SLICE_COLUMN not in df.columns:
        return _apply_preceding_window(df, keys, order_by, agg_fns)
    slice_totals = df.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    carry_in_df = _apply_preceding_window(
        slice_totals, keys, [SLICE_COLUMN], agg_fns
    ).withColumn("opens", lit(True))
    is_data_row = col("opens").isNull()
    cumulative_df = _apply_preceding_window(
        repartition_by_slice(union_by_name([df, carry_in_df])),
        [*keys, SLICE_COLUMN],
        [is_data_row, *order_by],
        agg_fns,
    )
    return cumulative_df.filter(is_data_row).drop("opens")


def as_of_join(
    left_df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    measures: Mapping[str, tuple[MergeFunction, Column]],
    hot_keys: HotKeys,
    looking_ahead: bool = False,
) -> DataFrame:
    """Add to each row of ``left_df`` the measures over its key's events strictly before (or after) ``as_of_col``.

    A measure is an aggregate function and the event expression it applies to; it is null if no events match. The
    inputs are unioned and sorted rather than joined, so the work is linear in a key's row count on both sides.
    ``hot_keys`` may be detected on a subset of the key columns, and on the source tables of the two inputs.
    """
    measure_cols = [value.alias(name) for name, (_, value) in measures.items()]
    event_rows = events.select(
        *keys,
        col("event_ts").alias(as_of_col),
        col("event_id").alias("tiebreak"),
        *measure_cols,
    )
    left_rows = left_df.withColumns(
        {"asked": lit(True), "tiebreak": xxhash64(*left_df.columns)}
    )
    order_by = [desc(as_of_col) if looking_ahead else as_of_col, col("asked").isNull()]
    agg_fns = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    parts = hot_keys.parts(
        union_by_name([left_rows, event_rows]), [*keys, *order_by, "tiebreak"]
    )
    return union_by_name(
        aggregate_preceding(part, keys, order_by, agg_fns)
        .filter("asked")
        .select(*left_df.columns, *measures)
        for part in parts
    )


def with_next(
    events: DataFrame, keys: Sequence[str], value: Column, hot_keys: HotKeys
) -> DataFrame:
    """Return each event's ``value`` as ``this`` and the key's next value as ``next`` (null for the last event).

    ``value`` must be non-null. Events are ordered by timestamp, then id.
    """
    order_by = ["event_ts", "event_id"]
    next_value = lead("this").over(Window.partitionBy(*keys).orderBy(*order_by))
    regular_df, *sliced_dfs = hot_keys.parts(
        events.select(*keys, *order_by, value.alias("this")), [*keys, *order_by]
    )
    transitions = [regular_df.select("this", next_value.alias("next"))]
    for part in sliced_dfs:
        slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
        window_cols = {
            "next": lead("this").over(slice_window),
            "opens": row_number().over(slice_window) == 1,
        }
        windowed_df = repartition_by_slice(part).withColumns(window_cols)
        is_slice_end = col("next").isNull()
        boundary_df = (
            windowed_df.filter(col("opens") | is_slice_end)
            .withColumn("across", next_value)
            .filter(is_slice_end)
        )
        transitions += [
            windowed_df.filter(~is_slice_end).select("this", "next"),
            boundary_df.select("this", col("across").alias("next")),
        ]
    return union_by_name(transitions)


def match_event_sequence(
    events: DataFrame, keys: Sequence[str], event_types: Sequence[str]
) -> DataFrame:
    """Return when each key reached each step of an event sequence, with a timestamp column named after each type.

    The first step matches the key's earliest event of the first type. Each later step matches the earliest event of
    its type at or after the previous step. Unreached steps are null; keys that reach no step are excluded.
    """
    event_type = col("event_type")
    event_ts = col("event_ts")
    events = events.filter(event_type.isin(*event_types))
    candidates = (
        events.groupBy(
            *keys,
            event_type,
            when(event_type != event_types[0], event_ts).alias("distinct_time"),
        )
        .agg(F.min(event_ts).alias("event_ts"))
        .drop("distinct_time")
    )
    step_no = array_position(lit(list(event_types)), event_type)
    regular_df, *sliced_dfs = HotKeys.among(keys, events).parts(
        candidates, [*keys, event_ts, step_no]
    )
    pruned_df = union_by_name(
        [
            regular_df,
            *(_select_candidate_events(part, keys, event_types) for part in sliced_dfs),
        ]
    )
    return (
        _with_step_times(pruned_df, keys, {"": event_types})
        .filter(event_type == event_types[0])
        .select(*keys, *event_types)
    )


def _apply_preceding_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_fns: Mapping[str, MergeFunction],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: agg_fn(name).over(preceding_window) for name, agg_fn in agg_fns.items()}
    )


def _select_candidate_events(
    sliced_df: DataFrame, keys: Sequence[str], event_types: Sequence[str]
) -> DataFrame:
    """Prune each slice to the few events that could match, trying the sequence from every possible starting step."""
    event_type = col("event_type")
    event_ts = col("event_ts")
    sequences = {
        f"from_{start}_": event_types[start:] for start in range(len(event_types))
    }
    match_conditions = [
        (event_type == step) & (event_ts == col(prefix + step))
        for prefix, steps in sequences.items()
        for step in steps
    ]
    step_times_df = _with_step_times(
        repartition_by_slice(sliced_df), [*keys, SLICE_COLUMN], sequences
    )
    return step_times_df.filter(reduce(or_, match_conditions)).select(
        *keys, event_type, event_ts
    )


def _with_step_times(
    events: DataFrame, group_cols: Sequence[str], sequences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a ``<prefix><step>`` column with the timestamp at which the group reaches each step of each sequence."""
    group_window = Window.partitionBy(*group_cols)
    event_ts = col("event_ts")
    for step_index in range(max(map(len, sequences.values()))):
        step_cols = {}
        for prefix, steps in sequences.items():
            if step_index < len(steps):
                is_in_order = (
                    event_ts >= col(prefix + steps[step_index - 1])
                    if step_index
                    else lit(True)
                )
                matches_step = is_in_order & (col("event_type") == steps[step_index])
                step_cols[prefix + steps[step_index]] = F.min(
                    when(matches_step, event_ts)
                ).over(group_window)
        events = events.withColumns(step_cols)
    return events
