"""Per-row aggregates over a trailing time window."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from marketfeed.functions.columns import alias_columns
from marketfeed.functions.times import interval_start, add_micros
from marketfeed.operators.series import Running, Series, WindowFrame

# Each row expands into three events: window entry, query and window exit. Timestamp ties sort in this order.
_ENTERS, _ASKS, _LEAVES = range(3)


def aggregate_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    length: int,
    **aggregates: Running,
) -> DataFrame:
    """Return each row's ID, keys and time, with per-key aggregates over the trailing `length` microseconds.

    Both frame bounds are inclusive, so a frame includes all rows with the same timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic in a busy market. Instead, time
    is bucketed into intervals of one frame's length. A frame then consists of the rows that have
    entered in the current interval and the unexpired rows of the previous one. Both parts are running
    aggregates, so sorting dominates the cost and no subtraction is needed.
    """
    event_type = col("_part")
    event_time = when(event_type == _LEAVES, add_micros(time, length)).otherwise(
        col(time)
    )
    values = alias_columns(**{name: agg.value for name, agg in aggregates.items()})
    events = (
        rows.select(*keys, time, row_id, *values, xxhash64(row_id).alias("_spread"))
        .withColumn("_part", explode(lit([_ENTERS, _ASKS, _LEAVES])))
        .withColumns(
            {
                time: event_time,
                "_interval": interval_start(event_time, length),
                row_id: when(event_type == _ASKS, col(row_id)),
            }
        )
    )

    partials = {}
    for name, agg in aggregates.items():
        partials[f"_entered_{name}"] = replace(
            agg, value=when(event_type == _ENTERS, col(name)), span=WindowFrame.THROUGH
        )
        partials[f"_staying_{name}"] = replace(
            agg, value=when(event_type == _LEAVES, col(name)), span=WindowFrame.ONWARD
        )
    series = Series.of(
        events, [*keys, "_interval"], [time, "_part", "_spread"]
    ).running(**partials)

    merged = {
        name: agg.merge(col(f"_staying_{name}"), col(f"_entered_{name}"))
        for name, agg in aggregates.items()
    }
    return series.rows.where(event_type == _ASKS).select(
        row_id, *keys, time, *alias_columns(**merged)
    )
