"""Test the generic operators against native Spark windows and brute-force references on random data with a hot key."""

import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lit

from marketfeed.functions.times import DAY, HOUR, SECOND
from marketfeed.operators.asof import AsOfJoin
from marketfeed.operators.clipping import sigma_clip
from marketfeed.operators.clock import sessionize, apply_time_windows
from marketfeed.operators.components import connected_components
from marketfeed.operators.correlation import correlation_matrix
from marketfeed.operators.cuts import BLOCK
from marketfeed.operators.frequent import merge_counts
from marketfeed.operators.series import Running, Series, WindowFrame
from marketfeed.operators.trailing import aggregate_trailing_window
from tests.brute_force import clipped
from tests.support import assert_tables_equal, at

TICK_SCHEMA = "key string, time timestamp, id bigint, value double"
ORDER_COLUMNS = ("time", "id")


def generate_ticks(
    count: int,
    seed: int = 1,
    keys=("hot", "hot", "hot", "a", "é", None),
    null_share: float = 0.0,
) -> list:
    """Generate random ticks sorted by time and id. About a third share the same timestamp."""
    rng = random.Random(seed)
    timestamps = [
        at(rng.choice([0, rng.randrange(-99, 99), rng.uniform(-99, 99)]))
        for _ in range(count)
    ]
    values = [
        None if rng.random() < null_share else float(rng.randrange(1, 50))
        for _ in range(count)
    ]
    return sorted(
        zip(rng.choices(keys, k=count), timestamps, range(count), values),
        key=lambda row: row[1:3],
    )


def test_skewed_key_and_timestamp_are_spread_across_blocks(spark, small_blocks):
    series = Series.of(
        spark.createDataFrame(generate_ticks(6000), TICK_SCHEMA),
        ["key"],
        ORDER_COLUMNS,
        before=10,
        after=5,
    )
    block_sizes = [
        row["count"] for row in series.blocks.groupBy("key", BLOCK).count().collect()
    ]
    assert sum(block_sizes) == 6000
    assert max(block_sizes) < 6000 / 8


def test_long_series_in_small_file_is_split_into_blocks(spark, tmp_path):
    spark.range(200_000).withColumn("key", lit("hot")).write.parquet(f"{tmp_path}/rows")
    series = Series.of(spark.read.parquet(f"{tmp_path}/rows"), ["key"], ["id"])
    assert series.blocks.groupBy(BLOCK).count().agg(F.max("count")).first()[0] < 70_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliding_frames_match_native_window(spark, small_blocks, keys):
    def build_window_columns(window):
        nearby_ids = collect_list("id").over(window.rowsBetween(-7, 3))
        return {
            "nearby": nearby_ids.cast("string"),
            "far_back": lag("value", 7).over(window),
        }

    null_time_rows = [("hot", None, -index, 1.0) for index in range(1, 200)]
    df = spark.createDataFrame(
        generate_ticks(2000, null_share=0.1) + null_time_rows, TICK_SCHEMA
    )
    series = Series.of(df, keys, ORDER_COLUMNS, before=7, after=3)
    assert series.cuts
    assert_tables_equal(
        series.sliding(build_window_columns).rows,
        df.withColumns(
            build_window_columns(Window.partitionBy(keys).orderBy(*ORDER_COLUMNS))
        ),
    )


@pytest.mark.parametrize(
    "keys, null_share", [(["key"], 0.1), (["key"], 0.995), ([], 0.1)]
)
def test_running_aggregates_match_native_window(spark, small_blocks, keys, null_share):
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frame_bounds = {
        WindowFrame.THROUGH: (start, 0),
        WindowFrame.BEFORE: (start, -1),
        WindowFrame.ONWARD: (0, end),
        WindowFrame.WHOLE: (start, end),
    }
    cases = {
        f"{agg_name}_{frame.name}": (agg_name, frame)
        for agg_name in ("sum", "min", "max")
        for frame in WindowFrame
    }
    window = Window.partitionBy(keys).orderBy(*ORDER_COLUMNS)
    running_aggs, native_aggs = {}, {}
    for name, (agg_name, frame) in cases.items():
        running_aggs[name] = getattr(Running, agg_name)("value", frame)
        native_aggs[name] = getattr(F, agg_name)("value").over(
            window.rowsBetween(*frame_bounds[frame])
        )

    df = spark.createDataFrame(generate_ticks(1000, null_share=null_share), TICK_SCHEMA)
    assert_tables_equal(
        Series.of(df, keys, ORDER_COLUMNS).running(**running_aggs).rows,
        df.withColumns(native_aggs),
    )


@pytest.mark.parametrize(
    "forward, within", [(False, None), (False, 2), (True, None), (True, 2)]
)
def test_asof_join_finds_the_nearest_candidate(spark, small_blocks, forward, within):
    left_rows = generate_ticks(900)
    right_rows = generate_ticks(300, seed=2, keys=("hot", "hot", "a", "b"))

    def find_nearest_id(key, time):
        time_deltas = {
            row[1:3]: (row[1] - time).total_seconds()
            for row in right_rows
            if row[0] == key
        }
        eligible = [
            sort_key
            for sort_key, delta in time_deltas.items()
            if 0 <= (delta if forward else -delta) <= (within or 999)
        ]
        return (min if forward else max)(eligible, default=(None, None))[1]

    dfs = [spark.createDataFrame(rows, TICK_SCHEMA) for rows in (left_rows, right_rows)]
    as_of = AsOfJoin(["key"], ORDER_COLUMNS, [], forward, within and within * SECOND)
    union_df = (
        dfs[0]
        .withColumn("asks", lit(True))
        .union(dfs[1].withColumn("asks", lit(False)))
    )
    expected = [(row[2], find_nearest_id(*row[:2])) for row in left_rows]
    for joined_df in (
        as_of.join(*dfs, at="time", row_id="id"),
        as_of.among(union_df, col("asks"), at="time"),
    ):
        assert_tables_equal(
            joined_df.select("id", col("match.id").alias("other")), expected
        )


def test_trailing_window_bounds_are_inclusive(spark, small_blocks):
    rows = generate_ticks(700)
    expected = []
    for key, time, row_id, _ in rows:
        window_values = [
            row[3]
            for row in rows
            if row[0] == key and 0 <= (time - row[1]).total_seconds() <= 10
        ]
        expected.append((row_id, key, time, sum(window_values), max(window_values)))
    aggregates = {"total": Running.sum("value"), "most": Running.max("value")}
    result_df = aggregate_trailing_window(
        spark.createDataFrame(rows, TICK_SCHEMA),
        ["key"],
        "time",
        "id",
        10 * SECOND,
        **aggregates,
    )
    assert_tables_equal(result_df, expected)


def test_sigma_clipping(spark):
    rng = random.Random(3)
    groups = {
        "heavy tails": [
            round(100 + rng.gauss(0, 1) / rng.uniform(0.02, 1), 1) for _ in range(300)
        ],
        "one by one": [1.0] * 40 + [10.0**power for power in range(1, 6)],
        "beyond the range of squares": [100.0 + step for step in range(30)] + [1e200],
        "calm": [float(value) for value in range(30)],
        "equal": [0.1] * 30,
        "single": [5.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    expected = [(key, *clipped(values)) for key, values in groups.items()]
    assert_tables_equal(sigma_clip(df, ["key"], "value", 3.0), expected)


def test_sessions_span_multiple_day_boundaries(spark):
    contiguous = [hours * 3600 for hours in range(-30, 30)]
    after_gaps = [29 * 3600 + 3600.000001, 200_000, 200_000]
    df = spark.createDataFrame(
        [("a", at(second), 1) for second in contiguous + after_gaps],
        "k string, t timestamp, n int",
    )
    expected = [
        ("a", at(session[0]), at(session[-1]), len(session))
        for session in (contiguous, after_gaps[:1], after_gaps[1:])
    ]
    assert_tables_equal(sessionize(df, ["k"], "t", HOUR, n=F.sum), expected)


def test_time_window_rejects_lookback_over_one_day(spark):
    with pytest.raises(ValueError, match="one day"):
        apply_time_windows(
            spark.createDataFrame([], TICK_SCHEMA), ["key"], "time", before=DAY + 1
        )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [*itertools.pairwise(chain), (100, 101), (102, 101)]
    edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], "node int, neighbour int"
    )
    expected = [(node, 0) for node in chain] + [(node, 100) for node in (100, 101, 102)]
    assert_tables_equal(connected_components(edges_df), expected)


@pytest.mark.parametrize("tile_series", [2, 100])
def test_correlation_matrix_uses_pairwise_complete_observations(spark, tile_series):
    rng = np.random.default_rng(5)
    wide_pdf = pd.DataFrame(
        rng.normal(size=(40, 6)), index=range(-900, 900, 45), columns=list("abcdeé")
    )
    wide_pdf = wide_pdf.assign(c=0.1, d=-2 * wide_pdf["a"]).mask(
        rng.random(wide_pdf.shape) < 0.3
    )
    expected = []
    for left, right in itertools.combinations(wide_pdf.columns, 2):
        pair_pdf = wide_pdf[[left, right]].dropna()
        coefficient = (
            None
            if "c" in (left, right)
            else statistics.correlation(pair_pdf[left], pair_pdf[right])
        )
        expected.append((left, right, len(pair_pdf), coefficient))
    panel_df = spark.createDataFrame(
        wide_pdf.stack().reset_index(), "period bigint, series string, value double"
    )
    assert_tables_equal(correlation_matrix(panel_df, 6, tile_series), expected)


def test_merge_counts_undercount_stays_within_error_bound(spark):
    keys = [int(random.Random(seed).paretovariate(0.7)) for seed in range(3000)]
    summary = []
    for batch in np.array_split(sorted(keys), 4):
        counts_df = spark.createDataFrame(
            [*summary, *[(int(key), 1) for key in batch]], "key bigint, count bigint"
        )
        summary = [tuple(row) for row in merge_counts(counts_df, 9).collect()]
        assert len(summary) <= 9
    assert all(
        0 <= count - dict(summary).get(key, 0) <= 3000 / 10
        for key, count in Counter(keys).items()
    )
