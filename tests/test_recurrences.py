"""Test recurrences against reference loops, and their block digests against sequential evaluation."""

import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketfeed.operators.runs import RangeRuns, SumRuns
from marketfeed.operators.smoothing import ExponentialSmoothing
from marketfeed.plans.markets.prices import bars
from marketfeed.plans.markets.trends import drift_signals, moving_averages
from tests import brute_force
from tests.support import assert_tables_equal, at

# Floating-point sums of tenths land on, just below or just above an integer, depending on summation order.
VALUES = st.lists(
    st.sampled_from([0.1, 0.1, 0.2, 0.3, 0.7, 1.0, 1e-30, 1e200]),
    min_size=1,
    max_size=120,
)
TRADE_SCHEMA = "trade_id string, symbol string, trade_time timestamp, price double, turnover double"
examples = settings(database=None, deadline=None, max_examples=200)


@examples
@given(VALUES)
def test_sum_runs_accumulates_in_input_order(values):
    total, expected = 0.0, []
    for value in values:
        total = value if total >= 1 else total + value
        expected.append(total if total >= 1 else None)
    (_, is_run_end, totals), _ = SumRuns(1.0).advance(np.array(values), ())
    assert np.where(is_run_end, totals, None).tolist() == expected


@examples
@given(VALUES)
def test_range_run_starts_at_last_value_of_previous_run(values):
    run, expected = [], []
    for value in values:
        run.append(value)
        expected.append(max(run) / 4 > min(run))
        run = [value] if expected[-1] else run
    assert RangeRuns(4.0).advance(np.array(values), ())[0][1].tolist() == expected


@pytest.mark.parametrize(
    "rule",
    [
        SumRuns(1.0),
        SumRuns(9.0),
        RangeRuns(4.0),
        ExponentialSmoothing({"a": 0.2, "b": 1.0}),
    ],
)
@examples
@given(VALUES, st.sets(st.integers(0, 120), max_size=6))
def test_state_from_digests_matches_sequential_evaluation(rule, values, split_points):
    values, state = np.array(values), ()
    for start, end in pairwise(
        sorted(
            {0, len(values), *(index for index in split_points if index < len(values))}
        )
    ):
        state = rule.skip(rule.digest(values[start:end]), state)
        assert state == pytest.approx(rule.advance(values[:end], ())[1], rel=1e-12)


def test_digests_stay_small_when_initial_states_never_converge():
    stable_prices = 1 + np.random.default_rng(0).integers(-5, 6, 100_000) / 1e4
    fixed_lots = np.full(100_000, 700.0)
    assert sum(map(len, RangeRuns(1.01).digest(stable_prices))) < 50
    assert sum(map(len, SumRuns(50_000).digest(fixed_lots))) < 300


def test_exponential_smoothing_preserves_constant_series():
    assert set(
        ExponentialSmoothing({"a": 2 / 13}).advance(np.full(5000, 0.1), ())[0][0]
    ) == {0.1}


@pytest.mark.parametrize(
    "plan, rule",
    [
        (moving_averages, brute_force.averages),
        (drift_signals, brute_force.signals),
        (bars, brute_force.bars),
    ],
)
def test_pass_count_is_constant_for_stable_prices_and_fixed_lots(
    spark, small_blocks, plan, rule
):
    prices = [
        1 + index / 200_000 + random.Random(index).uniform(-1e-4, 1e-4)
        for index in range(5000)
    ]
    trades = [
        {
            "trade_id": f"t{index}",
            "symbol": "USDT-USD",
            "trade_time": at(index),
            "price": price,
            "turnover": 700.0,
        }
        for index, price in enumerate(prices)
    ]
    df = spark.createDataFrame(trades, TRADE_SCHEMA)
    with mock.patch.object(
        type(df), "mapInArrow", autospec=True, side_effect=type(df).mapInArrow
    ) as map_in_arrow_spy:
        result_df = plan(df)
    assert (
        map_in_arrow_spy.call_count == 3
        and len(map_in_arrow_spy.call_args.args[1].keywords["entries"]) > 24
    )
    assert_tables_equal(result_df, list(rule(trades)))
