"""Sequential pure-Python reference implementations of calculations that can't be expressed in SQL."""

import math
import statistics
from collections.abc import Iterator


def clipped(values: list[float]) -> tuple[int, int, float, int]:
    """Apply three-sigma clipping and return (input count, inlier count, inlier mean, passes that removed outliers)."""
    inliers, passes = values, 0
    while len(set(inliers)) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        within_bounds = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if within_bounds == inliers:
            break
        inliers, passes = within_bounds, passes + 1
    return len(values), len(inliers), statistics.mean(inliers), passes


def averages(trades: list[dict]) -> Iterator[tuple]:
    fast_ema = slow_ema = trades[0]["price"]
    for trade in trades:
        fast_ema = 2 / 13 * trade["price"] + 11 / 13 * fast_ema
        slow_ema = 2 / 27 * trade["price"] + 25 / 27 * slow_ema
        yield trade["trade_id"], trade["symbol"], trade["trade_time"], trade[
            "price"
        ], fast_ema, slow_ema


def signals(trades: list[dict]) -> Iterator[tuple]:
    cusum_up, cusum_down, signal_number = 0.0, 0.0, 0
    for previous, trade in zip(trades, trades[1:]):
        log_return = math.log(trade["price"] / previous["price"])
        cusum_up = max(0.0, cusum_up + log_return)
        cusum_down = min(0.0, cusum_down + log_return)
        if cusum_up > 0.01 or cusum_down < -0.01:
            signal_number += 1
            signal = ("up", cusum_up) if cusum_up > 0.01 else ("down", cusum_down)
            yield trade["trade_id"], trade["symbol"], trade[
                "trade_time"
            ], signal_number, *signal
            cusum_up = cusum_down = 0.0


def bars(trades: list[dict]) -> Iterator[tuple]:
    bar, turnover, bar_number = [], 0.0, 1
    for trade in trades:
        bar.append(trade)
        turnover += trade["turnover"]
        if turnover >= 50_000 or trade is trades[-1]:
            open_close = (
                bar[0]["trade_time"],
                trade["trade_time"],
                bar[0]["price"],
                trade["price"],
            )
            yield trade["symbol"], bar_number, *open_close, len(
                bar
            ), turnover, turnover >= 50_000
            bar = []
            turnover = 0.0
            bar_number = bar_number + 1
