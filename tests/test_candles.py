"""Tests for the candle operators against worked examples and sequential reference implementations."""

import math
import random

import numpy as np
import pytest
from pytest import approx

from candleworks.operators import (
    analyses,
    averages,
    bars,
    correlation,
    indicators,
    market,
    quality,
)
from candleworks.operators.revisions import get_current_candles
from candleworks.schemas import (
    CANDLE_REVISIONS_SCHEMA,
    CANDLE_VALUE_FIELDS,
    TRADE_TICKS_SCHEMA,
)
from tests.support import (
    at,
    make_candle_revision,
    collect_sorted_rows,
    make_candle_series,
    table,
    collect_column_values,
)

CLOSES = [10.0, 11.0, 13.0, 12.0, 14.0, 18.0, 17.0]
RETURNS_SCHEMA = "symbol string, open_time timestamp, log_return double"


def compute_reference_wilder(values, period):
    smoothed = [sum(values[:period]) / period]
    for value in values[period:]:
        smoothed.append((smoothed[-1] * (period - 1) + value) / period)
    return smoothed


def compute_reference_rsi(closes, period):
    changes = np.diff(closes)
    gains, losses = (
        compute_reference_wilder(np.maximum(deltas, 0).tolist(), period)
        for deltas in (changes, -changes)
    )
    return [
        100 * gain / (gain + loss) if gain + loss else 50
        for gain, loss in zip(gains, losses)
    ]


def compute_reference_ema(values, span):
    smoothed = [values[0]]
    for value in values[1:]:
        smoothed.append(smoothed[-1] + 2 / (span + 1) * (value - smoothed[-1]))
    return np.array(smoothed)


def generate_long_price_history():
    """Generate a random walk with one outlier and a flat run longer than a block, to test state carry-over."""
    prices = (
        100 * np.exp(np.cumsum(np.random.default_rng(2).normal(0, 0.01, 3000)))
    ).tolist()
    prices[700] = 1e12
    return prices[:2500] + [prices[2499]] * 4500 + prices[2500:]


def test_current_candles_keep_entire_latest_revision_and_are_idempotent(spark):
    revisions = [
        make_candle_revision(0, 10.0, 9),
        make_candle_revision(0, 11.0, 2),
        make_candle_revision(1, 12.0, 3),
        make_candle_revision(1, None, 4),
    ]
    candles_df = get_current_candles(
        table(
            spark,
            CANDLE_REVISIONS_SCHEMA,
            [*revisions, make_candle_revision(2, 1.0, 5, open_time=None)],
        )
    )
    assert collect_column_values(candles_df, "close_price") == [10.0, None]
    assert collect_sorted_rows(get_current_candles(candles_df)) == collect_sorted_rows(
        candles_df
    )


def test_analyse_dispatches_by_name(spark):
    candles_df = make_candle_series(spark, CLOSES)
    assert collect_sorted_rows(analyses.analyse(candles_df), "average") == [
        (approx(95 / 7),)
    ]
    moving_avg_df = analyses.analyse(candles_df, "moving_average")
    assert collect_column_values(moving_avg_df, "moving_average") == approx(
        [None, None, None, None, 12.0, 13.6, 14.8]
    )
    with pytest.raises(ValueError, match="unknown analysis type 'Simple'"):
        analyses.analyse(candles_df, "Simple")


def test_simple_average_accepts_custom_key_and_value_columns(spark):
    df = table(
        spark,
        "key string, value double",
        [("a", 1.0), ("a", None), ("a", 2.0), (None, None)],
    )
    assert collect_sorted_rows(averages.simple_average(df, ["key"], "value")) == [
        (None, None),
        ("a", 1.5),
    ]


def test_moving_average_is_null_when_window_contains_null_close(spark):
    moving_avg_df = averages.moving_average(
        make_candle_series(spark, [1.0, 3.0, None, 5.0, 7.0]), window_size=2
    )
    assert collect_column_values(moving_avg_df, "moving_average") == [
        None,
        2.0,
        None,
        None,
        6.0,
    ]


@pytest.mark.parametrize(
    "operator", [averages.moving_average, averages.volatility_bands, indicators.rsi]
)
def test_rejects_window_size_below_one(spark, operator):
    with pytest.raises(ValueError, match="at least 1"):
        operator(make_candle_series(spark, CLOSES), 0)


def test_rsi_matches_worked_example(spark):
    expected = [None, None, None, 75.0, 85.714286, 93.75, 77.419355]
    assert collect_column_values(
        indicators.rsi(make_candle_series(spark, CLOSES), period=3), "rsi"
    ) == approx(expected)


@pytest.mark.parametrize("period", [1, 14, 200])
def test_rsi_carries_state_across_blocks(spark, period):
    closes = generate_long_price_history()
    actual = collect_column_values(
        indicators.rsi(make_candle_series(spark, closes), period), "rsi"
    )
    assert actual[:period] == [None] * period
    assert actual[period:] == approx(compute_reference_rsi(closes, period), rel=1e-10)


def test_macd_matches_reference_across_blocks(spark):
    closes = generate_long_price_history()
    fast = compute_reference_ema(closes, 12)
    slow = compute_reference_ema(closes, 26)
    expected = np.stack(
        [fast, slow, fast - slow, compute_reference_ema(fast - slow, 9)], axis=1
    )
    actual = np.array(
        [
            row[3:]
            for row in collect_sorted_rows(
                indicators.macd(make_candle_series(spark, closes))
            )
        ]
    )
    assert np.all(np.abs(actual - expected) <= 1e-12 * slow[:, None])


def test_macd_of_a_flat_series_is_exactly_zero(spark, split):
    macd_df = indicators.macd(make_candle_series(spark, [0.1] * 20))
    assert set(
        collect_sorted_rows(macd_df, "ema_fast", "ema_slow", "macd", "signal_line")
    ) == {(0.1, 0.1, 0.0, 0.0)}


def test_tick_aggregation_handles_ties_duplicates_and_bar_boundaries(spark):
    ticks = [
        (2, "A", at(), 12.0, 2.0, False, at()),
        (1, "A", at(), 10.0, 1.0, True, at()),
        (3, "A", at(seconds=59.999), 9.0, 3.0, True, at()),
        (3, "A", at(seconds=59.999), 9.0, 3.0, True, at()),
        (4, "A", at(1), 11.0, 1.0, None, at()),
    ]
    assert collect_sorted_rows(
        bars.aggregate_ticks_to_bars(table(spark, TRADE_TICKS_SCHEMA, ticks), ["1m"]),
        *CANDLE_VALUE_FIELDS,
    ) == [
        (10.0, 12.0, 9.0, 9.0, 6.0, at(seconds=59.999), 61.0, 3, 4.0, 37.0),
        (11.0, 11.0, 11.0, 11.0, 1.0, at(1, 59.999), 11.0, 1, 0.0, 0.0),
    ]


def test_leap_year_february_is_complete_with_29_days(spark):
    daily_candles = [
        make_candle_revision(1440 * day, float(day), interval_code="1d")
        for day in range(30, 60)
    ]
    monthly_df = bars.resample(
        table(spark, CANDLE_REVISIONS_SCHEMA, daily_candles), {"1d": ["1M"]}
    )
    assert collect_sorted_rows(
        monthly_df, "source_candles", "complete", "close_price"
    ) == [(1, False, 30.0), (29, True, 59.0)]


def test_resample_rejects_intervals_that_do_not_nest(spark):
    with pytest.raises(ValueError, match="3d candles do not nest in 1w"):
        bars.resample(make_candle_series(spark, CLOSES), {"3d": ["1w"]})


def test_fills_only_gaps_of_up_to_100_candles(spark):
    candles_df = table(
        spark,
        CANDLE_REVISIONS_SCHEMA,
        [make_candle_revision(minute, 1.0) for minute in (0, 101, 203, 1205)],
    )
    assert collect_sorted_rows(quality.fill_gaps(candles_df), "open_time") == [
        (at(minute),) for minute in (*range(102), 203, 1205)
    ]
    assert collect_sorted_rows(quality.find_gaps(candles_df), "missing", "fetches") == [
        (100, 1),
        (101, 1),
        (1001, 2),
    ]


def test_drawdown_uses_earliest_peak_and_trough_and_recovers_at_equal_close(
    spark, split
):
    drawdown_df = market.max_drawdown(
        make_candle_series(spark, [8.0, 6.0, 8.0, 4.0, 4.0, 8.0, 16.0, 8.0])
    )
    assert collect_sorted_rows(drawdown_df) == [("AAA", "1m", 0.5, at(0), at(3), at(5))]


@pytest.fixture(scope="module")
def hourly_returns():
    """Generate hourly returns spanning several time blocks.

    Includes identical series whose correlations tie and a symbol that is constant wherever it overlaps the others.
    """
    rng = random.Random(8)
    hours = rng.sample(range(-2000, 2000), 70)
    trends = [{hour: rng.gauss(0, 1) for hour in hours} for _ in range(2)]
    returns = {
        f"S{i:02}": {
            hour: trends[i % 2][hour] + rng.gauss(0, i / 12)
            for hour in rng.sample(hours, 22 + 3 * i)
        }
        for i in range(14)
    }
    returns["TWIN"] = returns["ANOTHER TWIN"] = returns["S09"]
    returns["STEADY"] = {**dict.fromkeys(hours, 0.1), 1: 5.0}
    returns["OFFSET"] = {
        **{
            hour: 1e3 + value / 1e3
            for hour, value in returns["S13"].items()
            if hour > -1500
        },
        2: -1e6,
    }
    returns["OFF THE HOUR"] = {
        hour + 0.5: value for hour, value in returns["S13"].items()
    }
    return returns


def compute_reference_correlations(returns):
    for symbol, symbol_series in returns.items():
        for peer, peer_series in returns.items():
            x, y = (
                [
                    series[hour]
                    for hour in sorted(symbol_series.keys() & peer_series.keys())
                ]
                for series in (symbol_series, peer_series)
            )
            if symbol != peer and len(x) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                yield symbol, peer, len(x), np.corrcoef(x, y)[0, 1]


def make_returns_df(spark, returns):
    rows = [
        (symbol, at(60 * hour), value)
        for symbol, series in returns.items()
        for hour, value in series.items()
    ]
    return table(spark, RETURNS_SCHEMA, rows)


def test_top_correlated_peers_across_tiles_match_brute_force(spark, hourly_returns):
    pairs = sorted(
        compute_reference_correlations(hourly_returns),
        key=lambda pair: (-math.floor(pair[3] * 1e11), pair[1]),
    )
    expected = [
        (symbol, peer, rank, overlap, approx(corr, rel=1e-9))
        for target in hourly_returns
        for rank, (symbol, peer, overlap, corr) in enumerate(
            [pair for pair in pairs if pair[0] == target][:5], 1
        )
    ]
    result_df = correlation.find_top_correlated_peers(
        make_returns_df(spark, hourly_returns), tile_symbols=4
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=lambda row: row[:2])


def test_correlated_groups_across_tiles_match_brute_force(spark, hourly_returns):
    groups = {symbol: {symbol} for symbol in hourly_returns}
    for symbol, peer, _, corr in compute_reference_correlations(hourly_returns):
        if corr >= 0.8:
            merged = groups[symbol] | groups[peer]
            groups.update(dict.fromkeys(merged, merged))
    result_df = correlation.find_correlated_groups(
        make_returns_df(spark, hourly_returns), tile_symbols=8
    )
    assert max(map(len, groups.values())) > 3
    assert collect_sorted_rows(result_df) == sorted(
        (symbol, min(group), len(group)) for symbol, group in groups.items()
    )
