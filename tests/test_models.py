"""Tests for ML models and approximate aggregates against exact results, holdout data and synthetic signals."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col

from candleworks.models import anomalies, shapes, volume
from candleworks.models.log_patterns import learn_patterns
from candleworks.plans import learning
from candleworks.plans.control import approx_active_clients
from candleworks.plans.logs import log_templates
from candleworks.plans.market import return_quantiles
from candleworks.plans.shared_sql import SERIES_WINDOW, CURRENT_CANDLES
from candleworks.schemas import CANDLE_REVISIONS_SCHEMA, LOG_ENTRIES_SCHEMA
from tests.support import (
    assert_same_table,
    at,
    make_candle_revision,
    collect_sorted_rows,
    run_sql,
    table,
    collect_column_values,
)

VALID_EXAMPLES_SQL = f"""
with {CURRENT_CANDLES}
select symbol, interval_code, open_time, (close_price - open_price) / (high_price - low_price) as body,
    taker_buy_base / volume as taker_share
from candles
where high_price > low_price and open_price between low_price and high_price
    and close_price between low_price and high_price and volume > 0 and taker_buy_base between 0 and volume"""
HOLDOUT_FILTER = "open_time >= timestamptz '2024-02-20 00:00:00Z'"
EXAMPLE_SCHEMA = "body double, taker_share double, went_up boolean"


def make_candle_with_features(minute, body, taker_share):
    unit_candle = {"low_price": 0, "high_price": 1, "volume": 1}
    return make_candle_revision(
        minute,
        max(body, 0),
        open_price=max(-body, 0),
        taker_buy_base=taker_share,
        **unit_candle,
    )


def compute_within_cluster_sse(points, clusters):
    return sum(
        ((points[cluster] - points[cluster].mean(axis=0)) ** 2).sum()
        for cluster in clusters
    )


def test_regime_clusters_are_compact_and_outperform_body_quartiles(spark, sample_dir):
    labelled = learning.candle_regimes(spark, sample_dir).toArrow()
    assert_same_table(
        labelled.drop_columns("regime"), run_sql(VALID_EXAMPLES_SQL, sample_dir)
    )
    points, regimes = np.stack(
        [labelled["body"], labelled["taker_share"]], axis=1
    ), np.array(labelled["regime"])
    points /= points.std(axis=0)
    cluster_masks = [regimes == regime for regime in range(4)]
    nearest_cluster = np.argmin(
        [
            ((points - points[mask].mean(axis=0)) ** 2).sum(axis=1)
            for mask in cluster_masks
        ],
        axis=0,
    )
    assert set(regimes) == {0, 1, 2, 3}
    assert (nearest_cluster == regimes).mean() >= 0.95
    assert compute_within_cluster_sse(
        points, cluster_masks
    ) <= 0.9 * compute_within_cluster_sse(
        points, np.array_split(np.argsort(points[:, 0]), 4)
    )


@pytest.mark.parametrize("rare", [[], [(0.5, 0.2001), (0.5001, 0.2), (-1, 1)]])
def test_assigns_one_regime_per_distinct_shape_up_to_four(spark, rare):
    points = [(0.5, 0.2)] * 300 + rare
    candles_df = table(
        spark,
        CANDLE_REVISIONS_SCHEMA,
        [
            make_candle_with_features(minute, *point)
            for minute, point in enumerate(points)
        ],
    )
    assert set(collect_sorted_rows(shapes.label_regimes(candles_df), "regime")) == {
        (regime,) for regime in range(len(rare) + 1)
    }


def test_direction_probabilities_match_mllib_fit_on_training_split(spark, sample_dir):
    examples_sql = f"""
        select symbol, interval_code, open_time, body > 0 as went_up, {HOLDOUT_FILTER} as held_out,
            lag([body, taker_share]) over ({SERIES_WINDOW}) as shape
        from ({VALID_EXAMPLES_SQL}) qualify shape is not null"""
    examples_df = spark.createDataFrame(run_sql(examples_sql, sample_dir)).withColumns(
        {"features": array_to_vector("shape"), "label": col("went_up").cast("double")}
    )
    model = LogisticRegression(tol=1e-14).fit(examples_df.where("not held_out"))
    scored_df = model.transform(examples_df.where("held_out"))
    expected_df = scored_df.select(
        *examples_df.columns[:4], vector_to_array("probability")[1]
    )
    actual_df = learning.direction_classifier(spark, sample_dir)
    assert collect_sorted_rows(actual_df) == [
        (*row[:4], pytest.approx(row[4], abs=1e-7))
        for row in collect_sorted_rows(expected_df)
    ]


@pytest.mark.parametrize(
    "examples",
    [
        pytest.param([], id="no examples"),
        pytest.param([(0, 0, True), (1, 0, True), (0, 1, True)], id="one class"),
        pytest.param(
            [(0, 0, True), (0, 0, False), (1, 0.5, True), (1, 0.5, False)],
            id="collinear",
        ),
        pytest.param(
            [(0, 0, True), (0, 0, False), (0, 1, True), (0, 1, False), (1, 0, True)],
            id="half separable",
        ),
    ],
)
def test_fit_log_odds_returns_none_without_unique_finite_solution(spark, examples):
    assert (
        shapes.fit_log_odds(
            table(spark, EXAMPLE_SCHEMA, examples).coalesce(1),
            shapes.FEATURES,
            "went_up",
        )
        is None
    )


def test_volume_forecast_outperforms_naive_baseline_on_holdout(spark, sample_dir):
    result = learning.volume_forecast(spark, sample_dir).toArrow()
    expected_sql = f"""
        with {CURRENT_CANDLES}
        select symbol, interval_code, open_time, ln(volume) as actual, lag(ln(volume)) over series as naive
        from candles where volume > 0 window series as ({SERIES_WINDOW})
        qualify row_number() over series > 5 and {HOLDOUT_FILTER}"""
    assert_same_table(
        result.drop_columns("forecast"), run_sql(expected_sql, sample_dir)
    )
    actual, naive, forecast = (
        np.array(result[name]) for name in ("actual", "naive", "forecast")
    )
    assert np.mean((forecast - actual) ** 2) <= 0.9 * np.mean((naive - actual) ** 2)


@pytest.mark.parametrize("cut", [0, 6, 40])
def test_volume_forecast_is_finite_and_has_no_lookahead_leakage(spark, cut):
    def compute_forecasts(volumes):
        revisions = [
            make_candle_revision(minute, 1.0, volume=candle_volume)
            for minute, candle_volume in enumerate(volumes)
        ]
        candles_df = table(spark, CANDLE_REVISIONS_SCHEMA, revisions)
        return collect_column_values(
            volume.forecast_volume(candles_df, at(cut)).where(
                col("open_time") <= at(50)
            ),
            "forecast",
        )

    volumes = np.random.default_rng(1).lognormal(size=60).tolist()
    forecasts = compute_forecasts(volumes)
    assert all(map(math.isfinite, forecasts))
    assert forecasts == pytest.approx(compute_forecasts(volumes[:50] + [1e9] * 10))


def test_extreme_price_outlier_does_not_mask_smaller_or_multivariate_anomalies(spark):
    rng = np.random.default_rng(6)
    activity = rng.uniform(-2, 2, 400)
    log_ranges = 0.01 + 0.004 * activity + rng.normal(0, 2e-4, 400)
    volumes = np.exp(activity)
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.002, 400)))
    closes[100] *= 1000
    closes[200:] *= 1.05
    log_ranges[300], volumes[300] = log_ranges.max(), volumes.min()
    candles = [
        make_candle_revision(
            minute,
            close,
            open_price=close,
            low_price=close,
            high_price=close * math.exp(log_range),
            volume=candle_volume,
        )
        for minute, (close, log_range, candle_volume) in enumerate(
            zip(closes, log_ranges, volumes)
        )
    ]
    constant_fields = dict.fromkeys(
        ["open_price", "low_price", "high_price", "volume"], 1.0
    )
    candles += [
        make_candle_revision(minute, 1.0, symbol="FLAT", **constant_fields)
        for minute in range(30)
    ]
    candles += [
        make_candle_revision(0, 1.0, symbol="SHORT", **constant_fields),
        make_candle_revision(1, 0.0, symbol="SHORT", **constant_fields),
    ]

    scored_df = anomalies.score_anomalies(
        table(spark, CANDLE_REVISIONS_SCHEMA, candles)
    )

    flagged_df = scored_df.where("anomalous and symbol = 'AAA'")
    assert collect_sorted_rows(flagged_df, "open_time") == [
        (at(100),),
        (at(101),),
        (at(200),),
        (at(300),),
    ]
    assert set(collect_sorted_rows(scored_df.where("symbol = 'FLAT'"), "score")) == {
        (0.0,)
    }
    assert collect_sorted_rows(
        scored_df.where("symbol = 'SHORT' and score > 0"), "fault"
    ) == [(None,), ("price_not_positive",)]


def test_scores_all_candles_and_flags_invalid_ones_with_fault_code(spark):
    valid_fields = {
        "open_price": 2.0,
        "low_price": 1.0,
        "high_price": 3.0,
        "volume": 5.0,
        "taker_buy_base": 0.0,
    }
    cases = [
        ({"low_price": 0.0}, "price_not_positive"),
        ({"volume": -5.0}, "negative_volume"),
        ({"low_price": 3.0, "high_price": 1.0}, "high_below_low"),
        ({"open_price": 3.5}, "outside_range"),
        ({"taker_buy_base": 6.0}, "taker_above_volume"),
        ({"high_price": None}, "missing_field"),
        ({"volume": 0.0}, None),
        *[({}, None)] * 30,
    ]
    candles = [
        make_candle_revision(minute, 2.0, **valid_fields | overrides)
        for minute, (overrides, _) in enumerate(cases)
    ]
    scored_df = anomalies.score_anomalies(
        table(spark, CANDLE_REVISIONS_SCHEMA, candles)
    ).where("score is not null")
    expected = [
        (at(minute), fault, fault is not None)
        for minute, (_, fault) in enumerate(cases)
    ]
    assert collect_sorted_rows(scored_df, "open_time", "fault", "anomalous") == expected


def test_messages_with_multiple_variable_tokens_share_one_template(spark):
    token_combinations = product(
        ["amber", "brisk", "cedar", "drift", "ember"], repeat=4
    )
    entries = [
        {"service": "api", "message": "User {} moved {} from {} to {}".format(*tokens)}
        for tokens in token_combinations
    ]
    patterns_df = learn_patterns(table(spark, LOG_ENTRIES_SCHEMA, entries))
    assert collect_sorted_rows(patterns_df, "template", "entries") == [
        ("User <*> moved <*> from <*> to <*>", 625)
    ]


def test_log_templates_mask_variable_tokens_and_preserve_constants(spark):
    names = ["amber", "brisk", "cedar", "drift", "ember"]
    long_message = "stack " * 3000
    messages = [
        f"User {user} opened {panel} in {len(user)}ms"
        for user in names
        for panel in names
    ]
    messages += [
        "Cache hit",
        "Cache miss",
        "Saved 'two words'",
        "Saved\n'x'",
        "Saved all",
        "",
        None,
        *names,
    ]
    messages += [long_message + name for name in names]
    entries = [
        {"log_id": log_id, "service": "api", "message": text}
        for log_id, text in enumerate(messages)
    ]
    assert dict(
        collect_sorted_rows(
            learn_patterns(table(spark, LOG_ENTRIES_SCHEMA, entries)),
            "template",
            "entries",
        )
    ) == {
        "User <*> opened <*> in <*>": 25,
        "Saved <*>": 3,
        long_message + "<*>": 5,
        **dict.fromkeys(["Cache hit", "Cache miss", "", *names], 1),
    }


def test_few_templates_cover_all_sample_log_entries(spark, sample_dir):
    counts = [
        count
        for (count,) in collect_sorted_rows(log_templates(spark, sample_dir), "entries")
    ]
    totals_sql = "select count(message), count(distinct message) from log_entries where service is not null"
    ((entry_count, distinct_message_count),) = collect_sorted_rows(
        run_sql(totals_sql, sample_dir)
    )
    assert sum(counts) == entry_count and len(counts) < distinct_message_count / 10


def test_client_sketches_are_exact_at_low_cardinality(spark, sample_dir):
    expected_sql = """
        with calls as (select requested_at::date as day, client_id from api_requests where client_id <> '')
        select day as request_day, count(*) as requests, count(distinct client_id) as day_clients,
            (select count(distinct client_id) from calls where day between c.day - 6 and c.day) as week_clients
        from calls c group by day"""
    assert_same_table(
        approx_active_clients(spark, sample_dir), run_sql(expected_sql, sample_dir)
    )


def test_return_quantiles_are_within_rank_error_tolerance(spark, sample_dir):
    returns_sql = f"""
        with {CURRENT_CANDLES}
        select interval_code, close_price / open_price - 1 from candles where open_price > 0 and close_price > 0"""
    sorted_returns = defaultdict(list)
    for code, candle_return in collect_sorted_rows(run_sql(returns_sql, sample_dir)):
        sorted_returns[code].append(candle_return)
    actual = collect_sorted_rows(return_quantiles(spark, sample_dir))
    expected = [
        (code, percentile, len(sorted_returns[code]))
        for code in sorted_returns
        for percentile in (1, 5, 50, 95, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for code, percentile, count, estimate in actual:
        min_rank = max(math.floor(count * (percentile - 0.1) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.1) / 100 + 1), count)
        assert (
            sorted_returns[code][min_rank - 1]
            <= estimate
            <= sorted_returns[code][max_rank - 1]
        )
