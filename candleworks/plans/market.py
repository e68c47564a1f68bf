"""Market-wide dashboard and risk queries over the latest revision of each candle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candleworks.operators import backtest, correlation, market
from candleworks.plans.candles import latest_revision


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) at each one-minute candle, resetting each UTC day."""
    return market.daily_vwap(latest_revision(spark, data_dir))


def multi_interval_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each one-minute candle to the latest completed hourly candle for the same symbol."""
    joined = market.asof_join_intervals(latest_revision(spark, data_dir), "1m", "1h")
    hourly_columns = {
        "hour_open_time": col("partner.open_time"),
        "hour_close": col("partner.close_price"),
    }
    return joined.withColumns(hourly_columns).drop("partner")


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last price, plus the range, volume and price change over its last 24 hours."""
    return market.build_snapshot(latest_revision(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    return market.rank_top_movers(latest_revision(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times."""
    return market.max_drawdown(latest_revision(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from one-minute returns."""
    return market.daily_volatility(latest_revision(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of candle returns per interval, across all symbols."""
    return market.return_quantiles(latest_revision(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five peers by correlation of hourly returns."""
    return correlation.find_top_correlated_peers(
        market.log_returns(latest_revision(spark, data_dir), "1h")
    )


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols linked by hourly return correlations of at least 0.8."""
    return correlation.find_correlated_groups(
        market.log_returns(latest_revision(spark, data_dir), "1h")
    )


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying 20-candle highs and selling 10-candle lows; return each trade with the capital net of fees."""
    return backtest.backtest_breakout(latest_revision(spark, data_dir))
