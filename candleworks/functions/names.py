"""Stream ids, which are also topic names: ``<prefix>-<lower-case symbol>-<interval code>``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, nullif, regexp_extract, upper

from candleworks.functions.intervals import INTERVAL_CODES

DEFAULT_PREFIX = "venue"
RESULT_PREFIX = "analysis"


def stream_id(
    symbol: Column | str = "symbol",
    code: Column | str = "interval_code",
    prefix: str = DEFAULT_PREFIX,
) -> Column:
    """Build the stream id for a series. The interval code keeps its case because ``1m`` and ``1M`` differ."""
    return concat(lit(f"{prefix}-"), lower(symbol), lit("-"), code)


def parse_series_topic(
    topic: Column | str = "topic", prefix: str = DEFAULT_PREFIX
) -> dict[str, Column]:
    """Extract ``symbol`` and ``interval_code`` from a topic name. Both are null unless it is a valid stream id."""
    pattern = rf"\A{re.escape(prefix)}-([^-]+)-({'|'.join(INTERVAL_CODES)})\z"
    symbol, code = (
        nullif(regexp_extract(topic, pattern, group), lit("")) for group in (1, 2)
    )
    return {"symbol": upper(symbol), "interval_code": code}


def result_topic(analysis_type: str, topic: Column | str = "topic") -> Column:
    """Build the output topic name for an analysis of ``topic``."""
    return concat(lit(f"{RESULT_PREFIX}-{analysis_type}-"), topic)
