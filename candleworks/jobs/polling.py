"""Poll the exchange for every subscribed series and land the raw responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from candleworks.functions.names import DEFAULT_PREFIX
from candleworks.operators.feed import schedule_next_polls
from candleworks.operators.registry import ACTIVE, registry
from candleworks.operators.subscriptions import first_per_series
from candleworks.schemas import FEED_RESPONSES_SCHEMA
from candleworks.sources.exchange import Exchange
from candleworks.sources.outputs import BatchAppendTable
from candleworks.storage import checkpoint


def poll_once(
    subscriptions: DataFrame,
    exchange: Exchange,
    landing_dir: str,
    commands: DataFrame | None = None,
    only_due: bool = False,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Land and return one raw response per subscribed series, including failures.

    If ``commands`` is given, skip paused and stopped streams. If ``only_due`` is set, skip series whose next
    poll is not yet due, based on their last landed poll. The ingest jobs use ``landing_dir`` as a streaming source.
    """
    landing_table = BatchAppendTable(
        subscriptions.sparkSession, landing_dir, FEED_RESPONSES_SCHEMA
    )
    series_to_poll = first_per_series(subscriptions, prefix)
    if commands is not None:
        series_to_poll = series_to_poll.join(
            registry(commands).where(col("status") != ACTIVE), "stream_id", "left_anti"
        )
    if only_due:
        due = schedule_next_polls(series_to_poll, landing_table.read()).where(
            col("due_at") <= datetime.now(UTC)
        )
        series_to_poll = checkpoint(due.select(*series_to_poll.columns))
    return landing_table.read(
        [
            landing_table.append(
                exchange.answers(series_to_poll).where(isnotnull("poll_id"))
            )
        ]
    )
