"""Command-line interface: ``python -m candleworks <command> --help``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas
from candleworks.functions.names import DEFAULT_PREFIX, RESULT_PREFIX
from candleworks.jobs.candle_table import CandleTable
from candleworks.jobs.polling import poll_once
from candleworks.jobs.publishing import publish_messages
from candleworks.jobs.screening import screen_subscriptions
from candleworks.operators import records
from candleworks.operators.analyses import ANALYSES, SIMPLE, Analysis
from candleworks.operators.averages import DEFAULT_WINDOW_SIZE
from candleworks.plans.catalog import all_queries
from candleworks.session import build_session
from candleworks.sources import results
from candleworks.sources.exchange import CANDLE_ENDPOINT, Endpoint, HttpExchange
from candleworks.sources.outputs import save
from candleworks.sources.tables import read_table, stream_files, stream_ordered_batches
from candleworks.sources.topics import BROKER_SCHEME, open_topics
from candleworks.streaming.candles import (
    CandleChangeCaptureJob,
    CandleFinalizationJob,
    IndicatorJob,
)
from candleworks.streaming.clients import RateLimitJob, SubscriberSessionJob
from candleworks.streaming.deadlines import DeadlineJob
from candleworks.streaming.ingest import (
    CandleIngestJob,
    SubscriptionIngestJob,
    feed_to_rsi,
)
from candleworks.streaming.logs import ErrorAlertJob, LogIngestJob
from candleworks.streaming.service import FeedServiceJob, MultiConsumerTailJob
from candleworks.streaming.topic_jobs import (
    CustomTopicAnalysisJob,
    SubscriberFanOutJob,
    TopicAnalysisJob,
    TopicTailJob,
)
from candleworks.streaming.trades import (
    TradeCandleJob,
    SlidingAverageJob,
    TradeRangeCheckJob,
)

Arguments = argparse.Namespace

_TOPICS_HELP = "kafka://host:port, a topic folder, or an archive *.parquet to read"
_TOPIC_SINK_SCHEME = "topics:"
_SINK_HELP = "where all results go: a Parquet folder, kafka://host:port, topics:<folder> or console"

# Job name -> (job class, streaming input tables, static input tables).
LIVE_JOBS = {
    job[0].name: job
    for job in (
        (CandleFinalizationJob, ["candle_revisions"], []),
        (IndicatorJob, ["candle_revisions"], []),
        (CandleChangeCaptureJob, ["candle_revisions"], []),
        (TradeCandleJob, ["trade_ticks"], []),
        (SlidingAverageJob, ["trade_ticks"], []),
        (TradeRangeCheckJob, ["trade_ticks", "candle_revisions"], []),
        (RateLimitJob, ["api_requests"], []),
        (SubscriberSessionJob, ["subscriber_events"], []),
        (
            SubscriberFanOutJob,
            ["topic_records"],
            ["stream_commands", "subscriber_events"],
        ),
        (ErrorAlertJob, ["log_entries"], []),
    )
}


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in query over a folder of input tables."""
    query = all_queries()[arguments.name]
    writes_output = "out_dir" in inspect.signature(query).parameters
    return query(
        spark,
        arguments.data_dir,
        **({"out_dir": arguments.job_dir} if writes_output else {}),
    )


def poll(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Poll the exchange once for every subscribed series and land the raw responses."""
    subscriptions = spark.read.schema(schemas.SUBSCRIPTIONS_SCHEMA).parquet(
        arguments.subscriptions
    )
    commands = arguments.commands and spark.read.schema(
        schemas.STREAM_COMMANDS_SCHEMA
    ).parquet(arguments.commands)
    template = (
        arguments.url
        if "{symbol}" in arguments.url
        else arguments.url + CANDLE_ENDPOINT
    )
    exchange = HttpExchange(
        Endpoint(template, attempts=arguments.attempts), arguments.tasks
    )
    landed = poll_once(
        subscriptions,
        exchange,
        arguments.destination,
        commands,
        arguments.only_due,
        arguments.prefix,
    )
    return landed.groupBy("http_status").count()


def probe(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Start the subscriptions confirmed by an exchange response, and count the rejected ones by reason."""
    requested = spark.read.schema(schemas.SUBSCRIPTIONS_SCHEMA).parquet(
        arguments.subscriptions
    )
    responses = spark.read.schema(schemas.FEED_RESPONSES_SCHEMA).parquet(
        arguments.source, recursiveFileLookup=True
    )
    _, rejected = screen_subscriptions(
        requested, responses, arguments.job_dir, arguments.prefix
    )
    return rejected.groupBy("outcome").count()


def feed(spark: SparkSession, arguments: Arguments) -> None:
    """Publish and deliver landed responses while consuming the command and subscriber event streams."""
    table_names = ("feed_responses", "stream_commands", "subscriber_events")
    job = FeedServiceJob(
        spark,
        arguments.job_dir,
        open_topics(spark, arguments.destination),
        arguments.prefix,
    )
    job.run(
        *(
            stream_ordered_batches(spark, arguments.data_dir, name)
            for name in table_names
        ),
        every=arguments.every,
    )


def ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Publish candles from landed responses to one topic per series."""
    sources = [stream_files(spark, arguments.source, schemas.FEED_RESPONSES_SCHEMA)]
    if arguments.subscriptions:
        sources.append(
            spark.read.schema(schemas.SUBSCRIPTIONS_SCHEMA).parquet(
                arguments.subscriptions
            )
        )
    job_type = SubscriptionIngestJob if arguments.subscriptions else CandleIngestJob
    job = job_type(
        spark,
        arguments.job_dir,
        open_topics(spark, arguments.destination),
        arguments.prefix,
    )
    job.run(*sources, every=arguments.every)


def analyse(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming analysis of candle topics, named <name>-<type> if built-in or <name> if custom."""
    sink = _create_result_sink(
        spark, arguments.sink, arguments.name if arguments.function else arguments.type
    )
    if arguments.function:
        job = CustomTopicAnalysisJob(
            spark, arguments.job_dir, arguments.name, arguments.function, sink
        )
    else:
        job = TopicAnalysisJob(
            spark,
            arguments.job_dir,
            arguments.name,
            sink,
            arguments.type,
            arguments.window_size,
        )
    source = open_topics(spark, arguments.source).stream(arguments.topics)
    if not arguments.topics:
        # Exclude result topics to avoid a feedback loop when the source and sink share a topic store.
        source = source.where(~source["topic"].startswith(f"{RESULT_PREFIX}-"))
    job.run(source, every=arguments.every)


def rsi_path(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the pipeline from landed responses through candle topics to relative strength index (RSI) topics."""
    responses = stream_files(spark, arguments.source, schemas.FEED_RESPONSES_SCHEMA)
    return feed_to_rsi(responses, arguments.job_dir, arguments.prefix)


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish a table of free-form JSON messages to their target topics."""
    messages = spark.read.schema(schemas.OUTBOUND_MESSAGES_SCHEMA).parquet(
        arguments.source
    )
    topics = open_topics(spark, arguments.destination)
    publish_messages(
        messages, topics, f"{arguments.job_dir}/quarantine", arguments.token
    )


def tail(spark: SparkSession, arguments: Arguments) -> None:
    """Tail topics and emit each record's JSON value as it arrives, or a frame for each attached consumer."""
    sink = (
        results.create_folder_sink(arguments.output)
        if arguments.output
        else results.console_sink
    )
    source = open_topics(spark, arguments.source).stream(
        arguments.topics, arguments.since
    )
    if arguments.consumers:
        events = stream_files(
            spark, arguments.consumers, schemas.SUBSCRIBER_EVENTS_SCHEMA
        )
        MultiConsumerTailJob(spark, arguments.job_dir, sink).run(
            source, events, every=arguments.every
        )
    else:
        TopicTailJob(spark, arguments.job_dir, sink).run(source, every=arguments.every)


def replay(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Replay topics from the beginning in append order."""
    topic_records = open_topics(spark, arguments.source).read(arguments.topics)
    return records.replay(topic_records, arguments.first).orderBy("topic", "replay_no")


def compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Return topic records with superseded candle revisions removed."""
    return records.compact(open_topics(spark, arguments.source).read(arguments.topics))


def live(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job over a folder of input tables, processing files as they arrive."""
    job_type, streaming_tables, static_tables = LIVE_JOBS[arguments.job]
    sources = [
        stream_ordered_batches(spark, arguments.data_dir, name)
        for name in streaming_tables
    ]
    sources += [read_table(spark, arguments.data_dir, name) for name in static_tables]
    options = (
        {"patience_seconds": arguments.patience}
        if issubclass(job_type, DeadlineJob)
        else {}
    )
    job_type(spark, arguments.job_dir, **options).run(*sources, every=arguments.every)


def merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Upsert a batch of candle revisions into the current candle table and return the changes."""
    revisions = spark.read.schema(schemas.CANDLE_REVISIONS_SCHEMA).parquet(
        arguments.source
    )
    return CandleTable(spark, arguments.table).merge(revisions, arguments.load_no)


def write_logs(spark: SparkSession, arguments: Arguments) -> None:
    """Append log entries to the log store, partitioned by service and arrival day."""
    entries = stream_files(spark, arguments.source, schemas.LOG_ENTRIES_SCHEMA)
    LogIngestJob(spark, arguments.job_dir).run(entries, every=arguments.every)


def read_logs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the entries for one service and day from the log store."""
    return (
        LogIngestJob(spark, arguments.job_dir)
        .store.scan(arguments.service, arguments.day)
        .orderBy("line_no")
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candleworks", description="Market candle jobs on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "--job-dir": {
            "required": True,
            "help": "shared folder for the job's progress and outputs",
        },
        "--every": {
            "help": "keep running, with a batch this often, such as '1 minute' (default: catch up and stop)"
        },
        "--prefix": {
            "default": DEFAULT_PREFIX,
            "help": "first part of the topic names",
        },
        "--topics": {
            "nargs": "+",
            "default": (),
            "help": "topics to read (default: all)",
        },
        "--output": {
            "help": "folder to write the result to (default: print its first rows)"
        },
    }

    def command(
        name: str, action: Callable, /, *options: str, **required: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option, help_text in required.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser.add_argument

    command("list", list_queries)

    option = command(
        "query", run_query, "--output", data_dir="folder of the input tables"
    )
    option(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    option(
        "--job-dir",
        help="where a query that writes keeps its outputs (default: a new shared folder)",
    )

    option = command(
        "poll",
        poll,
        "--prefix",
        "--output",
        subscriptions="table of subscriptions",
        url="the exchange's base URL, or a template with {symbol}, {interval} and {limit}",
        destination="folder to land the responses in",
    )
    option(
        "--commands",
        help="command log; the streams that it paused or stopped are not polled",
    )
    option(
        "--only-due",
        action="store_true",
        help="skip the series that were polled less than an interval ago",
    )
    option(
        "--attempts",
        type=_parse_positive_int,
        default=Endpoint.attempts,
        help="calls per series at most",
    )
    option(
        "--tasks",
        type=_parse_positive_int,
        default=HttpExchange.tasks,
        help="tasks that poll at the same time",
    )

    option = command(
        "ingest",
        ingest,
        "--job-dir",
        "--prefix",
        "--every",
        source="landed responses",
        destination=_TOPICS_HELP,
    )
    option(
        "--subscriptions",
        help="table of subscriptions; only their series are published",
    )

    command(
        "probe",
        probe,
        "--job-dir",
        "--prefix",
        "--output",
        subscriptions="their table",
        source="landed responses",
    )

    command(
        "feed",
        feed,
        "--job-dir",
        "--prefix",
        "--every",
        data_dir="folder of the tables",
        destination=_TOPICS_HELP,
    )

    option = command(
        "analyse",
        analyse,
        "--job-dir",
        "--topics",
        "--every",
        name="job name",
        source=_TOPICS_HELP,
        sink=_SINK_HELP,
    )
    option("--type", choices=ANALYSES, default=SIMPLE)
    option(
        "--window-size",
        type=_parse_positive_int,
        default=DEFAULT_WINDOW_SIZE,
        help="candles per moving average",
    )
    option(
        "--function",
        type=_analysis,
        help="your own analysis, as package.module:function, instead of a type",
    )

    command(
        "feed-to-rsi",
        rsi_path,
        "--job-dir",
        "--prefix",
        "--output",
        source="landed responses",
    )

    option = command(
        "publish",
        publish,
        "--job-dir",
        source="table of messages",
        destination=_TOPICS_HELP,
    )
    option("--token", help="names this delivery, so that a folder takes it only once")

    option = command(
        "tail",
        tail,
        "--job-dir",
        "--topics",
        "--every",
        "--output",
        source=_TOPICS_HELP,
    )
    option(
        "--since",
        type=_parse_timestamp,
        help="'now' or an ISO time, UTC unless it has a zone (default: the beginning)",
    )
    option(
        "--consumers",
        help="incoming subscriber events, which attach and detach consumers",
    )

    option = command("replay", replay, "--topics", "--output", source=_TOPICS_HELP)
    option(
        "--first", type=_parse_positive_int, help="only this many records of each topic"
    )

    command("compact", compact, "--topics", "--output", source=_TOPICS_HELP)

    option = command(
        "live", live, "--job-dir", "--every", data_dir="folder of the input tables"
    )
    option("job", choices=LIVE_JOBS)
    option(
        "--patience",
        type=float,
        default=DeadlineJob.patience_seconds,
        help="seconds that a job with deadlines waits beyond them for rows that land out of order",
    )

    option = command(
        "merge",
        merge,
        "--output",
        source="table of candle copies",
        table="folder of the candle table",
    )
    option(
        "--load-no",
        type=_parse_positive_int,
        required=True,
        help="the number of this load",
    )

    command(
        "write-logs", write_logs, "--job-dir", "--every", source="incoming log entries"
    )

    option = command(
        "read-logs",
        read_logs,
        "--job-dir",
        "--output",
        service="the exact service name",
    )
    option("--day", help="yyyyMMdd (default: today in UTC)")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.action is list_queries:
        list_queries()
        return
    spark = spark or build_session(
        f"candleworks-{arguments.command}", dict(arguments.conf)
    )
    result = arguments.action(spark, arguments)
    if result is not None and arguments.output:
        save(result, arguments.output)
    elif result is not None:
        result.show(truncate=False)


def _create_result_sink(
    spark: SparkSession, address: str, analysis_type: str
) -> results.ResultSink:
    if address == "console":
        return results.console_sink
    if address.startswith((BROKER_SCHEME, _TOPIC_SINK_SCHEME)):
        return results.topic_sink(
            open_topics(spark, address.removeprefix(_TOPIC_SINK_SCHEME)), analysis_type
        )
    return results.create_folder_sink(address)


def _analysis(name: str) -> Analysis:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from error


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
