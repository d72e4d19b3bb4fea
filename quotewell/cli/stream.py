"""The `stream` command, which runs a streaming job with the given source, destination and trigger."""

import argparse
import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotewell.cli import databases, values
from quotewell.functions.times import POLL_INTERVAL
from quotewell.plans.messages import TOPIC
from quotewell.schemas import (
    MESSAGES_SCHEMA,
    PRICES_SCHEMA,
    REQUESTS_SCHEMA,
    SNAPSHOTS_SCHEMA,
    column_names,
)
from quotewell.session import build_session
from quotewell.sources import kafka
from quotewell.sources.json_lines import stream_records
from quotewell.sources.tables import read_folder, read_price_folder, stream_folder
from quotewell.streaming.alerts import MoveAlerts
from quotewell.streaming.collector import Collector
from quotewell.streaming.ingest import Ingest, apply_starting_offsets
from quotewell.streaming.job import AVAILABLE_NOW, StreamJob, Trigger
from quotewell.streaming.live import LiveAnalysis, LiveChart
from quotewell.streaming.oversight import BatchPreviews, DailyReports
from quotewell.streaming.requests import NextQuotes, union_requests_and_prices
from quotewell.streaming.scoring import DirectionScores
from quotewell.streaming.windows import (
    Candles,
    FeedSpells,
    IngestHealth,
    SlidingAverage,
)


def add_arguments(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job_class: type[StreamJob], open_source: Callable, source_help: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job_class).splitlines()[0]
        )
        job_parser.set_defaults(
            command=_run_stream, job_class=job_class, open_source=open_source
        )
        job_parser.add_argument("--source", required=True, help=source_help)
        job_parser.add_argument(
            "--destination",
            required=True,
            metavar="FOLDER",
            help="where the job keeps its tables",
        )
        job_parser.add_argument(
            "--progress",
            metavar="FOLDER",
            help="where it saves its progress; by default beside them",
        )
        job_parser.add_argument(
            "--trigger",
            type=_parse_trigger,
            default=POLL_INTERVAL,
            help=f"a duration, or {AVAILABLE_NOW}",
        )
        return job_parser

    def add_message_job(
        name: str, job_class: type[StreamJob]
    ) -> argparse.ArgumentParser:
        job_parser = add_job(
            name,
            job_class,
            _read_message_stream,
            "a folder of messages, or with --from-kafka a topic",
        )
        job_parser.add_argument("--from-kafka", metavar="SERVERS")
        job_parser.add_argument(
            "--start", choices=["earliest", "latest"], default="earliest"
        )
        return job_parser

    collector_parser = add_job(
        "collector",
        Collector,
        _read_snapshot_stream,
        "a folder in which snapshots land",
    )
    collector_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    collector_parser.add_argument("--topic", default=TOPIC)
    collector_parser.add_argument(
        "--to-kafka", metavar="SERVERS", help="also send the messages to these brokers"
    )

    ingest_parser = add_message_job("ingest", Ingest)
    databases.add_arguments(ingest_parser, "also append new prices to this database")
    daily_parser = add_message_job("daily-reports", DailyReports)
    for job_parser in (ingest_parser, daily_parser):
        job_parser.add_argument(
            "--table",
            metavar="FOLDER",
            help="keep the prices here, where batch jobs can read them",
        )
    add_message_job("previews", BatchPreviews)

    live_parsers = [
        add_message_job("analysis", LiveAnalysis),
        add_message_job("chart", LiveChart),
    ]
    add_message_job("candles", Candles)
    add_message_job("spells", FeedSpells)
    add_message_job("health", IngestHealth)

    add_job("average", SlidingAverage, _read_price_stream, "a folder of prices")
    add_job("alerts", MoveAlerts, _read_price_stream, "a folder of prices")
    next_quotes_parser = add_job(
        "next-quotes", NextQuotes, _read_request_and_price_stream, "a folder of prices"
    )
    next_quotes_parser.add_argument("--requests", required=True, metavar="FOLDER")
    scores_parser = add_job(
        "scores", DirectionScores, _read_price_stream, "a folder of prices"
    )
    scores_parser.add_argument(
        "--model", dest="model_path", required=True, metavar="FOLDER"
    )

    for job_parser in (ingest_parser, daily_parser, *live_parsers, scores_parser):
        job_parser.add_argument(
            "--history", metavar="FOLDER", help="stored prices to start from"
        )


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    options.progress = options.progress or f"{options.destination}/progress"
    job = options.job_class(
        spark, options.destination, **_build_job_arguments(spark, options)
    )
    job.start(
        options.open_source(spark, options), options.progress, options.trigger
    ).awaitTermination()


def _build_job_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    option_values = vars(options)
    job_kwargs = {
        name: option_values[name]
        for name in ("topic", "table", "model_path")
        if name in option_values
    }
    if path := option_values.get("history"):
        job_kwargs["history"] = read_price_folder(spark, path)
        if options.job_class is not LiveAnalysis:
            job_kwargs["history"] = job_kwargs["history"].select(
                *column_names(PRICES_SCHEMA)
            )
    if servers := option_values.get("to_kafka"):
        job_kwargs["forward"] = partial(kafka.send, servers=servers)
    if option_values.get("database"):
        database = databases.connect(spark, options)
        database.create_table()
        job_kwargs["forward"] = database.append
    return job_kwargs


def _parse_trigger(text: str) -> Trigger:
    return AVAILABLE_NOW if text == AVAILABLE_NOW else values.duration(text)


def _read_snapshot_stream(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    reader = stream_records if options.format == "json" else stream_folder
    return reader(spark, options.source, SNAPSHOTS_SCHEMA)


def _read_message_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.from_kafka:
        return kafka.stream_topic(
            spark, options.from_kafka, options.source, options.start
        )
    stream, backlog = (
        reader(spark, options.source, MESSAGES_SCHEMA)
        for reader in (stream_folder, read_folder)
    )
    return apply_starting_offsets(stream, backlog, options.start, options.progress)


def _read_price_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return stream_folder(spark, options.source, PRICES_SCHEMA)


def _read_request_and_price_stream(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return union_requests_and_prices(
        stream_folder(spark, options.requests, REQUESTS_SCHEMA),
        _read_price_stream(spark, options),
    )
