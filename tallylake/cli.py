"""The command line: run a job on a lake, or one of the ready-made queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from tallylake.plans.bronze import inventory_topic, run_bronze
from tallylake.plans.compaction import FILE_BYTES, run_compaction
from tallylake.plans.gold import run_forecast_gold, run_gold, run_monthly_gold
from tallylake.plans.raw import run_raw_landing
from tallylake.plans.refresh import RefreshRun
from tallylake.plans.run_reports import counts
from tallylake.plans.silver import (
    merge_inventory,
    get_inventory_definition,
    run_conform,
    run_conform_from_raw,
    run_silver,
)
from tallylake.queries.catalog import QUERIES
from tallylake.session import build_session
from tallylake.sources.lake import Lake, TenantLake
from tallylake.sources.registry import Registry
from tallylake.sources.tables import read_table
from tallylake.sources.topics import ArchivedTopics, KafkaTopics, Topics
from tallylake.streaming import ingest, stock

_RETRY_PAUSE_SECONDS = 120

_LIVE_TABLES = {
    "positions": stock.latest_positions,
    "regional_summary": stock.live_regional_summary,
    "stockout_alerts": stock.live_stockout_alerts,
    "feed_windows": ingest.feed_windows,
}


def _run_refresh(
    lake: Lake, run_time: datetime, topics: Topics, registry: Registry
) -> dict:
    return RefreshRun(
        run_time, topics, registry, retry_pause_seconds=_RETRY_PAUSE_SECONDS
    ).run(lake)


def _run_merge(
    lake: Lake, run_time: datetime, topics: Topics, registry: Registry
) -> dict:
    def merge_and_count_actions(tenant: TenantLake) -> dict[str, int]:
        merged_df = merge_inventory(
            tenant, run_time, topics, get_inventory_definition(tenant, registry)
        )
        return dict(counts(merged_df, "action"))

    return lake.each(merge_and_count_actions)


def _run_conform(
    lake: Lake, run_time: datetime, topics: Topics, registry: Registry
) -> dict:
    tables = run_conform(lake, run_time, topics, registry)
    return {
        f"{table.tenant}.{table.definition.name}": table.rows_written
        for table in tables
    }


def _run_conform_raw(lake: Lake, run_time: datetime, registry: Registry) -> dict:
    tables = run_conform_from_raw(lake, run_time, registry)
    return {
        f"{table.tenant}.{table.definition.name}": table.rows_written
        for table in tables
    }


def _run_incremental_ingest(lake: Lake, topics: Topics) -> dict:
    return lake.each(
        lambda tenant: ingest.landing_stream(tenant, topics).catch_up().count()
    )


def _update_live_table(lake: Lake, topics: Topics, table: str) -> dict:
    def process_new_messages(tenant: TenantLake) -> int:
        messages = topics.stream([inventory_topic(tenant)])
        return (
            _LIVE_TABLES[table](messages, f"{tenant.folder('streams')}/{table}")
            .catch_up()
            .count()
        )

    return lake.each(process_new_messages)


# Command -> (job function, help text). The function's signature determines the command's options.
_JOBS = {
    "refresh": (
        _run_refresh,
        "run Bronze, Silver and Gold; the same run time resumes the run",
    ),
    "bronze": (run_bronze, "land the inventory topics"),
    "silver": (run_silver, "rebuild the inventory snapshot from Bronze"),
    "gold": (run_gold, "publish the views from the newest snapshot"),
    "gold-forecast": (
        run_forecast_gold,
        "publish the views under a month's demand forecast",
    ),
    "gold-months": (
        run_monthly_gold,
        "publish the views of closed months as they were known at their end",
    ),
    "compact": (run_compaction, "write a compact copy of Bronze for Silver to read"),
    "merge": (_run_merge, "merge the inventory topics into the newest snapshot"),
    "conform": (_run_conform, "build a typed table for every declared object"),
    "conform-raw": (
        _run_conform_raw,
        "build the same tables from the raw layer, without any topic",
    ),
    "raw": (
        run_raw_landing,
        "land every message untouched and quarantine the unusable ones",
    ),
    "land-new": (
        _run_incremental_ingest,
        "land only the inventory messages that came since the last call",
    ),
    "live": (
        _update_live_table,
        "bring a streamed table up to date with the messages that came since the last call",
    ),
}


def _passthrough_options() -> dict[str, dict]:
    """Return the argparse settings for options passed unchanged to the job parameter of the same name."""
    return {
        "table": {"required": True, "choices": _LIVE_TABLES},
        "run_time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "default: now",
        },
        "period": {"required": True, "help": "the month, as yyyy-MM"},
        "periods": {"required": True, "nargs": "+", "help": "the months, as yyyy-MM"},
        "file_bytes": {
            "type": int,
            "default": FILE_BYTES,
            "help": "the size that files should have",
        },
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, help_text) in _JOBS.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_params = signature(job).parameters
        job_parser.add_argument("--lake", required=True, help="root folder of the lake")
        job_parser.add_argument("--tenants", required=True, nargs="+")
        for option, settings in _passthrough_options().items():
            if option in job_params:
                job_parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        if "topics" in job_params:
            source_group = job_parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--kafka", help="bootstrap servers of the broker")
            source_group.add_argument(
                "--messages", help="Parquet file or folder of archived messages"
            )
        if "registry" in job_params:
            job_parser.add_argument(
                "--registry",
                required=True,
                help="folder with object_fields and source_mappings",
            )
    subparsers.add_parser("list", help="list the ready-made queries")
    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> dict:
    job, _ = _JOBS[args.command]
    job_params = signature(job).parameters
    job_kwargs = {
        name: getattr(args, name)
        for name in _passthrough_options()
        if name in job_params
    }
    if "topics" in job_params:
        bootstrap_servers = args.kafka
        job_kwargs["topics"] = (
            KafkaTopics(spark, bootstrap_servers)
            if bootstrap_servers
            else ArchivedTopics(spark, args.messages)
        )
    if "registry" in job_params:
        tables = (
            read_table(spark, args.registry, name)
            for name in ("object_fields", "source_mappings")
        )
        job_kwargs["registry"] = Registry.load(*tables)
    return job(Lake(spark, args.lake, args.tenants), **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:26}{query.__doc__.splitlines()[0]}")
    elif args.command == "query":
        result_df = QUERIES[args.name](build_session(), args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)
    else:
        print(json.dumps(_run_job(build_session(), args), default=asdict, indent=2))
