"""The command line: one subcommand per job, with the folders it reads and writes as arguments."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import cases
from muletrace.plans import findings, ingest
from muletrace.plans.centrality import store_centrality
from muletrace.plans.dashboard import refresh_dashboard
from muletrace.plans.detection import AsRunDetection, Detection, Network
from muletrace.plans.export import BatchedExport
from muletrace.plans.incremental import IncrementalStore
from muletrace.plans.live_dashboard import LiveDashboard
from muletrace.plans.star_schema import StarSchema, build_from_csv, export_star
from muletrace.queries.catalog import get_all_queries
from muletrace.queries.runs import OUTPUT_DIR_KEY
from muletrace.rules import (
    AS_RUN_RULES,
    SPECIFIED_RULES,
    AsRunRules,
    Rules,
    apply_overrides,
)
from muletrace.session import build_session
from muletrace.sources.schemas import (
    ACCOUNT_NODE_SCHEMA,
    FEED_SCHEMA,
    LONG,
    STRING,
    TRANSACTION_SCHEMA,
)
from muletrace.sources.scratch import clear_scratch, new_scratch_path
from muletrace.sources.tables import publish
from muletrace.streaming import jobs
from muletrace.streaming.runtime import read_feed_stream

Arguments = argparse.Namespace

_STREAMING_JOBS: dict[str, Callable[..., DataFrame]] = {
    "facts": jobs.export_facts,
    "fan-in": jobs.watch_fan_in,
    "cashouts": jobs.watch_cashouts,
    "drains": jobs.watch_drains,
    "volume": jobs.track_volume,
}
_HELP = {
    "source": "folder of delivered CSV files",
    "transactions": "Parquet table of transactions",
    "feed": "Parquet file or folder of newly delivered transactions",
    "output": "folder to write to",
    "star": "folder of the star schema",
    "store": "folder of the tables that are kept current",
    "data": "folder with the five input tables",
    "--nodes": "Parquet table of account_id and community_id (default: find communities by Louvain)",
    "--rules": 'JSON file of limits that differ from the defaults, such as {"cycle": {"min_amount": 1000}}',
    "--output": "folder for the result and the tables that the query stores (default: show the first rows)",
}


def run(spark: SparkSession, args: Arguments) -> None:
    """Clean, load, detect, score and export a delivery of CSV files."""
    build_from_csv(
        spark, args.source, args.output, _read_nodes(spark, args), _load_rules(args)
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Clean a delivery of CSV files and store it as transactions and accounts."""
    ingest.load_clean_csv(
        spark, ingest.clean_delivery(spark, args.source, args.output), args.output
    )


def detect(spark: SparkSession, args: Arguments) -> None:
    """Run the fraud signals and store flags, scores and rings."""
    network = _load_network(spark, args, args.output)
    if args.as_run:
        findings.store_as_run_findings(
            AsRunDetection(network, _load_rules(args, AS_RUN_RULES)), args.output
        )
    else:
        findings.store_findings(Detection(network, _load_rules(args)), args.output)


def star(spark: SparkSession, args: Arguments) -> None:
    """Run the fraud signals and export the star schema."""
    network = _load_network(spark, args)
    export_star(network.tx, network.nodes, args.star, _load_rules(args))


def dim_account(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the account dimension of a star schema."""
    StarSchema(args.star).write_accounts(
        Detection(_load_network(spark, args), _load_rules(args))
    )


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard's report tables from a star schema."""
    refresh_dashboard(spark, StarSchema(args.star), args.output)


def start_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Store transactions with their findings, star schema and reports, for 'update-dashboard'."""
    network = _load_network(spark, args)
    LiveDashboard(args.store, _load_rules(args)).start(network.tx, network.nodes)


def update_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Apply a feed to those tables, and show the figures that moved."""
    figures = LiveDashboard(args.store, _load_rules(args)).apply(
        spark.read.schema(FEED_SCHEMA).parquet(args.feed)
    )
    publish(
        figures.filter("NOT old_value <=> new_value"), f"{args.store}/moved_figures"
    ).show(truncate=False)


def centrality(spark: SparkSession, args: Arguments) -> None:
    """Like 'detect', and also store the PageRank and betweenness of the flagged accounts."""
    store_centrality(
        _load_network(spark, args, args.output), args.output, _load_rules(args)
    )


def case(spark: SparkSession, args: Arguments) -> None:
    """Store all transactions of chosen accounts and rings, with the scores and signals of both ends."""
    detection = Detection(_load_network(spark, args), _load_rules(args))
    accounts = spark.createDataFrame(args.account, STRING).toDF("account_id")
    rings = spark.createDataFrame(args.ring, LONG).toDF("community_id")
    members = cases.case_members(accounts, rings, detection.ring_members)
    found = cases.look_up_cases(
        detection.tx,
        members,
        detection.scores,
        detection.cashout_legs,
        detection.rules.cycle,
    )
    publish(found, f"{args.output}/cases")


def export(spark: SparkSession, args: Arguments) -> None:
    """Export transactions in logged batches."""
    job = BatchedExport(args.output)
    (job.resume if args.resume else job.start)(_read_transactions(spark, args))


def seed(spark: SparkSession, args: Arguments) -> None:
    """Start the tables that 'update' keeps current."""
    IncrementalStore(args.store).seed(_load_network(spark, args), _load_rules(args))


def update(spark: SparkSession, args: Arguments) -> None:
    """Merge a feed into the stored transactions, accounts, facts, statistics and scores."""
    IncrementalStore(args.store).update(
        spark.read.schema(FEED_SCHEMA).parquet(args.feed), _load_rules(args)
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Let a streaming job catch up with the feed."""
    _STREAMING_JOBS[args.job](read_feed_stream(spark, args.feed), args.output)


def stream_bursts(spark: SparkSession, args: Arguments) -> None:
    """Alert on bursts of payments in the feed, judged against stored transactions."""
    jobs.watch_bursts(
        read_feed_stream(spark, args.feed), args.output, _read_transactions(spark, args)
    )


def stream_associates(spark: SparkSession, args: Arguments) -> None:
    """Alert on accounts in the feed that deal with those flagged in stored transactions."""
    flagged = Detection(_load_network(spark, args), _load_rules(args)).first_pass
    jobs.watch_associates(read_feed_stream(spark, args.feed), args.output, flagged)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a data folder."""
    job = get_all_queries()[args.name]
    if args.output:
        spark.conf.set(OUTPUT_DIR_KEY, args.output)
        publish(job(spark, args.data), f"{args.output}/results/{args.name}")
    else:
        job(spark, args.data).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands; each is named and described by the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="muletrace", description="Fraud analytics for payment networks."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[..., None], *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, allowed in choices.items():
            subparser.add_argument(
                name, choices=allowed, metavar=name, help=f"one of {', '.join(allowed)}"
            )
        for name in paths:
            subparser.add_argument(name, help=_HELP[name])
        return subparser

    add(run, "source", "output", "--nodes", "--rules")
    add(load, "source", "output")
    detection = add(detect, "transactions", "output", "--nodes", "--rules")
    detection.add_argument(
        "--as-run", action="store_true", help="use the fixed-threshold rules"
    )
    add(star, "transactions", "star", "--nodes", "--rules")
    add(dim_account, "transactions", "star", "--nodes", "--rules")
    add(dashboard, "star", "output")
    add(start_dashboard, "transactions", "store", "--nodes", "--rules")
    add(update_dashboard, "feed", "store", "--rules")
    add(centrality, "transactions", "output", "--nodes", "--rules")
    lookup = add(case, "transactions", "output", "--nodes", "--rules")
    lookup.add_argument(
        "--account", nargs="+", default=[], metavar="ID", help="accounts to look up"
    )
    lookup.add_argument(
        "--ring",
        nargs="+",
        default=[],
        type=int,
        metavar="ID",
        help="rings, by community_id",
    )
    exporter = add(export, "transactions", "output")
    exporter.add_argument(
        "--resume", action="store_true", help="continue after the last logged batch"
    )
    add(seed, "transactions", "store", "--nodes", "--rules")
    add(update, "feed", "store", "--rules")
    add(stream, "feed", "output", job=list(_STREAMING_JOBS))
    add(stream_bursts, "feed", "transactions", "output")
    add(stream_associates, "feed", "transactions", "output", "--nodes", "--rules")
    ready_made = add(query, "data", "--output", name=list(get_all_queries()))
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name}: {job.__doc__}" for name, job in get_all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, then remove its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("muletrace").setLevel(logging.INFO)
    spark = build_session()
    try:
        args.command(spark, args)
    finally:
        clear_scratch(spark)


def _read_transactions(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(args.transactions)


def _read_nodes(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        spark.read.schema(ACCOUNT_NODE_SCHEMA).parquet(args.nodes)
        if args.nodes
        else None
    )


def _load_rules(
    args: Arguments, defaults: Rules | AsRunRules = SPECIFIED_RULES
) -> Rules | AsRunRules:
    return (
        apply_overrides(
            defaults, json.loads(Path(args.rules).read_text(encoding="utf-8"))
        )
        if args.rules
        else defaults
    )


def _load_network(
    spark: SparkSession, args: Arguments, findings_folder: str | None = None
) -> Network:
    tx = _read_transactions(spark, args)
    nodes = _read_nodes(spark, args)
    if nodes is None:
        nodes = findings.store_communities(
            tx, findings_folder or new_scratch_path(spark, "findings")
        )
    return Network(tx, nodes)
