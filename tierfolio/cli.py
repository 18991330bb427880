"""Ingest and curate market data, build risk-tiered portfolios and report on them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierfolio.operators import investors, quality, reports
from tierfolio.plans import curate, history, nightly, reference_data, refresh
from tierfolio.plans.lake import Lake
from tierfolio.plans.price_store import PriceStore
from tierfolio.plans.reporting import DataError, log
from tierfolio.queries.listing import all_queries
from tierfolio.runtime import build_session, new_scratch_path
from tierfolio.sources.deliveries import scan_landing_folder
from tierfolio.sources.schemas import RAW_TABLES
from tierfolio.sources.tables import read_table, stream_table
from tierfolio.streaming.feed_quality import FeedMonitor
from tierfolio.streaming.investor_tiers import InvestorIntake
from tierfolio.streaming.latest_bars import LatestBars
from tierfolio.streaming.nightly_ingest import NightlyIngest
from tierfolio.streaming.price_upsert import start_price_upsert

# Maps each report name to its operator, followed by the published tables it reads.
REPORTS = {
    "top-gainers": (reports.top_gainers, "fact_stock_screener"),
    "top-losers": (reports.top_losers, "fact_stock_screener"),
    "sectors": (reports.sector_risk_return, "fact_stock_screener"),
    "screener-coverage": (quality.screener_coverage, "fact_stock_screener"),
    "latest-prices": (reports.latest_prices, "fact_prices", "dim_security"),
    "rows-per-year": (quality.rows_per_year, "fact_prices"),
    "allocation": (reports.tier_allocation, "fact_tier_weights"),
    "growth": (reports.growth_vs_benchmark, "fact_backtest"),
    "drawdown": (reports.drawdown_vs_benchmark, "fact_backtest"),
    "kpis": (reports.tier_kpis, "fact_backtest"),
    "model": (lambda df: df.orderBy("section", "subject"), "model_run_report"),
    "orphans": (
        investors.weight_rows_per_investor,
        "dim_user_profile",
        "fact_tier_weights",
    ),
}
STREAMS = ("ingest", "prices", "board", "quality", "investors")

ARGUMENTS = {
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "a name from `list`",
    },
    "report": {"choices": REPORTS},
    "stream": {"choices": STREAMS},
    "--lake": {
        "required": True,
        "help": "folder of the raw, curated, result and rejected data",
    },
    "--database": {
        "default": "tierfolio",
        "help": "catalog database of the lake's tables",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--landing": {
        "required": True,
        "help": "folder of deliveries in <kind>/<yyyy-MM-dd>/",
    },
    "--tree": {"required": True, "help": "folder tree of <symbol>.us.txt files"},
    "--staging": {
        "required": True,
        "help": "folder of Parquet loads in ingestion_date=<day>/",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day of the load",
    },
    "--table": {
        "default": "raw_history",
        "choices": ("raw_history", "raw_benchmark", "raw_asset_class"),
    },
    "--tier": {
        "default": reports.DEFAULT_TIER,
        "help": "tier name for the reports on one tier",
    },
    "--every": {"help": "keep running, at an interval such as '1 minute'"},
    "--members-by-day": {
        "action": "store_true",
        "help": "ingest a run by its own day's members",
    },
    "--purge-labels": {
        "action": "store_true",
        "help": "train only on labels known at the time",
    },
    "--execution-lag": {
        "type": int,
        "default": 0,
        "help": "days between decision and trade",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; else its top is printed"
    },
}


def command(*arguments: str):
    """Mark a method of `Commands` as a subcommand that takes the named `ARGUMENTS`."""

    def decorator(method):
        method.arguments = (
            (*arguments, "--database") if "--lake" in arguments else arguments
        )
        return method

    return decorator


@dataclass
class Commands:
    """CLI subcommands. Each returns a DataFrame to display or write, or None."""

    options: argparse.Namespace

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session(
            conf=dict(setting.split("=", 1) for setting in self.options.conf)
        )

    @cached_property
    def _lake(self) -> Lake:
        return Lake.under(self._spark, self.options.lake, self.options.database)

    def _input(self, table: str) -> DataFrame:
        return read_table(self._spark, self.options.data, table)

    @command()
    def list(self) -> None:
        """List the predefined queries."""
        for name, query in all_queries().items():
            print(f"{name:27} {query.__doc__}")

    @command("query", "--data", "--output")
    def query(self) -> DataFrame:
        """Run a predefined query on a folder of input tables."""
        return all_queries()[self.options.query](self._spark, self.options.data)

    @command("--lake", "--data")
    def import_raw(self) -> DataFrame:
        """Copy the seven raw tables into a lake and register them in the catalog."""
        refresh.import_raw_tables(
            self._lake.raw, {name: self._input(name) for name in RAW_TABLES}
        )
        return refresh.register_raw_tables(self._lake.raw)

    @command("--lake", "--landing")
    def land_sources(self) -> DataFrame:
        """Ingest constituent pages, fundamentals and factor archives from the landing folder."""
        deliveries_df = scan_landing_folder(self._spark, self.options.landing)
        return reference_data.land_reference_sources(self._lake.raw, deliveries_df)

    @command("--lake", "--landing")
    def land_archives(self) -> DataFrame:
        """Ingest constituent price history from bulk archives in the landing folder."""
        raw = self._lake.raw
        deliveries_df = scan_landing_folder(self._spark, self.options.landing)
        landed_df = history.land_price_archives(
            raw, deliveries_df, raw.newest("raw_constituents")
        )
        return quality.profile_loads(landed_df)

    @command("--lake", "--tree", "--date")
    def land_tree(self) -> DataFrame:
        """Ingest constituent price history from a directory tree of per-symbol files."""
        raw = self._lake.raw
        scratch_dir = new_scratch_path(self._spark)
        history.build_baseline(
            self.options.tree, raw.newest("raw_constituents"), scratch_dir
        )
        partition_path = f"{scratch_dir}/staging/ingestion_date={self.options.date}"
        history.convert_to_parquet(self._spark, f"{scratch_dir}/bars", partition_path)
        return history.promote_staged(raw, f"{scratch_dir}/staging")

    @command("--lake", "--data")
    def land_benchmark(self) -> DataFrame:
        """Ingest benchmark price history from the provider's feed responses."""
        landed_df = history.land_benchmark_history(
            self._lake.raw, self._input("feed_bars")
        )
        return quality.profile_loads(landed_df)

    @command("--lake", "--staging", "--table")
    def promote(self) -> DataFrame:
        """Validate staged Parquet loads of price bars and copy them to the raw zone."""
        return history.promote_staged(
            self._lake.raw, self.options.staging, self.options.table
        )

    @command("--lake")
    def curate(self) -> DataFrame:
        """Rebuild the eight curated tables from the raw zone."""
        return quality.compute_table_sizes(curate.build_star_schema(self._lake))

    @command("--lake", "--data")
    def nightly(self) -> DataFrame:
        """Ingest new bars, update prices and republish the screener."""
        return reports.top_gainers(
            nightly.run_nightly_cycle(self._lake, self._input("feed_bars"))
        )

    @command("--lake", "--data", "--purge-labels", "--execution-lag")
    def model(self) -> DataFrame:
        """Forecast, optimize, backtest, score investors and publish the four result tables."""
        options = self.options
        questionnaires_df = self._input("questionnaires")
        tables = refresh.run_model_on_curated_data(
            self._lake, questionnaires_df, options.purge_labels, options.execution_lag
        )
        return tables["fact_metrics"].orderBy("sort_key")

    @command("--lake", "--data")
    def refresh(self) -> DataFrame:
        """Ingest all sources, rebuild the curated tables and run the model."""
        sources = ("landed_files", "feed_bars", "raw_constituents", "questionnaires")
        return refresh.full_refresh(self._lake, *map(self._input, sources))

    @command("report", "--lake", "--tier", "--output")
    def report(self) -> DataFrame:
        """Compute a dashboard dataset or a data quality check from the published tables."""
        operator, *tables = REPORTS[self.options.report]
        accepts_tier = "tier_name" in inspect.signature(operator).parameters
        kwargs = {"tier_name": self.options.tier} if accepts_tier else {}
        return operator(*map(self._lake.published, tables), **kwargs)

    @command("stream", "--lake", "--data", "--every", "--members-by-day")
    def stream(self) -> DataFrame:
        """Run a streaming job on new files in its input table."""
        spark = self._spark
        name = self.options.stream
        trigger_interval = self.options.every
        stream_dir = f"{self.options.lake}/streams/{name}"
        table = {"ingest": "feed_bars", "investors": "questionnaires"}.get(
            name, "raw_nightly"
        )
        df = stream_table(spark, self.options.data, table)
        if name == "ingest":
            ingest = NightlyIngest(
                self._lake.raw, stream_dir, self.options.members_by_day
            )
            ingest.start(df, trigger_interval).awaitTermination()
            return ingest.run_log()
        if name == "prices":
            store = PriceStore(self._lake.curated)
            history_df = self._lake.raw.read("raw_history")
            start_price_upsert(
                store, history_df, df, stream_dir, trigger_interval
            ).awaitTermination()
            return quality.rows_per_year(store.read())
        if name == "investors":
            intake = InvestorIntake(spark, stream_dir)
            intake.start(df, trigger_interval).awaitTermination()
            return intake.tier_moves()
        job = (
            LatestBars(spark, stream_dir)
            if name == "board"
            else FeedMonitor(spark, stream_dir)
        )
        job.start(df, trigger_interval).awaitTermination()
        return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierfolio", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "arguments"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(run=method, output=None)
            for argument in method.arguments:
                subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = options.run(Commands(options))
    except (DataError, FileNotFoundError) as exc:
        sys.exit(f"tierfolio: {exc}")
    if options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(30, truncate=40)
