"""The command line: ``python -m tendertrace <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tendertrace.config import Config, ConfigError, load_config
from tendertrace.jobs.build import EVENT_LOG, InvalidDateError, build_log
from tendertrace.jobs.enrich import enrich_log
from tendertrace.jobs.exchange import export_log, export_xes, ingest_catalog
from tendertrace.jobs.maintain import IncrementalLog, LogStore
from tendertrace.jobs.profile import save_frequency_reports, save_missing_reports
from tendertrace.jobs.report import save_own_type_splits, split_and_report
from tendertrace.jobs.restrict import RESTRICTED_LOG, restrict_log
from tendertrace.jobs.search import save_mentioned_ids
from tendertrace.jobs.stages import run_stages
from tendertrace.plans import (
    catalog,
    durations,
    learning,
    logs,
    mining,
    oversight,
    steps,
    streams,
)
from tendertrace.session import create_session
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import read_first_rows
from tendertrace.sources.files import write_parquet
from tendertrace.sources.logs import read_id_list, read_log
from tendertrace.sources.records import MalformedTextError

_OPTIONS = {
    "catalog": {"help": "folder of source tables"},
    "listed-ids": {"help": "comma-separated or Parquet list of case ids"},
    "output": {"help": "folder for the results"},
    "log": {
        "help": "saved log; by default the one that the stage before left in the output folder"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an invalid date in a selected case",
    },
    "distinct-ids": {
        "action": "store_true",
        "help": "list each case id once instead of once per event",
    },
    "own-type": {
        "action": "store_true",
        "help": "also split by each row's own contract type",
    },
    "first": {"help": "keep only the cases that start with this activity"},
    "last": {"help": "keep only the cases that end with this activity"},
    "texts": {"required": True, "help": "folder with one plain text file per notice"},
    "xes": {
        "action": "store_true",
        "help": "write XES for process-mining tools instead of delimited text",
    },
}
_USER_ERRORS = (
    ConfigError,
    InvalidDateError,
    MalformedTextError,
    FileExistsError,
    FileNotFoundError,
    SparkRuntimeException,
)

logger = logging.getLogger(__name__)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``tendertrace.plans``."""
    return {
        name: query
        for module in (
            logs,
            catalog,
            durations,
            oversight,
            mining,
            learning,
            streams,
            steps,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


class Commands:
    """One method per command. Its docstring is the command's help."""

    def __init__(
        self, spark: SparkSession, config: Config, options: argparse.Namespace
    ):
        self.spark = spark
        self.config = config
        self.options = options

    def _catalog(self) -> Catalog:
        return Catalog(self.spark, self._folder("catalog"), self.config)

    def _folder(self, name: str) -> str:
        folder = getattr(self.options, name) or getattr(self.config.folders, name)
        if folder is None:
            raise ConfigError(
                f"give --{name.replace('_', '-')}, or set folders.{name} in the configuration"
            )
        return folder.rstrip("/")

    def _log(self, default: str) -> DataFrame:
        return read_log(
            self.spark,
            self.options.log or f"{self._folder('output')}/{default}",
            self.config,
        )

    def run(self) -> None:
        """Build, restrict, split and report, skipping the stages that are already done."""
        listed_ids = self._folder("listed_ids")
        output = self._folder("output")
        run_stages(self._catalog(), listed_ids, output, self.options.strict).show()

    def build(self) -> None:
        """Build the event log from a catalogue."""
        build_log(
            self._catalog(),
            self._folder("output"),
            self.options.strict,
            self.options.distinct_ids,
        )

    def search(self) -> None:
        """Search texts for a log's case ids, and save the list of those that they mention."""
        texts = self.spark.read.text(
            self.options.texts, wholetext=True, recursiveFileLookup=True
        ).toDF("text")
        save_mentioned_ids(texts, self._log(EVENT_LOG), self._folder("output"))

    def restrict(self) -> None:
        """Keep the listed cases of a log."""
        listed = read_id_list(self.spark, self._folder("listed_ids"))
        endpoints = self.options.first, self.options.last
        restrict_log(
            self._log(EVENT_LOG),
            listed,
            self._folder("output"),
            self.config,
            *endpoints,
        )

    def enrich(self) -> None:
        """Add each tender's buyer, legal form, main work category and number of firms to a log."""
        enrich_log(self._log(EVENT_LOG), self._catalog(), self._folder("output"))

    def report(self) -> None:
        """Split a log at the thresholds and report its case durations."""
        log = self._log(RESTRICTED_LOG)
        split_and_report(log, self._folder("output"), self.config).show()
        if self.options.own_type:
            save_own_type_splits(log, self._folder("output"), self.config)

    def profile(self) -> None:
        """Report the missing values and value frequencies of every table in a catalogue."""
        tables = self._catalog()
        save_missing_reports(tables, tables.names, self._folder("output"))
        if any(map(self.config.profiled_columns_of, tables.names)):
            save_frequency_reports(tables, tables.names, self._folder("output"))

    def ingest(self) -> None:
        """Turn a catalogue of delimited files into typed Parquet tables."""
        ingest_catalog(self._catalog(), self._folder("output")).show(
            1000, truncate=False
        )

    def export(self) -> None:
        """Write a log as numbered text in one global order, or as XES."""
        export = export_xes if self.options.xes else export_log
        export(self._log(EVENT_LOG), self._folder("output"), self.config)

    def merge(self) -> None:
        """Merge a log into the stored log in the output folder, replacing its cases whole."""
        LogStore(self.spark, f"{self._folder('output')}/stored_log", self.config).merge(
            self._log(EVENT_LOG)
        )

    def deliver(self) -> None:
        """Bring the incremental log in the output folder up to date with a catalogue of new source rows."""
        delivery = self._catalog()
        store = IncrementalLog(
            self.spark, f"{self._folder('output')}/incremental_log", self.config
        )
        store.deliver(
            delivery.for_each(self.config.log.tables, delivery.source)
        ).groupBy("change").count().show()

    def head(self) -> None:
        """Show the distinct rows among the first ones of a delimited file."""
        rows = self.options.rows
        read_first_rows(self.spark, self.options.file, self.config.text, rows).show(
            rows
        )

    def query(self) -> None:
        """Run a ready-made query, always under the procurement preset; show its first rows, or save it."""
        query = get_named_queries()[self.options.name]
        output = self.options.output
        saves = (
            {"output_dir": output}
            if "output_dir" in inspect.signature(query).parameters
            else {}
        )
        result = query(self.spark, self._folder("catalog"), **saves)
        if output is None:
            result.show()
        else:
            write_parquet(result, f"{output}/{self.options.name}.parquet")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tendertrace", description="Build and analyse event logs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method: Callable, *options: str, **settings) -> argparse.ArgumentParser:
        command = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__, **settings
        )
        command.set_defaults(command=method)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        command.add_argument(
            "--config",
            default="procurement",
            help="preset name or JSON file (default: %(default)s)",
        )
        command.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
        return command

    add(Commands.run, "catalog", "listed-ids", "output", "strict")
    add(Commands.build, "catalog", "output", "strict", "distinct-ids")
    add(Commands.search, "log", "texts", "output")
    add(Commands.restrict, "log", "listed-ids", "output", "first", "last")
    add(Commands.enrich, "log", "catalog", "output")
    add(Commands.report, "log", "output", "own-type")
    add(Commands.profile, "catalog", "output")
    add(Commands.ingest, "catalog", "output")
    add(Commands.export, "log", "output", "xes")
    add(Commands.merge, "log", "output")
    add(Commands.deliver, "catalog", "output")
    head = add(Commands.head)
    head.add_argument("file")
    head.add_argument("--rows", type=int, default=20)
    listing = "\n".join(
        f"  {name:32}{query.__doc__}" for name, query in get_named_queries().items()
    )
    as_written = argparse.RawDescriptionHelpFormatter
    query = add(
        Commands.query, "catalog", "output", epilog=listing, formatter_class=as_written
    )
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Mistakes in the configuration or the input give a message and status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tendertrace").setLevel(logging.INFO)
    try:
        config = load_config(options.config)
        options.command(Commands(create_session(options.master), config, options))
    except _USER_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0
