"""Load ride records, learn the periods of the week and rank zones."""

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneflow.catalogue import QUERIES
from zoneflow.functions.filenames import BYTES_PER_MB
from zoneflow.jobs.analysis import PERIOD_METHODS, AnalysisJob, Recipe
from zoneflow.jobs.landing import check_staging_folder, register_valid_files
from zoneflow.jobs.loader import PARALLEL_BATCHES, Loader, load_report
from zoneflow.jobs.turns import take_turns, work_off
from zoneflow.operators.admission import MAX_BATCH_BYTES, Cadence
from zoneflow.operators.pagerank import METHODS, Stop
from zoneflow.session import build_session
from zoneflow.sources.ledger import Ledger, PathManifest
from zoneflow.sources.result_files import ResultFiles
from zoneflow.sources.storage import literal_path
from zoneflow.sources.trip_table import CATALOG_NAME, TripTable
from zoneflow.streaming.feed import Feed
from zoneflow.streaming.ingest import start_ingest
from zoneflow.streaming.periods import StreamingLabels, StreamingPeriods
from zoneflow.streaming.routes import StreamingEdges, StreamingRanks

_PATHS = {
    "staging": "folder that a download has filled",
    "inbound": "folder with the list of the files passed on",
    "raw": "folder in which raw trip files arrive",
    "table": "folder of the cleaned table",
    "ledger": "folder of the loader's ledger",
    "results": "folder for the span and rank files",
    "paths": "file with one JSON array of paths",
    "model": "periods.json of an earlier analysis",
    "output": "folder for the stream's tables and checkpoint",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zoneflow").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master, dict(arguments.conf)), arguments)


def _check_download(spark: SparkSession, args: Arguments) -> None:
    """Check a download for missing files and error pages, and list the sound files."""
    checked = check_staging_folder(spark, args.staging, args.year, args.month)
    _output_rows(register_valid_files(checked, args.inbound), args)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Append the pending files of a raw folder to the cleaned table."""
    _build_loader(spark, args).load()


def _load_report(spark: SparkSession, args: Arguments) -> None:
    """Show what has become of the files that the loader took, those turned down first."""
    report = load_report(TripTable(spark, args.table), Ledger(spark, args.ledger))
    _output_rows(report.orderBy(report.status == "loaded", "file_path"), args)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Learn the periods of a cleaned table, rank their zones and publish both."""
    if args.from_catalog:
        if not spark.catalog.tableExists(args.table):
            raise SystemExit(f"no cleaned table named {args.table}")
        table = TripTable.in_catalog(spark, args.table)
    elif not (table := TripTable(spark, args.table)).batch_ids():
        raise SystemExit(f"no cleaned table at {args.table}")
    job = AnalysisJob(table, args.results, _recipe(spark, args), args.incremental)
    if args.if_changed:
        job.refresh()
    else:
        job.run()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Load and analyse in turns."""
    loader = _build_loader(spark, args)
    job = AnalysisJob(
        loader.table, args.results, _recipe(spark, args), args.incremental
    )
    for turn in (take_turns if args.watch else work_off)(loader, job, _cadence(args)):
        print(f"analysed {turn.batches} new batches ({turn.reason})")
    if loader.table.batch_ids():
        job.refresh()


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check published span and rank files."""
    _output_rows(
        ResultFiles(spark, args.results).audit(args.profile).orderBy("cluster"), args
    )


def _import_ledger(spark: SparkSession, args: Arguments) -> None:
    """Mark the files in a JSON array of paths as already loaded."""
    Ledger(spark, args.ledger).adopt(PathManifest(spark, args.paths).read())


def _export_ledger(spark: SparkSession, args: Arguments) -> None:
    """Merge the loaded files of a ledger into a JSON array of paths."""
    PathManifest(spark, args.paths).merge(
        Ledger(spark, args.ledger).read().filter("status = 'loaded'")
    )


def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Append arriving files to the cleaned table."""
    start_ingest(_feed(spark, args), TripTable(spark, args.table)).awaitTermination()


def _stream_edges(spark: SparkSession, args: Arguments) -> None:
    """Keep the trips per weekday and route current."""
    StreamingEdges(spark, args.output).start(_feed(spark, args)).awaitTermination()


def _stream_ranks(spark: SparkSession, args: Arguments) -> None:
    """Keep the zone ranks of each weekday current."""
    StreamingRanks(spark, args.output, _cadence(args)).run(_feed(spark, args))


def _stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Label arriving trips with stored periods."""
    StreamingLabels(spark, args.output).start(
        _feed(spark, args), args.model
    ).awaitTermination()


def _stream_periods(spark: SparkSession, args: Arguments) -> None:
    """Learn the periods online."""
    StreamingPeriods(spark, args.output).start(_feed(spark, args)).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a dataset."""
    _output_rows(QUERIES[args.name](spark, args.data), args)


def _build_loader(spark: SparkSession, args: Arguments) -> Loader:
    if args.register and args.replace_republished:
        raise SystemExit("files cannot be replaced in a table that SQL reads by name")
    return Loader.for_folders(
        spark,
        args.raw,
        (
            TripTable.in_catalog(spark, args.register, args.table)
            if args.register
            else args.table
        ),
        args.ledger,
        cap_bytes=_cap_bytes(args),
        parallel_batches=args.parallel_batches,
        replace_republished=args.replace_republished,
    )


def _feed(spark: SparkSession, args: Arguments) -> Feed:
    return Feed(
        spark,
        args.raw,
        drain=not args.watch,
        poll_seconds=args.poll_seconds,
        cap_bytes=_cap_bytes(args),
    )


def _cap_bytes(args: Arguments) -> int:
    return int(args.cap_mb * BYTES_PER_MB)


def _recipe(spark: SparkSession, args: Arguments) -> Recipe:
    return Recipe(
        args.method,
        args.periods,
        args.seed,
        range(args.first_zone, args.last_zone + 1),
        args.weighted,
        args.damping,
        Stop(args.tolerance, max_steps=args.max_steps),
        args.ranking,
        spark.read.parquet(literal_path(args.vectors)) if args.vectors else None,
    )


def _cadence(args: Arguments) -> Cadence:
    return Cadence(args.every_batches, args.idle_seconds, args.poll_seconds)


def _output_rows(rows: DataFrame, args: Arguments) -> None:
    """Save all rows, or print all of them as tab-separated text, a partition at a time."""
    if args.save:
        rows.write.parquet(args.save)
        return
    output = csv.writer(sys.stdout, "excel-tab", lineterminator="\n")
    output.writerow(rows.columns)
    output.writerows(rows.toLocalIterator())


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _option(flag: str, meaning: str, **details: object) -> argparse.ArgumentParser:
    """A parent parser with one option, which any number of commands can inherit."""
    parent = argparse.ArgumentParser(add_help=False)
    suffix = " (default: %(default)s)" if "default" in details else ""
    parent.add_argument(flag, help=meaning + suffix, **details)
    return parent


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="zoneflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; overrides those that the jobs choose by default",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, paths: str, *options: argparse.ArgumentParser) -> None:
        name = run.__name__.lstrip("_").replace("_", "-")
        purpose = run.__doc__
        child = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        for path in paths.split():
            child.add_argument(path, help=_PATHS[path])
        child.set_defaults(run=run)

    flag = partial(_option, action="store_true")
    number = partial(_option, type=int, metavar="N")
    cap = number(
        "--cap-mb", "batch size", type=float, default=MAX_BATCH_BYTES // BYTES_PER_MB
    )
    loading = (
        cap,
        number("--parallel-batches", "batches at a time", default=PARALLEL_BATCHES),
        _option(
            "--register",
            f"keep the table in the SQL catalog, as {CATALOG_NAME} unless a name is given",
            metavar="NAME",
            nargs="?",
            const=CATALOG_NAME,
        ),
        flag(
            "--replace-republished",
            "swap a loaded file's trips for those of a new version",
        ),
    )
    watching = (
        flag("--watch", "keep waiting for files instead of ending when there are none"),
        number(
            "--poll-seconds",
            "time between listings",
            type=float,
            default=Cadence.poll_seconds,
        ),
    )
    streaming = (cap, *watching)
    save = _option(
        "--save", "new folder to write the rows to as Parquet, instead of printing them"
    )
    cadence = (
        number("--every-batches", "batches between analyses", default=Cadence.batches),
        number(
            "--idle-seconds",
            "lull that prompts an analysis",
            default=Cadence.idle_seconds,
        ),
    )
    recipe = (
        number("--periods", "number of periods", default=Recipe.periods),
        _option(
            "--method",
            "how periods are learned",
            choices=PERIOD_METHODS,
            default="best",
        ),
        number("--seed", "start of the seeded method", default=Recipe.seed),
        number(
            "--first-zone",
            "first zone that is ranked without trips",
            default=Recipe.zones[0],
        ),
        number("--last-zone", "last such zone", default=Recipe.zones[-1]),
        number(
            "--damping",
            "share of rank that follows rides",
            type=float,
            default=Recipe.damping,
        ),
        number(
            "--tolerance",
            "change per zone to end at",
            type=float,
            default=Stop.tolerance,
        ),
        number(
            "--max-steps", "steps after which a ranking fails", default=Stop.max_steps
        ),
        _option(
            "--ranking", "where rankings run; the results are the same", choices=METHODS
        ),
        _option("--vectors", "Parquet table of profile_id, kind, zone_id and weight"),
        flag("--weighted", "weight routes by their trips"),
        flag(
            "--incremental",
            "keep a digest of the table's folder and read only new batches",
        ),
    )

    command(
        _check_download,
        "staging inbound",
        _option("--year", "year that was asked for", required=True),
        _option(
            "--month", "month that was asked for, such as 01; the whole year without it"
        ),
        save,
    )
    command(_load, "raw table ledger", *loading)
    command(_load_report, "table ledger", save)
    command(
        _analyse,
        "table results",
        *recipe,
        flag("--from-catalog", "the table is given by its name in the SQL catalog"),
        flag(
            "--if-changed",
            "do nothing if the results are those of this table and options",
        ),
    )
    command(_run, "raw table ledger results", *loading, *recipe, *watching, *cadence)
    command(
        _audit, "results", number("--profile", "profile whose ranks to check"), save
    )
    command(_import_ledger, "paths ledger")
    command(_export_ledger, "ledger paths")
    command(_stream_load, "raw table", *streaming)
    command(_stream_edges, "raw output", *streaming)
    command(_stream_ranks, "raw output", *streaming, *cadence)
    command(_stream_labels, "raw model output", *streaming)
    command(_stream_periods, "raw output", *streaming)
    command(
        _query,
        "",
        _option("name", "one of: %(choices)s", choices=QUERIES, metavar="name"),
        _option("data", "dataset folder"),
        save,
    )
    return parser
