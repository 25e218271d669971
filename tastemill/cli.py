"""The command line: ``python -m tastemill COMMAND``, alone or under ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import DEFAULT_SPLIT, SplitRule
from tastemill.jobs import ingest
from tastemill.jobs.closing_report import read_user_sections, write_closing_report
from tastemill.jobs.full_run import run_recommender
from tastemill.jobs.serving import Users, write_report
from tastemill.jobs.training import NoUsableModelError, train_and_publish
from tastemill.operators import tuning
from tastemill.operators.als import AlsParams
from tastemill.operators.approximate import RecallNotReachedError
from tastemill.operators.ratings import filter_valid_ratings
from tastemill.operators.recommend import REPORT_LENGTH
from tastemill.plans import all_plans
from tastemill.session import build_session
from tastemill.sources import files
from tastemill.sources.dataset import SCHEMAS, Dataset, read_parquet_stream
from tastemill.sources.scratch import materialize
from tastemill.sources.table import IncompleteTableError, read_rows
from tastemill.sources.text import SEPARATOR, stream_lines
from tastemill.streaming.base import LiveJob
from tastemill.streaming.ingest import RatingFileLoader
from tastemill.streaming.monitoring import ErrorMonitor
from tastemill.streaming.serving import RequestServer
from tastemill.streaming.trending import TrendingItems
from tastemill.streaming.user_vectors import IncrementalUserVectors
from tastemill.streaming.votes import CurrentRatings, ItemTotals

# Mistakes in the request or the input, which deserve a message and not a stack trace.
USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    IncompleteTableError,
    NoUsableModelError,
    RecallNotReachedError,
    ValueError,
)

# The live jobs that read the rating feed, built from the tables at rest and an output folder.
FEED_JOBS: dict[str, Callable[[Dataset, str], LiveJob]] = {
    "current-ratings": lambda data, output: CurrentRatings(data.spark, output),
    "item-totals": lambda data, output: ItemTotals(data.spark, output, data.catalog),
    "trending": lambda data, output: TrendingItems(data.spark, output),
    "model-error": lambda data, output: ErrorMonitor(data.spark, output, data.model),
    "user-vectors": lambda data, output: IncrementalUserVectors(
        data.spark, output, data.ratings, data.model.items
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.local_cores)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        for title, rows in args.command(spark, args).items():
            print(f"{title}:")
            rows.show(args.show, truncate=args.width)
    except USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def run(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Go from text files to a tuned, saved model and each given user's recommendations."""
    options = (
        _line_format_from_args(args),
        _grid_from_args(args),
        args.overwrite,
        _split_rule_from_args(args),
    )
    report = run_recommender(
        spark,
        args.ratings,
        args.catalog,
        _users_from_args(spark, args),
        args.output,
        *options,
    )
    return {
        "Ratings": report.rating_counts,
        "Splits": report.split_counts,
        "Grid": report.grid.orderBy("grid_index"),
        "Winner": report.winner,
        "Recommendations": report.recommendations.orderBy("user_id", "rec_rank"),
        "In the user's genres": report.in_user_genres.orderBy("user_id", "genres"),
    }


def load(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Load rating files or a catalog file into a typed table, and quarantine malformed lines."""
    job = ingest.load_ratings if args.kind == "ratings" else ingest.load_catalog
    return {
        "Loaded": job(
            spark,
            args.source,
            args.output,
            _line_format_from_args(args),
            args.overwrite,
        )
    }


def merge(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Upsert newly delivered rating files, or a newer catalog file, into their table."""
    job = ingest.merge_ratings if args.kind == "ratings" else ingest.merge_catalog
    return {
        "Merged": job(spark, args.source, args.output, _line_format_from_args(args))
    }


def train(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Tune on a ratings table, test the winner, save it and export its item vectors."""
    ratings = filter_valid_ratings(read_rows(spark, args.ratings))
    return {
        "Winner": train_and_publish(
            ratings,
            args.output,
            _grid_from_args(args),
            args.overwrite,
            _split_rule_from_args(args),
        )
    }


def curve(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Train on growing shares of a ratings table, and show what each buys in accuracy and coverage."""
    ratings = filter_valid_ratings(read_rows(spark, args.ratings))
    rows = tuning.compute_learning_curve(
        ratings, args.modulus, args.train_cuts, args.test_cut
    )
    return {"Learning curve": rows.orderBy("train_cut")}


def serve(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Recommend to the given users from a saved model, without training."""
    ratings = filter_valid_ratings(read_rows(spark, args.ratings))
    catalog = read_rows(spark, args.catalog)
    report = write_report(
        args.model,
        _users_from_args(spark, args),
        ratings,
        catalog,
        args.output,
        args.k,
        args.overwrite,
    )
    return {"Recommendations": report.orderBy("user_id", "rec_rank")}


def export(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Write the given users' whole closing reports from a saved model, as plain text files."""
    ratings = filter_valid_ratings(read_rows(spark, args.ratings))
    catalog = read_rows(spark, args.catalog)
    write_closing_report(
        args.model,
        _users_from_args(spark, args),
        ratings,
        catalog,
        args.output,
        args.overwrite,
    )
    return {}


def show(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Print one user's whole closing report from an export, with nothing cut."""
    if not (sections := read_user_sections(spark, args.report, args.user)):
        raise ValueError(f"{args.report} holds no report for user {args.user}")
    print(*sections, sep="\n\n")
    return {}


def live(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a live job on the files that land in a folder, resuming where it last stopped."""
    data = Dataset(spark, args.data)
    inbox = args.inbox
    files.require_input(spark, inbox)
    if args.job == "rating-files":
        job = RatingFileLoader(spark, args.output)
        stream = stream_lines(spark, inbox)
    elif args.job == "requests":
        job = RequestServer(spark, args.output)
        stream = read_parquet_stream(spark, inbox, SCHEMAS["rec_requests"])
        job.publish(data.model, data.ratings, data.table("rating_feed"), data.catalog)
    else:
        job = FEED_JOBS[args.job](data, args.output)
        stream = read_parquet_stream(spark, inbox, SCHEMAS["rating_feed"])
    job.start(stream, args.interval).awaitTermination()
    return {args.job: job.result()} if job.has_result() else {}


def plan(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a ready-made plan over a data folder."""
    function = all_plans()[args.name]
    if not args.output:
        return {args.name: materialize(function(spark, args.data))}
    files.require_unused_path(spark, f"{args.output}/result", overwrite=False)
    options = (
        {"output": f"{args.output}/job"}
        if "output" in inspect.signature(function).parameters
        else {}
    )
    function(spark, args.data, **options).write.parquet(f"{args.output}/result")
    return {args.name: spark.read.parquet(f"{args.output}/result")}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="A collaborative-filtering recommender on Spark."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local cores instead of a cluster",
    )
    parser.add_argument(
        "--show", type=int, default=REPORT_LENGTH, help="rows of each result to print"
    )
    parser.add_argument(
        "--width",
        type=int,
        default=60,
        help="characters of each value to print; 0 for all",
    )
    parser.add_argument("--log-level", default="ERROR", help="Spark's log level")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_sets: Callable, **paths: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name, meaning in paths.items():
            options.add_argument(
                f"--{name}", required=True, metavar="PATH", help=meaning
            )
        for add_options in option_sets:
            add_options(options)
        return options

    output = "folder for the job's tables"
    text_inputs = {
        "ratings": "rating file, folder or pattern",
        "catalog": "catalog file",
    }
    tables = {"ratings": "ratings table", "catalog": "catalog table"}
    training = (_grid_options, _split_options, _overwrite_option)
    add(run, _user_options, _line_options, *training, **text_inputs, output=output)
    add(
        load,
        _kind_option,
        _line_options,
        _overwrite_option,
        source="text file, folder or pattern",
        output=output,
    )
    add(
        merge,
        _kind_option,
        _line_options,
        source="text file, folder or pattern",
        output=output,
    )
    add(train, *training, ratings=tables["ratings"], output=output)
    serving = add(
        serve,
        _user_options,
        _overwrite_option,
        model="saved model",
        **tables,
        output="report table",
    )
    serving.add_argument("-k", type=int, default=REPORT_LENGTH, help="films per user")
    add(
        export,
        _user_options,
        _overwrite_option,
        model="saved model",
        **tables,
        output="folder for the text files",
    )
    add(show, report="folder that export wrote").add_argument(
        "--user", type=int, required=True, metavar="ID"
    )

    growing = add(curve, ratings=tables["ratings"])
    growing.add_argument(
        "--modulus",
        type=int,
        default=100,
        help="a rating's bucket is ts remainder this",
    )
    growing.add_argument(
        "--train-cuts", type=int, nargs="+", default=(20, 40, 60, 80), metavar="BUCKET"
    )
    growing.add_argument(
        "--test-cut",
        type=int,
        default=80,
        metavar="BUCKET",
        help="the first held-out bucket",
    )

    streaming = add(
        live,
        inbox="folder in which files land",
        data="folder of input tables",
        output=output,
    )
    streaming.add_argument("job", choices=["rating-files", "requests", *FEED_JOBS])
    streaming.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )

    planning = add(plan, data="folder of input tables")
    planning.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="one of the plans below"
    )
    planning.add_argument(
        "--output",
        metavar="PATH",
        help="folder for the result and for all that the plan writes",
    )
    planning.formatter_class = argparse.RawDescriptionHelpFormatter
    planning.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in all_plans().items()
    )
    return parser


def _kind_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("kind", choices=("ratings", "catalog"))


def _overwrite_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--overwrite", action="store_true", help="supersede finished output"
    )


def _user_options(options: argparse.ArgumentParser) -> None:
    either = options.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--user", type=int, nargs="+", metavar="ID", help="users to recommend to"
    )
    either.add_argument("--users", metavar="PATH", help="table with a user_id column")


def _users_from_args(spark: SparkSession, args: argparse.Namespace) -> Users:
    return args.user or read_rows(spark, args.users)


def _line_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--separator", default=SEPARATOR, help="text between fields")
    options.add_argument("--encoding", default="UTF-8", choices=("UTF-8", "ISO-8859-1"))
    options.add_argument(
        "--strict", action="store_true", help="fail at a malformed line"
    )


def _line_format_from_args(args: argparse.Namespace) -> ingest.LineFormat:
    return ingest.LineFormat(args.separator, args.encoding, args.strict)


def _grid_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--ranks", type=int, nargs="+", default=tuning.RANKS, metavar="N"
    )
    options.add_argument(
        "--reg-params",
        type=float,
        nargs="+",
        default=tuning.REG_PARAMS,
        metavar="LAMBDA",
    )
    options.add_argument(
        "--max-iters", type=int, nargs="+", default=tuning.MAX_ITERS, metavar="N"
    )


def _grid_from_args(args: argparse.Namespace) -> Sequence[AlsParams]:
    return tuning.build_parameter_grid(args.ranks, args.reg_params, args.max_iters)


def _split_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--modulus",
        type=int,
        default=DEFAULT_SPLIT.modulus,
        help="a bucket is ts remainder this",
    )
    options.add_argument(
        "--cuts",
        type=int,
        nargs=2,
        default=DEFAULT_SPLIT.cuts,
        metavar=("VALIDATION", "TEST"),
    )


def _split_rule_from_args(args: argparse.Namespace) -> SplitRule:
    return SplitRule(args.modulus, tuple(args.cuts))
