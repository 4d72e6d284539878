"""Command-line interface. Run ``python -m starsift COMMAND --help`` for details on each job."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import BAYES, LOGISTIC
from starsift.jobs.dashboard import build_dashboard
from starsift.jobs.inbox import load_inbox
from starsift.jobs.ingest import ingest_reviews, merge_delivery, quarantine_lines
from starsift.jobs.profile import profile_files
from starsift.jobs.retraining import retrain_logistic
from starsift.jobs.scoring import score_requests, score_review_table
from starsift.jobs.training import train_all
from starsift.models.features import EmptyTrainingSetError, default_stop_words
from starsift.plans import named_queries
from starsift.settings import SAMPLE_FRACTION, SEED, TrainingSettings, check_fraction
from starsift.sources.review_files import read_review_lines
from starsift.sources.run_folders import RunFolder, read_run_folders
from starsift.sources.storage import write_table
from starsift.sources.tables import TABLE_SCHEMAS, create_small_dataframe
from starsift.sources.versioned_table import RETAINED_VERSIONS, VersionedTable
from starsift.streaming.control import StreamTarget
from starsift.streaming.metrics import start_model_metrics
from starsift.streaming.requests import start_request_volume, start_text_scoring
from starsift.streaming.reviews import start_file_preparation, start_sentiment_counts

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("starsift")
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    try:
        result = args.command(spark, args)
    except (FileExistsError, FileNotFoundError, EmptyTrainingSetError) as error:
        raise SystemExit(f"starsift: {error}") from error
    if result is not None:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Review analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument, help_text in path_args.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    files_help = "file, folder or glob of tab-separated reviews"
    run_help = "output folder of a training run"
    output_help = "folder to write; earlier output there is replaced"
    store_help = "folder of the stored reviews; made if absent"
    target_help = "folder for the output table and the checkpoint"
    reviews_help = "Parquet folder of reviews"
    requests_help = "Parquet folder of scoring requests"
    predictions_help = "Parquet folder of labelled predictions"

    train_parser = add_command("train", _train, source=files_help, output=output_help)
    for fit_parser in (
        train_parser,
        add_command(
            "retrain", _retrain, source=files_help, store=store_help, run=run_help
        ),
    ):
        fit_parser.add_argument(
            "--sample-fraction", type=_parse_fraction, default=SAMPLE_FRACTION
        )
        fit_parser.add_argument("--seed", type=int, default=SEED)
        fit_parser.add_argument(
            "--balance", action="store_true", help="weight the logistic classes"
        )
    add_command("ingest", _ingest, source=files_help, output=output_help)
    add_command("quarantine", _quarantine, source=files_help, output=output_help)
    add_command("merge", _merge, source=files_help, store=store_help)
    add_command(
        "intake",
        _intake,
        source="drop folder of review files",
        store=store_help,
        quarantine=output_help,
    )
    add_command("profile", _profile, source=files_help, output=output_help)
    add_command("predict", _predict, run=run_help).add_argument("texts", nargs="+")
    add_command(
        "score-requests",
        _score_requests,
        run=run_help,
        source=requests_help,
        output=output_help,
    )
    add_command(
        "score-reviews",
        _score_reviews,
        run=run_help,
        source=reviews_help,
        output=output_help,
    )
    add_command(
        "dashboard",
        _dashboard,
        runs="folder or glob of training runs",
        output=output_help,
    )
    for stream_parser in (
        add_command(
            "stream-files",
            _stream_files,
            source="folder that receives files",
            target=target_help,
        ),
        add_command(
            "stream-requests",
            _stream_requests,
            run=run_help,
            source=requests_help,
            target=target_help,
        ),
        add_command(
            "stream-volume", _stream_volume, source=requests_help, target=target_help
        ),
        add_command(
            "stream-reviews",
            _stream_reviews,
            run=run_help,
            source=reviews_help,
            target=target_help,
        ),
        add_command(
            "stream-metrics",
            _stream_metrics,
            source=predictions_help,
            target=target_help,
        ),
    ):
        stream_parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and end"
        )
        stream_parser.add_argument(
            "--partitions", type=int, help="of the state, fixed at the first start"
        )
        stream_parser.add_argument(
            "--kept-versions",
            type=int,
            default=RETAINED_VERSIONS,
            help="batches a reader may take",
        )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", help="folder of Parquet tables")
    query_parser.add_argument("--output", help=output_help)
    return parser


def _parse_fraction(text: str) -> float:
    try:
        check_fraction("the fraction", float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return float(text)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, test and save all four models."""
    settings = TrainingSettings(args.seed, args.sample_fraction, balance=args.balance)
    return train_all(spark, args.source, args.output, settings)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge review files, retrain a run's logistic model, and publish it if it is better."""
    settings = TrainingSettings(args.seed, args.sample_fraction, balance=args.balance)
    store = VersionedTable(spark, args.store)
    lines = read_review_lines(spark, args.source)
    return retrain_logistic(
        store, lines, default_stop_words(), RunFolder(args.run), settings
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a drop folder in delivery order, honouring quotes, and quarantine lost lines."""
    return load_inbox(args.source, VersionedTable(spark, args.store), args.quarantine)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load review files into a Parquet table."""
    return ingest_reviews(spark, args.source, args.output)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Set aside the malformed lines of review files, each with its reason."""
    return quarantine_lines(read_review_lines(spark, args.source), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert review files into a stored table by review id."""
    return merge_delivery(
        VersionedTable(spark, args.store), read_review_lines(spark, args.source)
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile review files."""
    return profile_files(spark, args.source, args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tell the sentiment of texts given on the command line."""
    rows = [
        {"request_id": i, "review_text": text}
        for i, text in enumerate(args.texts, start=1)
    ]
    requests = create_small_dataframe(
        spark, rows, "request_id bigint, review_text string"
    )
    return score_requests(requests, RunFolder(args.run).model(LOGISTIC)).orderBy(
        "request_id"
    )


def _score_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of submitted texts with a run's logistic model."""
    predictions = score_requests(
        spark.read.parquet(args.source), RunFolder(args.run).model(LOGISTIC)
    )
    return write_table(predictions, args.output)


def _score_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of reviews with a run's four models."""
    return score_review_table(
        spark.read.parquet(args.source), RunFolder(args.run), args.output
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the dashboard tables of training runs."""
    return build_dashboard(read_run_folders(spark, args.runs), args.output)


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the prepared reviews of new files to a table."""
    start_file_preparation(
        spark, args.source, _build_stream_target(args)
    ).awaitTermination()


def _stream_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer each new scoring request once."""
    requests = _read_source_stream(spark, args, "scoring_requests")
    model = RunFolder(args.run).model(LOGISTIC)
    start_text_scoring(requests, model, _build_stream_target(args)).awaitTermination()


def _stream_volume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep hourly counts of scoring requests."""
    start_request_volume(
        _read_source_stream(spark, args, "scoring_requests"), _build_stream_target(args)
    ).awaitTermination()


def _stream_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep monthly counts of predicted sentiment per category."""
    reviews = _read_source_stream(spark, args, "reviews")
    model = RunFolder(args.run).model(BAYES)
    start_sentiment_counts(
        reviews, model, _build_stream_target(args)
    ).awaitTermination()


def _stream_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each classifier's accuracy and F1 current."""
    start_model_metrics(
        _read_source_stream(spark, args, "saved_predictions"),
        _build_stream_target(args),
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    result = named_queries()[args.name](spark, args.data_dir)
    return write_table(result, args.output) if args.output else result


def _read_source_stream(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(args.source)


def _build_stream_target(args: argparse.Namespace) -> StreamTarget:
    return StreamTarget(args.target, args.interval, args.partitions, args.kept_versions)
