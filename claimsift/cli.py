"""Command-line interface: ``python -m claimsift <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from claimsift.models.availability import CircuitBreaker, Waiting
from claimsift.models.clients import ChatEndpointClient, RetryPolicy
from claimsift.models.encoders import (
    HashingEncoder,
    OnnxSentenceEncoder,
    SentenceTransformerEncoder,
    TextEncoder,
)
from claimsift.models.offline import unreliable_judge
from claimsift.operators.embedding import BATCH_SIZE
from claimsift.plans.encode import run_encode
from claimsift.plans.human_review import (
    run_collect_sheets,
    run_merge_labels,
    run_retrain,
)
from claimsift.plans.judge import (
    ClientAnswers,
    JudgeSettings,
    RecordedReplySource,
    UnfinishedRun,
    run_judge,
)
from claimsift.plans.judge_comparison import run_compare_judges
from claimsift.plans.prepare import (
    PrepareSettings,
    run_extend_pool,
    run_prepare,
    run_relabel,
)
from claimsift.plans.triage import TriageSettings, run_triage
from claimsift.plans.workflow import STAGES, Workflow
from claimsift.queries import (
    corpus,
    human,
    judging,
    review,
    runs,
    sampling,
    streams,
    training,
    vectors,
    working_set,
)
from claimsift.runtime.locations import Location
from claimsift.runtime.session import start_session
from claimsift.runtime.workspace import stored
from claimsift.schemas import FLAG_PREFIX, QUEUE_SIZE, SEED, VECTOR_WIDTH, queue_schema
from claimsift.sources.bucketed import is_bucketed, write_bucketed
from claimsift.sources.corpus import CORPUS_FORMATS, read_bucketed_corpus, read_corpus
from claimsift.sources.review_csv import read_review_csv
from claimsift.sources.tables import write_table
from claimsift.sources.working_set import read_working_set

# EX_TEMPFAIL: the conventional exit code for a temporary failure that can be retried.
INCOMPLETE_EXIT_CODE = 75

type Command = Callable[[SparkSession, argparse.Namespace], None]
type AddOptions = Callable[[argparse.ArgumentParser], None]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            corpus,
            sampling,
            working_set,
            vectors,
            training,
            runs,
            review,
            judging,
            human,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    try:
        args.command(start_session(), args)
    except UnfinishedRun as error:
        logging.getLogger("claimsift").error("%s; give the same command again", error)
        raise SystemExit(INCOMPLETE_EXIT_CODE) from error
    except (ValueError, FileExistsError) as error:
        raise SystemExit(f"claimsift: {error}") from error
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SystemExit(
            f"claimsift: {error.getMessageParameters()['errorMessage']}"
        ) from error


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: label the corpus, draw a balanced sample, split it and save it."""
    run_prepare(_load_corpus(spark, args), args.output, _build_prepare_settings(args))


def _triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: train the baseline, log its metrics and queue the least certain pool claims."""
    run_triage(
        spark, args.working_set, args.log, args.queue, _build_triage_settings(args)
    )


def _judge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: get a second opinion on every queued claim and write the review sheets."""
    settings = _build_judge_settings(args)
    if settings:
        reply_source = ClientAnswers(settings, args.replies)
    else:
        reply_source = RecordedReplySource(
            spark.read.parquet(args.replies), args.judge_name
        )
    id_type = DataType.fromDDL(args.id_type)
    partition_column = _resolve_queue_partition_column(spark, args)
    run_judge(
        spark,
        args.queue,
        args.sheet,
        reply_source,
        id_type,
        partition_column,
        args.keep_edits,
    ).require_finished()


def _compare_judges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask two judges about every queued claim, and write where they differ."""
    first_judge = _build_judge_settings(args)
    if first_judge is None:
        raise ValueError(
            "name the first judge with --endpoint and --model, or ask for a --dry-run"
        )
    overrides = {
        "base_url": args.other_endpoint,
        "model": args.other_model,
        "key_variable": args.other_key_variable,
    }
    if args.dry_run:
        second_client = judging.CANDIDATE_JUDGE
    else:
        # Never send the first endpoint's API key to a different endpoint.
        second_client = (
            replace(first_judge.client, key_variable=None)
            if args.other_endpoint
            else first_judge.client
        )
        second_client = replace(
            second_client,
            **{setting: value for setting, value in overrides.items() if value},
        )
    queue_df = read_review_csv(
        spark,
        args.queue,
        queue_schema(DataType.fromDDL(args.id_type)),
        _resolve_queue_partition_column(spark, args),
    )
    second_judge = replace(first_judge, client=second_client, name=args.other_name)
    run_compare_judges(
        stored(queue_df), first_judge, second_judge, args.replies, args.output
    )


def _merge_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect the annotators' votes into one table of labels, in which they override the silver ones."""
    table_paths = [path for path in (args.queue_rows, args.queue_files) if path]
    if args.sheets and not table_paths:
        run_collect_sheets(
            _load_corpus(spark, args), args.sheets, args.output, args.flag_prefix
        )
    elif len(table_paths) == 2 and not args.sheets:
        run_merge_labels(
            _load_corpus(spark, args),
            *map(spark.read.parquet, table_paths),
            args.output,
            args.flag_prefix,
        )
    else:
        raise ValueError("give either --sheets, or --queue-rows and --queue-files")


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit on stored vectors with the annotators' labels, log the run and write the next queue."""
    input_dfs = [
        read_working_set(spark, args.working_set),
        *map(spark.read.parquet, (args.vectors, args.labels)),
    ]
    run_retrain(
        *input_dfs, args.log, args.queue, args.run_type, args.queue_size, args.width
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages, or one, in a folder from which a stopped run can be continued."""
    workflow = Workflow(
        spark,
        args.corpus,
        args.output,
        judge=_build_judge_settings(args),
        prepare=_build_prepare_settings(args),
        triage=_build_triage_settings(args),
        source_split=args.source_split or None,
        corpus_format=args.format,
        log_path=args.log,
        refresh=args.refresh,
        keep_edits=args.keep_edits,
    )
    workflow.run(args.stage)


def _encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode every claim that has no stored vector yet."""
    run_encode(
        _load_corpus(spark, args),
        args.vectors,
        args.encoder,
        args.batch_size,
        args.save_every,
    )


def _relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a saved working set the labels of a new corpus release."""
    run_relabel(spark, args.working_set, _load_corpus(spark, args), args.flag_prefix)


def _extend_pool(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the claims that a saved working set lacks to its pool."""
    bucketed = is_bucketed(spark, args.corpus)
    claims_df = (
        read_bucketed_corpus(spark, args.corpus, args.source_split or None)
        if bucketed
        else _load_corpus(spark, args)
    )
    run_extend_pool(spark, args.working_set, claims_df, args.flag_prefix)


def _bucket_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the corpus partitioned by id, so that extending even a huge working set never shuffles its texts."""
    write_bucketed(_load_corpus(spark, args), args.output, n_buckets=args.buckets)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    result_df = discover_queries()[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show()


def _load_corpus(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_corpus(spark, args.corpus, args.source_split or None, args.format)


def _resolve_queue_partition_column(
    spark: SparkSession, args: argparse.Namespace
) -> str | None:
    return (
        args.per
        or (Location(spark, args.queue).first("*=*") or "").partition("=")[0]
        or None
    )


def _build_prepare_settings(args: argparse.Namespace) -> PrepareSettings:
    return PrepareSettings(
        args.flag_prefix, args.class_size, args.seed, tuple(args.key)
    )


def _build_triage_settings(args: argparse.Namespace) -> TriageSettings:
    return TriageSettings(
        args.encoder,
        args.batch_size,
        args.c,
        queue_size=args.queue_size,
        run_type=args.run_type,
    )


def _build_judge_settings(args: argparse.Namespace) -> JudgeSettings | None:
    if args.dry_run:
        client = unreliable_judge
    elif args.endpoint and args.model:
        retry_policy = RetryPolicy(args.max_calls, args.pause)
        client = ChatEndpointClient(
            args.endpoint, args.model, args.key_variable, retry=retry_policy
        )
    elif args.endpoint or args.model:
        raise ValueError("--endpoint and --model go together")
    else:
        return None
    return JudgeSettings(
        client,
        concurrency=args.concurrency,
        attempts=args.attempts,
        save_every=args.save_every,
        name=args.judge_name,
        waiting=Waiting(args.check_every, args.wait_limit),
        breaker=CircuitBreaker() if args.stop_when_down else None,
    )


def _encoder(spec: str) -> TextEncoder:
    match spec.partition(":"):
        case "hashing", _, width:
            return HashingEncoder(int(width or VECTOR_WIDTH))
        case "sentence", ":", model:
            return SentenceTransformerEncoder(model)
        case "onnx", ":", model_dir:
            return OnnxSentenceEncoder(model_dir)
    raise argparse.ArgumentTypeError(
        "expected hashing[:WIDTH], sentence:MODEL or onnx:FOLDER"
    )


def _corpus_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--corpus",
        required=True,
        help="a table, or a folder with files or folders per source split",
    )
    parser.add_argument(
        "--format",
        choices=CORPUS_FORMATS,
        default="parquet",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--source-split", default="train", help="empty for all (default: '%(default)s')"
    )


def _flag_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--flag-prefix", default=FLAG_PREFIX, help="case matters (default: %(default)s)"
    )


def _draw_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--class-size",
        type=int,
        help="rows per class (default: 25,000, or the smaller class)",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="decides the draw and the split (default: %(default)s)",
    )
    parser.add_argument(
        "--key",
        nargs="*",
        default=["id"],
        help="columns in which only copies are equal; none for all (default: id)",
    )


def _encoder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--encoder",
        type=_encoder,
        default="hashing",
        help="hashing[:WIDTH] (default), sentence:MODEL or onnx:FOLDER",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="texts per call (default: %(default)s)",
    )


def _triage_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--c",
        type=float,
        default=1.0,
        help="larger weakens the penalty (default: %(default)s)",
    )
    parser.add_argument(
        "--queue-size",
        type=int,
        default=QUEUE_SIZE,
        help="claims to review (default: %(default)s)",
    )
    parser.add_argument(
        "--run-type",
        default="baseline",
        help="the run's name in the log (default: %(default)s)",
    )


def _client_options(parser: argparse.ArgumentParser) -> None:
    client_group = parser.add_mutually_exclusive_group()
    client_group.add_argument(
        "--endpoint", help="base URL of an OpenAI-compatible service"
    )
    client_group.add_argument(
        "--dry-run",
        action="store_true",
        help="make up verdicts and failures instead of calling",
    )
    parser.add_argument("--model", help="name of the served model")
    parser.add_argument(
        "--key-variable",
        help="environment variable on the executors that holds the API key",
    )
    parser.add_argument(
        "--concurrency",
        type=int,
        default=1,
        help="open calls in the cluster (default: %(default)s)",
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=1,
        help="tries for a valid reply (default: %(default)s)",
    )
    parser.add_argument(
        "--max-calls",
        type=int,
        default=RetryPolicy.max_calls,
        help="calls per try while they fail",
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=RetryPolicy.pause,
        help="seconds before the second of those",
    )
    parser.add_argument(
        "--judge-name",
        help="whose saved replies to reuse (default: this model's at this endpoint)",
    )
    parser.add_argument(
        "--save-every",
        type=int,
        default=JudgeSettings.save_every,
        help="calls between saves",
    )
    parser.add_argument(
        "--check-every",
        type=float,
        default=Waiting.pause,
        help="seconds between readiness checks",
    )
    parser.add_argument(
        "--wait-limit",
        type=float,
        help="seconds to wait for the endpoint (default: without end)",
    )
    parser.add_argument(
        "--stop-when-down",
        action="store_true",
        help="end the run if the endpoint goes down",
    )


def _queue_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--queue", required=True, help="CSV file or folder of queues")
    parser.add_argument(
        "--id-type",
        default="bigint",
        help="type of doc_id, such as string (default: %(default)s)",
    )
    parser.add_argument(
        "--per",
        help="column that the queues' folders are named by (default: as they are named)",
    )


def _sheet_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-edits",
        action="store_true",
        help="keep the annotators' cells of earlier sheets",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimsift", description="Find the patent claims that people should label."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: AddOptions, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(command=command)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    prepare_options = (_corpus_options, _flag_options, _draw_options)
    triage_options = (_encoder_options, _triage_options)
    working_set_help = "folder of the saved working set"

    add_command(
        "prepare", _prepare, *prepare_options, output="folder for the working set"
    )
    add_command(
        "triage",
        _triage,
        *triage_options,
        working_set=working_set_help,
        log="CSV log, file or folder",
        queue="folder or .csv file",
    )
    add_command(
        "judge",
        _judge,
        _queue_options,
        _client_options,
        _sheet_options,
        sheet="folder for the sheets, or their files, such as review.csv or review-{queue_id}.csv",
        replies="table of raw replies, which a client adds to; without a client, its replies are the answers",
    )
    compare_parser = add_command(
        "compare-judges",
        _compare_judges,
        _queue_options,
        _client_options,
        replies="table of both judges' raw replies",
        output="folder for the verdicts side by side",
    )
    for setting in ("endpoint", "model", "key-variable", "name"):
        compare_parser.add_argument(
            f"--other-{setting}", help=f"the second judge's {setting}, if it differs"
        )
    merge_parser = add_command(
        "merge-labels",
        _merge_labels,
        _corpus_options,
        _flag_options,
        output="folder for labels, quarantine",
    )
    merge_parser.add_argument(
        "--sheets", nargs="+", help="the edited sheets: CSV files, folders or patterns"
    )
    merge_parser.add_argument(
        "--queue-rows",
        help="instead of sheets: table of queue rows with the annotators' cells",
    )
    merge_parser.add_argument(
        "--queue-files", help="with that: table of returned CSV files"
    )
    merge_parser.set_defaults(source_split="")
    retrain_parser = add_command(
        "retrain",
        _retrain,
        working_set=working_set_help,
        vectors="table of vectors by id",
        labels="table that merge-labels wrote",
        log="CSV log, file or folder",
        queue="folder or .csv file for the next queue",
    )
    retrain_parser.add_argument(
        "--run-type",
        default="after review",
        help="the run's name in the log (default: %(default)s)",
    )
    retrain_parser.add_argument(
        "--queue-size",
        type=int,
        default=QUEUE_SIZE,
        help="claims to review (default: %(default)s)",
    )
    retrain_parser.add_argument(
        "--width",
        type=int,
        default=VECTOR_WIDTH,
        help="numbers per vector (default: %(default)s)",
    )
    run_parser = add_command(
        "run",
        _run,
        *prepare_options,
        *triage_options,
        _client_options,
        _sheet_options,
        output="folder for all it writes",
    )
    run_parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    run_parser.add_argument(
        "--refresh",
        action="store_true",
        help="do all stages again if the corpus has changed",
    )
    run_parser.add_argument("--log", help="folder of a CSV log that several runs share")
    encode_parser = add_command(
        "encode",
        _encode,
        _corpus_options,
        _encoder_options,
        vectors="table of vectors by id",
    )
    encode_parser.add_argument("--save-every", type=int, help="claims between saves")
    encode_parser.set_defaults(source_split="")
    add_command(
        "relabel",
        _relabel,
        _corpus_options,
        _flag_options,
        working_set=working_set_help,
    ).set_defaults(source_split="")
    add_command(
        "extend-pool",
        _extend_pool,
        _corpus_options,
        _flag_options,
        working_set=working_set_help,
    )
    bucket_parser = add_command(
        "bucket-corpus",
        _bucket_corpus,
        _corpus_options,
        output="folder for the bucketed corpus",
    )
    bucket_parser.add_argument(
        "--buckets", type=int, help="number of files (default: the shuffle partitions)"
    )
    bucket_parser.set_defaults(source_split="")
    query_parser = add_command(
        "query", _query, tables="folder that holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output",
        help="folder for the result as Parquet (default: show its first rows)",
    )
    return parser
