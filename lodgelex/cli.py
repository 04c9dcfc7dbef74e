"""CLI for individual stages, full builds, feature store maintenance and streaming jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lodgelex.errors import InvalidSettingError, LodgelexError, ValidationError
from lodgelex.operators.column_contracts import load_contract
from lodgelex.operators.features import (
    review_features,
    with_clean_review,
    normalize_column_names,
)
from lodgelex.plans import (
    feature_store,
    ingest,
    rebuild,
    refresh,
    releases,
    training,
    vectorize,
)
from lodgelex.plans.exports import EXPORT_FORMATS, build_export
from lodgelex.plans.promotion import retrain_and_promote
from lodgelex.plans.workspace import FEATURE_TABLE, FIRST_VERSION, Workspace
from lodgelex.queries.catalog import all_queries
from lodgelex.session import build_session
from lodgelex.settings import (
    BuildSettings,
    LabelThresholds,
    ReviewRules,
    SplitSettings,
    VectorizerSettings,
)
from lodgelex.sources import files, tables
from lodgelex.sources.database import DatabaseStore
from lodgelex.sources.formats import read_parquet_parallel
from lodgelex.streaming import features, monitors, scoring
from lodgelex.streaming.feed import read_feed
from lodgelex.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

FEATURE_STREAMS = ("raw-files", "features", "sound-features", "latest-features")
MONITORS = {
    "daily-quality": monitors.DailyQuality,
    "class-shares": monitors.WeeklyClassShares,
    "term-frequencies": monitors.TermFrequencies,
}
SCORING_STREAMS = {
    "vectors": scoring.stream_vectors,
    "predictions": scoring.stream_predictions,
}


def _add_raw_options(parser: Parser, required: bool = True) -> None:
    parser.add_argument(
        "--raw", required=required, help="a file or folder of raw reviews"
    )
    parser.add_argument("--raw-format", choices=EXPORT_FORMATS, default="csv")
    _add_header_option(parser)


def _add_header_option(parser: Parser) -> None:
    parser.add_argument(
        "--fold-header-case",
        action="store_true",
        help="accept column names in any case",
    )


def _add_threshold_options(parser: Parser) -> None:
    parser.add_argument(
        "--neutral-floor", type=float, default=LabelThresholds.neutral_floor
    )
    parser.add_argument(
        "--positive-floor", type=float, default=LabelThresholds.positive_floor
    )


def _add_feature_options(parser: Parser) -> None:
    _add_threshold_options(parser)
    parser.add_argument("--lowest-score", type=float, default=ReviewRules.lowest_score)
    parser.add_argument(
        "--highest-score", type=float, default=ReviewRules.highest_score
    )
    parser.add_argument(
        "--placeholder",
        action="append",
        help="a phrase that stands for a blank half; repeatable",
    )


def _add_split_options(parser: Parser) -> None:
    parser.add_argument(
        "--test-size",
        type=float,
        default=SplitSettings.test_size,
        help="a share or a row count",
    )
    parser.add_argument("--random-state", type=int, default=SplitSettings.random_state)


def _add_vectorizer_options(parser: Parser) -> None:
    parser.add_argument(
        "--max-features",
        type=int,
        default=VectorizerSettings.max_features,
        help="0 for no cap",
    )
    parser.add_argument("--min-df", type=int, default=VectorizerSettings.min_df)
    parser.add_argument("--ngram-max", type=int, default=VectorizerSettings.ngram_max)
    parser.add_argument(
        "--plain-tf", action="store_true", help="weigh a count c as c, not 1+ln(c)"
    )


def _add_contract_option(parser: Parser) -> None:
    parser.add_argument(
        "--contract", help="a JSON column contract in place of the packaged one"
    )


def _add_table_option(parser: Parser) -> None:
    parser.add_argument(
        "--table", default=FEATURE_TABLE, help="the name of the feature table"
    )


def _add_label_option(parser: Parser) -> None:
    parser.add_argument(
        "--label", default=FIRST_VERSION, help="the label of the version"
    )


def _add_feed_option(parser: Parser) -> None:
    parser.add_argument(
        "--feed", required=True, help="Parquet events of new and edited reviews"
    )


def _get_label_thresholds(args: Arguments) -> LabelThresholds:
    return LabelThresholds(args.neutral_floor, args.positive_floor)


def _get_review_rules(args: Arguments) -> ReviewRules:
    placeholders = (args.placeholder, args.placeholder) if args.placeholder else ()
    return ReviewRules(
        *placeholders, lowest_score=args.lowest_score, highest_score=args.highest_score
    )


def _get_raw_keys(args: Arguments) -> list[str]:
    return ["file_id" if args.raw_format == "csv" else "review_id"]


def _get_vectorizer_settings(args: Arguments) -> VectorizerSettings:
    max_features = args.max_features or None
    return VectorizerSettings(
        max_features, args.min_df, args.ngram_max, not args.plain_tf
    )


def _get_split_settings(args: Arguments) -> SplitSettings:
    return SplitSettings(args.test_size, args.random_state)


def _settings(args: Arguments) -> BuildSettings:
    return BuildSettings(
        _get_label_thresholds(args),
        _get_split_settings(args),
        _get_vectorizer_settings(args),
        _get_review_rules(args),
    )


def _read_parquet(workspace: Workspace, path: str) -> DataFrame:
    files.require_exists(workspace.spark, path)
    return read_parquet_parallel(workspace.spark, path)


def _load_raw_reviews(workspace: Workspace, args: Arguments) -> DataFrame:
    if args.raw is None:
        raise InvalidSettingError(
            "there is no interim layer yet; give --raw to build it from"
        )
    if args.raw_format == "parquet":
        return normalize_column_names(
            _read_parquet(workspace, args.raw), args.fold_header_case
        )
    return ingest.land_raw_files(workspace, args.raw, args.fold_header_case)


def _rebuild(workspace: Workspace, args: Arguments) -> None:
    """Update all data layers from the raw reviews, or resume an interrupted build."""
    settings = _settings(args)
    contract = load_contract(args.contract)
    if args.raw_format == "csv":
        rebuild.rebuild(
            workspace, args.raw, settings, args.label, args.fold_header_case, contract
        )
    else:
        rebuild.rebuild_from_table(
            workspace,
            _load_raw_reviews(workspace, args),
            settings,
            args.label,
            contract,
        )


def _build_export(workspace: Workspace, args: Arguments) -> None:
    """Build and validate an export that uses the review source's column names."""
    settings = BuildSettings(_get_label_thresholds(args), rules=_get_review_rules(args))
    build_export(workspace, args.raw, args.raw_format, settings)


def _build_features(workspace: Workspace, args: Arguments) -> None:
    """Clean, tokenize and label the raw reviews, and write the interim CSV."""
    ingest.build_interim(
        workspace,
        _load_raw_reviews(workspace, args),
        _get_label_thresholds(args),
        rules=_get_review_rules(args),
    )


def _validate(workspace: Workspace, args: Arguments) -> None:
    """Validate features built from the raw reviews. Errors exit with status 1; warnings do not."""
    contract = load_contract(args.contract)
    rules = _get_review_rules(args)
    features_df = review_features(
        _load_raw_reviews(workspace, args), _get_label_thresholds(args), rules=rules
    )
    files_failed = (
        args.raw_format == "csv" and ingest.report_verdicts(workspace, rules).n_failed
    )
    ingest.require_valid(workspace, features_df, contract, rules, _get_raw_keys(args))
    if files_failed:
        raise ValidationError("some files have faulty headers or records")


def _load_store(workspace: Workspace, args: Arguments) -> None:
    """Load the interim CSV into the feature table, building the CSV first if it is missing."""
    interim_df = feature_store.load_interim(
        workspace,
        lambda: _load_raw_reviews(workspace, args),
        _get_label_thresholds(args),
        _get_review_rules(args),
    )
    if args.jdbc_url:
        DatabaseStore(workspace.spark, args.jdbc_url).save(
            interim_df, args.table, args.mode
        )
    else:
        feature_store.store_features(workspace, interim_df, args.table, args.mode)


def _quarantine(workspace: Workspace, args: Arguments) -> None:
    """Store features for valid raw reviews and quarantine the invalid ones."""
    feature_store.store_with_quarantine(
        workspace,
        _load_raw_reviews(workspace, args),
        args.table,
        _get_label_thresholds(args),
        _get_review_rules(args),
        _get_raw_keys(args),
    )


def _vectorize(workspace: Workspace, args: Arguments) -> None:
    """Split the feature table, fit TF-IDF on the training split and vectorize both splits."""
    if args.jdbc_url:
        features_df = DatabaseStore(workspace.spark, args.jdbc_url).snapshot(args.table)
    else:
        features_df = workspace.feature_table(args.table).read()
    vectorize.vectorize(features_df, workspace.version(args.label), _settings(args))


def _train(workspace: Workspace, args: Arguments) -> None:
    """Train the sentiment classifier on a version's training vectors and evaluate it."""
    training.train_and_test(
        workspace.version(args.label), args.kind, args.max_text_share
    )


def _retrain(workspace: Workspace, args: Arguments) -> None:
    """Train a new version on the feature table; promote it only if it beats the serving version."""
    texts_df = with_clean_review(
        _read_parquet(workspace, args.texts), "review_text", _get_review_rules(args)
    )
    features_df = workspace.feature_table(args.table).read()
    retrain_and_promote(
        workspace, features_df, args.label, texts_df, _settings(args), args.kind
    )


def _classify(workspace: Workspace, args: Arguments) -> None:
    """Classify the latest record for each review in a feed using a version's saved models."""
    version = workspace.version(args.label)
    feed_df = _read_parquet(workspace, args.feed)
    training.classify_backlog(version, feed_df, workspace.output(args.output))


def _merge_edits(workspace: Workspace, args: Arguments) -> None:
    """Merge a feed of review inserts, updates and deletes into the feature table."""
    feed_df = _read_parquet(workspace, args.feed)
    table = workspace.feature_table(args.table)
    feature_store.merge_backlog(
        table, feed_df, _get_label_thresholds(args), _get_review_rules(args)
    )


def _relabel(workspace: Workspace, args: Arguments) -> None:
    """Recompute the feature table's sentiment labels with the given thresholds."""
    n_rows = workspace.feature_table(args.table).relabel(_get_label_thresholds(args))
    logger.info("relabelled %d reviews", n_rows)


def _refresh_vectorizer(workspace: Workspace, args: Arguments) -> None:
    """Fit a vectorizer on the full feature table, or incrementally update an earlier one."""
    table = workspace.feature_table(args.table)
    version = workspace.version(args.label)
    if args.since:
        model = refresh.refresh_vectorizer(
            table, workspace.version(args.since), version
        )
    else:
        model = refresh.fit_refreshable(table, version, _get_vectorizer_settings(args))
    if args.vectors:
        refresh.store_vectors(table, version)
    logger.info(
        "%s has %d terms from %d reviews",
        args.label,
        model.n_features,
        model.n_documents,
    )


def _create_version(workspace: Workspace, args: Arguments) -> None:
    """Save the features, training split and vectorizer for the raw reviews as a new version."""
    releases.create_release(
        workspace.version(args.label),
        _load_raw_reviews(workspace, args),
        _settings(args),
    )


def _restore_version(workspace: Workspace, args: Arguments) -> None:
    """Verify a released version and restore the feature table from it."""
    release = releases.restore_release(workspace.version(args.label))
    thresholds = release.settings.cuts
    feature_store.store_features(
        workspace, release.features, args.table, cuts=thresholds
    )


def _run_query(workspace: Workspace, args: Arguments) -> None:
    """Run a predefined query on a directory of Parquet tables; save the result under its name."""
    output = workspace.output(args.name)
    n_rows = output.save(all_queries()[args.name](workspace.spark, args.data))
    output.read().show(truncate=60)
    logger.info("wrote %d rows to %s", n_rows, output.path)


def _run_stream(workspace: Workspace, args: Arguments) -> None:
    """Process files added to a directory since the last run, or watch it continuously."""
    _start_stream(workspace, args).awaitTermination()


def _start_stream(workspace: Workspace, args: Arguments) -> StreamingQuery:
    spark = workspace.spark
    table = workspace.feature_table(args.table)
    thresholds = _get_label_thresholds(args)
    rules = _get_review_rules(args)
    stream_run = StreamRun.beside(table, args.job, args.interval)
    if args.job == "raw-files":
        return features.stream_valid_files(
            workspace,
            args.source,
            table,
            stream_run,
            thresholds,
            rules,
            args.fold_header_case,
        )
    feed_df = read_feed(spark, args.source)
    if args.job == "latest-features":
        return features.stream_latest_features(
            feed_df, table, stream_run, thresholds, rules
        )
    output = workspace.output(f"streamed-{args.job}")
    stream_run = StreamRun.beside(output, args.job, args.interval)
    if args.job in MONITORS:
        return MONITORS[args.job](spark, output.path, rules).start(feed_df, stream_run)
    if args.job in SCORING_STREAMS:
        return SCORING_STREAMS[args.job](
            feed_df, workspace.version(args.label), output, stream_run
        )
    if args.job == "sound-features":
        quarantine = workspace.output("streamed-quarantine")
        return features.stream_with_quarantine(
            feed_df, output, quarantine, stream_run, thresholds, rules
        )
    return features.stream_features(feed_df, output, stream_run, thresholds, rules)


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(prog="lodgelex", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--root", required=True, help="the folder of the data layers"
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    fit_options = (
        _add_label_option,
        _add_feature_options,
        _add_split_options,
        _add_vectorizer_options,
    )
    add_command(
        "rebuild", _rebuild, _add_raw_options, _add_contract_option, *fit_options
    )
    add_command("build-export", _build_export, _add_raw_options, _add_feature_options)
    add_command(
        "build-features", _build_features, _add_raw_options, _add_feature_options
    )
    add_command(
        "validate",
        _validate,
        _add_raw_options,
        _add_feature_options,
        _add_contract_option,
    )
    load_parser = add_command(
        "load-store", _load_store, _add_feature_options, _add_table_option
    )
    _add_raw_options(load_parser, required=False)
    load_parser.add_argument("--mode", choices=tables.SAVE_MODES, default="replace")
    for stage_parser in (
        load_parser,
        add_command("vectorize", _vectorize, _add_table_option, *fit_options),
    ):
        stage_parser.add_argument(
            "--jdbc-url", help="the feature table is in this SQL database"
        )
    train_parser = add_command("train", _train, _add_label_option)
    train_parser.add_argument(
        "--max-text-share",
        type=float,
        help="the most that all copies of one text may weigh",
    )
    retrain_parser = add_command("retrain", _retrain, _add_table_option, *fit_options)
    retrain_parser.add_argument(
        "--texts", required=True, help="independently labelled Parquet texts"
    )
    for model_parser in (train_parser, retrain_parser):
        model_parser.add_argument(
            "--kind", choices=training.CLASSIFIER_KINDS, default="bayes"
        )
    classify_parser = add_command(
        "classify", _classify, _add_label_option, _add_feed_option
    )
    classify_parser.add_argument(
        "--output", default="predictions", help="the name of the result table"
    )
    add_command(
        "quarantine",
        _quarantine,
        _add_raw_options,
        _add_feature_options,
        _add_table_option,
    )
    add_command(
        "merge-edits",
        _merge_edits,
        _add_feed_option,
        _add_feature_options,
        _add_table_option,
    )
    add_command("relabel", _relabel, _add_threshold_options, _add_table_option)
    refresh_parser = add_command(
        "refresh",
        _refresh_vectorizer,
        _add_table_option,
        _add_label_option,
        _add_vectorizer_options,
    )
    refresh_parser.add_argument(
        "--since", help="the version to start from, whose settings are kept"
    )
    refresh_parser.add_argument(
        "--vectors", action="store_true", help="also store every review's vector"
    )
    add_command("cut-version", _create_version, _add_raw_options, *fit_options)
    add_command(
        "restore-version", _restore_version, _add_label_option, _add_table_option
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    stream_options = (
        _add_header_option,
        _add_feature_options,
        _add_table_option,
        _add_label_option,
    )
    stream_parser = add_command("stream", _run_stream, *stream_options)
    stream_parser.add_argument(
        "job", choices=(*FEATURE_STREAMS, *MONITORS, *SCORING_STREAMS)
    )
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("lodgelex").setLevel(logging.INFO)
    try:
        args.run(Workspace(build_session(), args.root), args)
    except (LodgelexError, FileNotFoundError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
