"""Command-line interface. Run with `python -m equipoise <command> ...` or through `spark-submit`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from equipoise.jobs import comparison, matching, preparation, scoring
from equipoise.queries import available
from equipoise.session import create_session_builder
from equipoise.sources.database import Database
from equipoise.sources.extracts import read_lines
from equipoise.study import DEFAULT_SEED, DEFAULT_MATCH_RULE, MatchRule

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_SOURCE_HELP = "a table name, or the path of a Parquet dataset (anything with a slash)"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in available().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("equipoise").setLevel(logging.INFO)
    builder = create_session_builder(f"equipoise {options.command}")
    spark = (builder.enableHiveSupport() if options.hive else builder).getOrCreate()
    options.run(spark, options).show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="equipoise", description="Score, match and compare study cohorts."
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep table names in a Hive metastore between runs",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        *sources: str,
        seeded: bool = False,
        **arg_help: str,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument, description in (
            dict.fromkeys(sources, _SOURCE_HELP) | arg_help
        ).items():
            command.add_argument(argument, help=description)
        if seeded:
            command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        return command

    table_help = "the table to replace"
    folder_help = "the folder to publish to"
    for command in (
        add_command("prepare", _prepare, "source", seeded=True, target=table_help),
        add_command(
            "check-migration",
            _check_migration,
            "source",
            seeded=True,
            namespace="where the stages are stored",
        ),
    ):
        command.add_argument(
            "--csv", action="store_true", help="the source is a folder of CSV extracts"
        )
    add_command(
        "validate", _validate, "source", target="the table for the offending rows"
    )
    add_command("score-cloglog", _score_cloglog, "source", target=table_help)
    for command, default_key in (
        (
            add_command(
                "score-in-database",
                _score_in_database,
                source="the cohort's table",
                target=table_help,
            ),
            "row_id",
        ),
        (
            add_command(
                "search-penalty",
                _search_penalty,
                "source",
                target="the table for the best model",
            ),
            "row_id",
        ),
        (
            add_command(
                "predict",
                _predict,
                "source",
                model="the table of a saved ridge model",
                target=table_help,
            ),
            "case_id",
        ),
        (
            add_command(
                "score-ridge", _score_ridge, "source", seeded=True, target=table_help
            ),
            "row_id",
        ),
        (
            add_command(
                "evaluate-ridge",
                _evaluate_ridge,
                "source",
                seeded=True,
                target=table_help,
            ),
            "row_id",
        ),
        (
            add_command("compare", _compare, "cloglog", "logit", target=table_help),
            "case_id",
        ),
    ):
        command.add_argument(
            "--key", default=default_key, help="the column that identifies a row"
        )

    match_parser = add_command(
        "match", _match, "source", seeded=True, folder=folder_help
    )
    match_parser.add_argument(
        "--cohort",
        nargs=2,
        metavar=("CODE", "YEAR"),
        help="only this cohort, or whose table it is",
    )
    match_parser.add_argument(
        "--scored",
        action="store_true",
        help="use the source's scores instead of fitting",
    )
    by_day_parser = add_command(
        "match-by-day", _match_by_day, "source", seeded=True, folder=folder_help
    )
    by_day_parser.add_argument(
        "--rows-per-commit",
        type=int,
        help="the most that a stop loses; by default a quarter",
    )
    for command in (match_parser, by_day_parser):
        command.add_argument(
            "--controls", type=int, default=DEFAULT_MATCH_RULE.controls
        )
        command.add_argument(
            "--caliper", type=float, default=DEFAULT_MATCH_RULE.caliper
        )
        command.add_argument(
            "--absolute", action="store_true", help="the caliper is in score units"
        )
        command.add_argument(
            "--order", choices=("random", "closest"), default=DEFAULT_MATCH_RULE.order
        )
        command.add_argument(
            "--max-days",
            type=int,
            help="match only each cohort's first days, for a trial",
        )

    subparsers.add_parser("list", help="Describe the ready-made queries.")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(available()), metavar="name", help="a name from `list`"
    )
    query_parser.add_argument(
        "data_dir", help="the folder with the study's Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn raw lines into the model cohort."""
    return preparation.prepare_cohort(
        spark, _read_source_lines(spark, options), options.target, options.seed
    )


def _check_migration(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Prepare raw lines, score them with both models and compare; resumes after a stop."""
    return comparison.check_migration(
        spark, _read_source_lines(spark, options), options.namespace, options.seed
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the defects of each study cohort."""
    return preparation.validate_cohort(
        spark, _rows(spark, options.source), options.target
    )


def _score_cloglog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit the complementary log-log model and store its scores."""
    return scoring.score_cloglog(spark, _rows(spark, options.source), options.target)


def _score_in_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a cohort in the database that the Spark settings name, and store the scores there."""
    return scoring.score_in_database(
        spark,
        Database.of_session(spark),
        options.source,
        options.target,
        key=options.key,
    )


def _search_penalty(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Choose the ridge penalty by cross-validation and save that model."""
    return scoring.search_penalty(
        spark, _rows(spark, options.source), options.target, key=options.key
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the predictions of a saved ridge model."""
    return scoring.predict(
        spark, options.model, _rows(spark, options.source), options.target, options.key
    )


def _score_ridge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train the ridge logistic model and store its predictions."""
    return scoring.score_ridge(
        spark, _rows(spark, options.source), options.target, options.seed, options.key
    )


def _evaluate_ridge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate the ridge logistic model on held-out rows."""
    return scoring.evaluate_ridge(
        spark, _rows(spark, options.source), options.target, options.seed, options.key
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare two models' score tables."""
    score_dfs = _rows(spark, options.cloglog), _rows(spark, options.logit)
    return comparison.compare_scores(spark, *score_dfs, options.target, options.key)


def _match(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build and publish matched cohorts."""
    job = (
        matching.match_scored_cohort
        if options.scored
        else matching.build_matched_cohort
    )
    cohort = options.cohort and (options.cohort[0], int(options.cohort[1]))
    source_df = _rows(spark, options.source)
    return job(
        spark,
        source_df,
        options.folder,
        cohort,
        rule=_rule(options),
        max_days=options.max_days,
    )


def _match_by_day(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Match a scored cohort's unfinished days; resumes after a stop."""
    limits = {"max_days": options.max_days, "rows_per_commit": options.rows_per_commit}
    return matching.match_by_day(
        spark,
        _rows(spark, options.source),
        options.folder,
        rule=_rule(options),
        **limits,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    result = available()[options.name](spark, options.data_dir)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _rows(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def _read_source_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_lines(spark, options.source)
        if options.csv
        else _rows(spark, options.source)
    )


def _rule(options: argparse.Namespace) -> MatchRule:
    return MatchRule(
        options.controls,
        options.caliper,
        not options.absolute,
        options.order,
        options.seed,
    )
