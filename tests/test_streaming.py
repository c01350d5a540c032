"""Streaming tests that restart each job between input batches and force it to replay its last micro-batch."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from equipoise.jobs.deliveries import CurrentCohort
from equipoise.models.scoring import score_subjects
from equipoise.operators.preparation import prepare_rows, get_rejected_lines
from equipoise.session import settings
from equipoise.sources.datasets import read_dataset
from equipoise.sources.day_table import DayTable
from equipoise.streaming import appends, upserts
from equipoise.streaming.running import read_parquet_stream, finish
from tests.by_hand import subject
from tests.made_up import make_cohort_df, make_deliveries_df
from tests.support import assert_same_rows, data_dir


class StreamHarness:
    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def deliver(self, df, start_job) -> None:
        """Append input rows and restart the job as if it had crashed just before committing its last micro-batch."""
        for commit_dir in Path(self.output).glob("progress/**/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commit_dir.iterdir()
                if entry.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commit_dir / name).unlink(missing_ok=True)
        df.coalesce(1).write.mode("append").parquet(self.inbox)
        queries = start_job(
            read_parquet_stream(self.spark, self.inbox, df.schema, files_per_batch=1),
            self.output,
        )
        finish(*queries if isinstance(queries, list) else [queries])


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_lines_are_prepared_or_rejected_exactly_once(spark, feed):
    lines_df = read_dataset(spark, data_dir("sf0.001"), "source_lines")
    for parity in (1, 0):
        feed.deliver(
            lines_df.where(F.col("line_id") % 2 == parity),
            appends.prepare_arriving_lines,
        )
    assert_same_rows(
        spark.read.parquet(f"{feed.output}/cohort"), prepare_rows(lines_df)
    )
    assert_same_rows(
        spark.read.parquet(f"{feed.output}/rejects"), get_rejected_lines(lines_df)
    )


def test_input_rows_are_scored_exactly_once(spark, feed):
    df, model_df = (
        read_dataset(spark, data_dir("sf0.001"), name)
        for name in ("study_cohort", "stored_model")
    )
    for _ in range(2):
        feed.deliver(
            df,
            lambda stream_df, output_dir: appends.start_scoring_stream(
                stream_df, model_df, output_dir
            ),
        )
    assert_same_rows(
        spark.read.parquet(f"{feed.output}/scores"),
        score_subjects(df.union(df), model_df),
    )


def test_stream_is_salted_when_models_are_too_large_to_broadcast(
    spark, feed, tight_limits
):
    df, model_df = (
        read_dataset(spark, data_dir("sf0.001"), name)
        for name in ("study_cohort", "stored_model")
    )
    df = df.where("aid = 'RA' AND yr = 2018")
    feed.deliver(
        df,
        lambda stream_df, output_dir: appends.start_scoring_stream(
            stream_df, model_df, output_dir
        ),
    )
    scores_df = spark.read.parquet(f"{feed.output}/scores")
    assert_same_rows(scores_df, score_subjects(df, model_df))
    assert scores_df.select(F.input_file_name()).distinct().count() > 1


def test_day_counts_deduplicate_across_batches_and_accept_late_rows(spark, feed):
    def deliver_and_get_counts(*rows):
        feed.deliver(make_cohort_df(spark, rows), upserts.count_arriving_days)
        return {
            row.index_day.day: row[3:]
            for row in DayTable(spark, feed.output).read().collect()
        }

    first_batch = [subject(1, True, 0.5, day=1), subject(2, False, 0.5, day=30)]
    assert deliver_and_get_counts(*first_batch) == {
        1: (1, 0, "singleton"),
        30: (0, 1, "no_treated"),
    }
    assert deliver_and_get_counts(*first_batch) == {
        1: (1, 0, "singleton"),
        30: (0, 1, "no_treated"),
    }
    assert deliver_and_get_counts(subject(1, True, 0.5, day=1, hour=9)) == {
        1: (2, 0, "greedy"),
        30: (0, 1, "no_treated"),
    }


def test_day_counts_filter_and_pre_deduplicate_in_row_limited_arrow_batches(
    spark, feed
):
    null_date = subject(2, True, 0.5)._replace(index_dt=None)
    unknown_arm = subject(3, True, 0.5)._replace(vax="")
    df = make_cohort_df(spark, [subject(1, True, 0.5), null_date, unknown_arm] * 12_000)
    df.coalesce(1).write.parquet(feed.inbox)
    conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "1k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "0",
    }
    with settings(spark, conf):
        query = upserts.count_arriving_days(
            read_parquet_stream(spark, feed.inbox, df.schema, 1), feed.output
        )
        finish(query)
        assert {key: spark.conf.get(key) for key in conf} == conf
    (dedup_state,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert (
        dedup_state.numRowsUpdated,
        dedup_state.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 1)


def test_day_counts_keep_null_keys_and_skip_batches_without_valid_rows(spark, feed):
    def deliver_and_get_counts(*rows):
        feed.deliver(make_cohort_df(spark, rows), upserts.count_arriving_days)
        return {
            (row.aid, row.yr): row[3:]
            for row in DayTable(spark, feed.output).read().collect()
        }

    treated = subject(1, True, 0.5)
    invalid_rows = [
        treated._replace(index_dt=None),
        treated._replace(vax=None),
        treated._replace(vax="vaccinated"),
    ]
    assert deliver_and_get_counts(*invalid_rows) == {}
    edge_case_rows = [
        treated,
        subject(1, False, 0.5),
        subject(None, True, 0.5),
        treated._replace(aid=None, yr=None),
    ]
    expected = {("RA", 2021): (2, 1, "greedy"), (None, None): (1, 0, "singleton")}
    assert (
        deliver_and_get_counts(*edge_case_rows, *invalid_rows, *edge_case_rows)
        == expected
    )
    assert deliver_and_get_counts() == expected


def test_singleton_matches_are_inserted_updated_and_retracted(spark, feed):
    def deliver_and_get_matched_ids(*rows):
        feed.deliver(make_cohort_df(spark, rows), upserts.match_arriving_singletons)
        return sorted(
            row.enrolid for row in DayTable(spark, feed.output).read().collect()
        )

    treated = subject(1, True, 0.5)
    assert (
        deliver_and_get_matched_ids(*(subject(10 + n, False, n / 10) for n in range(4)))
        == []
    )
    assert deliver_and_get_matched_ids(treated) == [1, 11, 12, 13]
    assert deliver_and_get_matched_ids(treated, subject(14, False, 0.51)) == [
        1,
        12,
        13,
        14,
    ]
    assert deliver_and_get_matched_ids(subject(2, True, None)) == []
    assert deliver_and_get_matched_ids(treated, subject(15, False, 0.5)) == []


def test_upsert_does_not_overwrite_newer_delivery_with_older(spark, feed):
    newer = {(9, 1): subject(1, True, 0.9)}
    older = {(2, 2): subject(1, True, 0.2), (2, 3): subject(2, True, 0.3)}
    for deliveries in (newer, older):
        feed.deliver(
            make_deliveries_df(spark, deliveries), upserts.upsert_arriving_deliveries
        )
    current_df = CurrentCohort(spark, feed.output).read()
    assert_same_rows(
        current_df.select("enrolid", "pscore", "delivery_id"),
        [(1, 0.9, 1), (2, 0.3, 3)],
    )
