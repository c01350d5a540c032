"""Streaming upserts that replace the days affected by each micro-batch.

Writes are idempotent, so a micro-batch can safely be replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equipoise.functions.scores import is_finite
from equipoise.jobs.deliveries import CurrentCohort, affected_days
from equipoise.matching.days import (
    matching_branch,
    day_counts,
    distinct_subjects,
    treated_days,
)
from equipoise.matching.fallback import build_fallback_sets
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import top_n_per_group
from equipoise.plans.staging import materialize
from equipoise.session import settings, get_shuffle_partitions
from equipoise.sources.day_table import DayTable
from equipoise.streaming.running import start
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# With any lower byte limit, Spark recomputes the Arrow batch size after every row. For narrow, key-only
# rows that costs more than copying them, and the record limit alone is sufficient.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
}


def count_arriving_days(
    rows: DataFrame,
    folder: str,
    spec: CohortSpec = STUDY_SPEC,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each day's arm counts and `branch` column in the `DayTable` at `folder`.

    For deduplication, every row's identity key is kept in the state store (RocksDB unless the session
    overrides it). `state_partitions` defaults to the session's shuffle partition count and cannot
    change after the first run.
    """
    spark = rows.sparkSession
    table = DayTable(spark, folder, spec.day_key)
    valid_df = rows.where(spec.has_arm & F.isnotnull(spec.index_time))
    subjects_df = _drop_local_duplicates(
        valid_df.select(*spec.identity, spec.treatment)
    )
    counts_df = day_counts(distinct_subjects(subjects_df, [], spec), spec).withColumn(
        "branch", matching_branch()
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    state_conf = {
        key: spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    state_conf["spark.sql.shuffle.partitions"] = (
        state_partitions or get_shuffle_partitions(spark)
    )
    with settings(spark, state_conf | _ARROW_BATCH_CONF):
        return start(writer, f"{folder}/progress", every)


def upsert_arriving_deliveries(
    deliveries: DataFrame,
    folder: str,
    spec: CohortSpec = STUDY_SPEC,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert deliveries into the `CurrentCohort` at `folder`, keeping the latest version of each row."""
    cohort = CurrentCohort(deliveries.sparkSession, folder, spec)
    writer = deliveries.writeStream.foreachBatch(
        lambda batch_df, _: cohort.upsert(batch_df)
    )
    return start(writer, f"{folder}/progress", every)


def match_arriving_singletons(
    rows: DataFrame,
    folder: str,
    spec: CohortSpec = STUDY_SPEC,
    rule: MatchRule = DEFAULT_MATCH_RULE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain fallback matches for days with a single treated row in the `DayTable` at `folder`.

    An unbounded number of controls can arrive before a day's first treated row. That is too large for
    per-key streaming state, so rows that can still affect the result are buffered in a second table.
    """
    matches_table = DayTable(rows.sparkSession, folder, spec.day_key)
    pending_table = DayTable(rows.sparkSession, f"{folder}/waiting", spec.day_key)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days_df = materialize(affected_days(batch_df, spec))
        combined_df = (
            pending_table.read(days_df).unionByName(batch_df)
            if pending_table.exists()
            else batch_df
        )
        candidates_df = materialize(_prune_closed_days(combined_df, spec))
        matched_df = matches_table.replace(
            build_fallback_sets(candidates_df, spec, rule), days_df
        )
        # Once a day has a treated row, its unmatched controls can never be selected later, so drop them.
        pending_df = candidates_df.where(spec.is_treated | F.isnull("alone")).drop(
            "alone"
        )
        pending_table.replace(
            pending_df.union(
                matched_df.where(spec.is_control).select(*pending_df.columns)
            ),
            days_df,
        )

    is_eligible = F.isnotnull(spec.index_time) & (
        spec.is_treated | (spec.is_control & is_finite(spec.score))
    )
    eligible_df = rows.where(is_eligible).select(
        *spec.matching_columns, spec.day.alias(DAY_COLUMN)
    )
    return start(
        eligible_df.writeStream.foreachBatch(process_batch), f"{folder}/progress", every
    )


def _prune_closed_days(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    """Keep just two treated rows for days with two or more, which permanently rules out fallback matching.

    For a control, `alone` is true if its day has one treated row and null if it has none.
    """
    controls_df = Lookup(treated_days(rows, spec)).attach(
        rows.where(spec.is_control), spec.day_key, "left"
    )
    treated_df = top_n_per_group(
        rows.where(spec.is_treated).distinct(), spec.day_key, spec.identity, 2
    ).drop("place")
    return treated_df.unionByName(
        controls_df.where("alone IS NOT FALSE").distinct(), allowMissingColumns=True
    )


def _drop_local_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch to limit skew, as streaming `distinct` shuffles a row's duplicates to one task."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())
