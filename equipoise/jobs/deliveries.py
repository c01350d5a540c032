"""Incrementally update the scored cohort and its matches with late-arriving and corrected rows.

A delivery is a complete new version of a row, with a `delivery_id` and a `received_at` timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equipoise.functions.days import within_days
from equipoise.matching.caliper import CaliperMatch
from equipoise.matching.days import is_caliper_day
from equipoise.matching.fallback import FALLBACK_ITERATION
from equipoise.plans.joins import Lookup, preaggregate_hot_groups
from equipoise.plans.ordered import top_n_per_group
from equipoise.plans.staging import materialize, stage_as_parquet
from equipoise.sources.day_table import DayTable
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

_VERSION_COLUMNS = ("received_at", "delivery_id")


class CurrentCohort:
    """A scored cohort table that holds the latest row version for each identity key."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: CohortSpec = STUDY_SPEC
    ) -> None:
        self.spec = spec
        self.table = DayTable(spark, folder, spec.day_key)

    def load(self, scored_df: DataFrame) -> None:
        """Write the initial snapshot of the cohort. Any delivery takes precedence over these rows."""
        if self.table.exists():
            raise FileExistsError(f"{self.table.folder} holds a cohort already")
        versions = _repartition_by_date_range(
            _with_version_columns(scored_df, self.spec),
            self.spec,
            lambda df: df.distinct(),
        )
        self.table.replace(_deduplicate(versions, self.spec), in_date_ranges=True)

    def upsert(self, deliveries_df: DataFrame) -> None:
        """Upsert deliveries by rewriting the affected days. Idempotent and independent of delivery order."""
        versions = _with_version_columns(deliveries_df, self.spec)
        if self.table.exists():
            versions = self.table.read(
                affected_days(deliveries_df, self.spec)
            ).unionByName(versions)
        select_latest = partial(
            _latest_versions, identity=_dated_identity_columns(self.spec)
        )
        # Materialize so that sampling for hot keys and range bounds doesn't re-read the affected days.
        versions = _repartition_by_date_range(
            materialize(versions), self.spec, select_latest
        )
        self.table.replace(select_latest(versions), in_date_ranges=True)

    def read(self) -> DataFrame:
        """Return the current rows with their delivery metadata and outcome (kept, updated or inserted)."""
        outcome = F.when(F.isnull("delivery_id"), "kept").when(
            F.col("in_first_cut"), "updated"
        )
        return self.table.read().select(
            *self.spec.scored_columns,
            "delivery_id",
            "received_at",
            outcome.otherwise("inserted").alias("outcome"),
        )


class CurrentMatches:
    """A published matched cohort. Days are matched independently, so it is updated day by day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CohortSpec = STUDY_SPEC,
        rule: MatchRule = DEFAULT_MATCH_RULE,
    ) -> None:
        self.spec, self.rule = spec, rule
        self.table = DayTable(spark, folder, spec.day_key)

    def publish(self, scored_df: DataFrame) -> None:
        """Match every day of the scored cohort and overwrite all previously published days."""
        matcher = CaliperMatch(scored_df, self.spec, self.rule, self.spec.categories)
        self._store(
            matcher, matcher.all_days().where(F.isnotnull(DAY_COLUMN)), rematched=False
        )

    def rematch(self, scored_df: DataFrame, deliveries_df: DataFrame) -> None:
        """Apply the deliveries to the scored rows and rematch the affected days.

        `scored_df` may be the initial snapshot or, after earlier deliveries, the rows of a `CurrentCohort`.
        """
        spec = self.spec
        day_lookup = Lookup(
            affected_days(deliveries_df, spec).where(F.isnotnull(DAY_COLUMN)),
            dates=F.collect_set(DAY_COLUMN),
        )
        affected_df = scored_df.where(
            within_days(
                F.col(spec.index_time),
                map(date.fromisoformat, day_lookup.metrics["dates"]),
            )
        )
        versions = _with_version_columns(affected_df, spec).union(
            _with_version_columns(deliveries_df, spec)
        )
        current_df = stage_as_parquet(
            _latest_versions(
                day_lookup.attach(versions, spec.day_key, "semi"), spec.identity
            )
        )
        matcher = CaliperMatch(
            current_df, spec, self.rule, spec.categories, already_distinct=True
        )
        treated_count = F.count_if(spec.is_treated).alias("treated_rows")
        self._store(
            matcher,
            current_df.groupBy(*spec.day_key).agg(treated_count),
            rematched=True,
        )

    def read(self) -> DataFrame:
        """Return the matched rows with per-day `fallback` and `rematched` flags.

        `iteration` is computed on read because changing one day's matching method renumbers all later days.
        """
        cohort_window = Window.partitionBy(*self.spec.cohort).orderBy(DAY_COLUMN)
        iteration = F.when(
            is_caliper_day(), F.count_if(is_caliper_day()).over(cohort_window)
        )
        days_df = self.table.days().select(
            *self.spec.day_key,
            iteration.otherwise(FALLBACK_ITERATION).cast("int").alias("iteration"),
            (F.col("treated_rows") == 1).alias("fallback"),
            "rematched",
        )
        return Lookup(days_df).attach(self.table.read(), self.spec.day_key)

    def _store(
        self, matcher: CaliperMatch, days_df: DataFrame, rematched: bool
    ) -> None:
        day_metadata_df = days_df.select(
            *self.spec.day_key, "treated_rows", F.lit(rematched).alias("rematched")
        )
        self.table.replace(
            matcher.cohort().drop("iteration"), day_metadata_df, keep_others=rematched
        )


def affected_days(deliveries_df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    return deliveries_df.select(*spec.cohort, spec.day.alias(DAY_COLUMN)).distinct()


def _with_version_columns(df: DataFrame, spec: CohortSpec) -> DataFrame:
    """Project rows to the versioned schema. Input without delivery columns is treated as the initial snapshot."""
    if not set(_VERSION_COLUMNS) <= set(df.columns):
        df = df.withColumns(
            {
                "received_at": F.lit(None).cast("timestamp_ntz"),
                "delivery_id": F.lit(None).cast("bigint"),
            }
        )
    in_initial_snapshot = F.isnull("delivery_id").alias("in_first_cut")
    return df.select(
        *spec.scored_columns,
        *_VERSION_COLUMNS,
        spec.day.alias(DAY_COLUMN),
        in_initial_snapshot,
    )


def _repartition_by_date_range(
    versions: DataFrame,
    spec: CohortSpec,
    preaggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range-partition by date and co-locate all versions of each identity key in a single shuffle.

    A skewed day is split across partitions by subject. A hot key can't be split, so it is pre-aggregated first.
    """
    return preaggregate_hot_groups(
        versions, spec.identity, preaggregate
    ).repartitionByRange(DAY_COLUMN, spec.subject, spec.index_time)


def _dated_identity_columns(spec: CohortSpec) -> list[str]:
    """Return the identity key prefixed by day, so grouping preserves the table's range partitioning and sort order."""
    return [DAY_COLUMN, *spec.cohort, spec.subject, spec.index_time]


def _deduplicate(versions: DataFrame, spec: CohortSpec) -> DataFrame:
    """Drop duplicate rows, reusing the sort the table already requires to avoid the hash table of `distinct`."""
    columns = list(dict.fromkeys([*_dated_identity_columns(spec), *versions.columns]))
    # -0.0 and 0.0 are duplicates. Adding zero normalizes the score regardless of which row is kept.
    normalized_score = (F.col(spec.score) + 0).cast(
        versions.schema[spec.score].dataType
    )
    return (
        top_n_per_group(versions, columns, [DAY_COLUMN], 1)
        .drop("place")
        .withColumn(spec.score, normalized_score)
    )


def _latest_versions(versions: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Return the latest version for each identity key, flagging keys present in the initial snapshot."""
    value_cols = [
        name for name in versions.columns if name not in (*identity, "in_first_cut")
    ]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*_VERSION_COLUMNS)).alias(
        "newest"
    )
    latest_df = versions.groupBy(*identity).agg(
        latest_record, F.max("in_first_cut").alias("in_first_cut")
    )
    return latest_df.select(*identity, "newest.*", "in_first_cut").select(
        *versions.columns
    )
