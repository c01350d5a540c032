"""Caliper matching without replacement, for all cohorts and days at once.

Subjects compete for controls only within a stratum, defined by cohort, day and the exact-match keys.
A single shuffle by stratum therefore replaces a loop over days. Strata that are too large for one
task are split by `equipoise.matching.crowded`, which produces the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equipoise.functions.draws import keyed_sort_hash
from equipoise.matching.crowded import SkewedStrataMatcher
from equipoise.matching.days import (
    day_summary,
    distinct_subjects,
    is_caliper_day,
    number_caliper_days,
    stratum_summary,
)
from equipoise.matching.fallback import build_fallback_sets_from_strata
from equipoise.matching.picking import pair_strata
from equipoise.plans.joins import Lookup
from equipoise.plans.partitions import choose_partition_count
from equipoise.plans.staging import stage_as_parquet
from equipoise.session import task_rows
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)


class CaliperMatch:
    """Match a scored cohort table and expose the results as views for jobs and reports.

    `carry` lists extra columns to pass through matching, which avoids joining them back afterwards.
    On first use, subjects are deduplicated and staged as Parquet. Set `already_distinct` to skip
    this when the rows are already deduplicated and come from a persisted table.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: CohortSpec = STUDY_SPEC,
        rule: MatchRule = DEFAULT_MATCH_RULE,
        carry: Sequence[str] = (),
        already_distinct: bool = False,
    ) -> None:
        self.rows, self.spec, self.rule = rows, spec, rule
        self.already_distinct = already_distinct
        self.carry = tuple(name for name in carry if name not in spec.matching_columns)

    @cached_property
    def subjects(self) -> DataFrame:
        """The deduplicated treated and control rows, with their index day."""
        columns = [*self.spec.matching_columns, *self.carry]
        if self.already_distinct:
            return self.rows.where(self.spec.has_arm).select(
                *columns, self.spec.day.alias(DAY_COLUMN)
            )
        return stage_as_parquet(distinct_subjects(self.rows, columns, self.spec))

    def all_days(self) -> DataFrame:
        return day_summary(self.subjects, self.spec, self.rule)

    def days(self) -> DataFrame:
        """Return the days eligible for caliper matching, with their `caliper`."""
        return (
            self.all_days()
            .where(is_caliper_day())
            .select(*self.spec.day_key, "caliper")
        )

    def numbered_days(self, max_days: int | None = None) -> DataFrame:
        """Return `days` with an `iteration` number, optionally limited to the first `max_days` per cohort."""
        days = number_caliper_days(self.all_days(), self.spec).select(
            *self.spec.day_key, "caliper", "iteration"
        )
        return days if max_days is None else days.where(F.col("iteration") <= max_days)

    def kept(self) -> DataFrame:
        """Return the rows on caliper matching days that remain after trimming."""
        return Lookup(self.days()).attach(self._trimmed(), self.spec.day_key, "semi")

    def pairs(self, days: DataFrame | None = None) -> DataFrame:
        """Return one row per matched pair.

        The output has the stratum key, `treated` and `control` structs with each row's remaining
        fields, `distance`, `pick_no`, `set_size`, `matched_id` and the columns of `days`. A day listed
        more than once, e.g. with different calipers, is matched independently for each entry.
        """
        if days is None:
            return self._pairs(
                self._measured(self._summary()), [*self.spec.day_key, "caliper"]
            )
        return self._pairs(self._measured(self._strata(days)), days.columns)

    def pair_list(self) -> DataFrame:
        """Return the pairs as a flat table of treated and control identifiers with their score distance."""
        return flatten_pairs(self.pairs(), self.spec)

    def sets(self, days: DataFrame | None = None) -> DataFrame:
        """Return one row per matched set member. A treated row has weight 1; its controls' weights sum to 1.

        `distance` is a control's score distance from its treated row, and is null for treated rows.
        """
        return self._sets(self.pairs(days))

    def cohort(self, max_days: int | None = None) -> DataFrame:
        """Return the matched cohort as the union of the caliper and fallback matched sets."""
        spec = self.spec
        strata = self._measured(self._summary(max_days))
        fallback_sets = build_fallback_sets_from_strata(
            strata.where(F.isnotnull("lone_row")), self.subjects, spec, self.rule
        )
        caliper_sets = self._sets(
            self._pairs(strata, [*spec.day_key, "caliper", "iteration"])
        )
        return fallback_sets.unionByName(caliper_sets.drop("distance"))

    def _pairs(self, strata: Lookup, day_columns: Sequence[str]) -> DataFrame:
        spec = self.spec
        max_task_rows = task_rows(self.rows.sparkSession)
        size = F.col("size")
        tie_break = [f"subject.{spec.subject}", f"subject.{spec.index_time}"]
        matchable_strata = strata.where(_is_matched())
        members = matchable_strata.attach(
            self._trimmed(), spec.stratum_key, columns=["stratum", "caliper", "size"]
        )
        members = members.withColumn("is_treated", spec.is_treated)
        num_partitions = choose_partition_count(
            self.rows.sparkSession, strata.metrics["contenders"]
        )
        by_stratum = members.where(size <= max_task_rows).repartition(
            num_partitions, "stratum"
        )
        pairs = _match_whole_strata(
            self._contenders(by_stratum), self.rule.order, tie_break
        )
        if strata.metrics["largest"] > max_task_rows:
            skew_matcher = SkewedStrataMatcher(
                self.rule.order, tie_break, max_task_rows
            )
            pairs = pairs.union(
                skew_matcher.pairs(
                    self._contenders(members.where(size > max_task_rows))
                )
            )

        stratum_columns = [*day_columns, *spec.exact]
        return strata.attach(
            pairs, ["stratum"], columns=[*stratum_columns, "earlier_sets"]
        ).select(
            *stratum_columns,
            *("treated", "control", "pick_no", "set_size"),
            F.abs(F.col("treated")[spec.score] - F.col("control")[spec.score]).alias(
                "distance"
            ),
            (F.col("earlier_sets") + F.col("turn")).alias("matched_id"),
        )

    def _sets(self, pairs: DataFrame) -> DataFrame:
        spec = self.spec
        treated_flags = F.when(F.col("pick_no") == 1, F.lit([True, False])).otherwise(
            F.lit([False])
        )
        is_treated = F.col("is_treated")
        member = F.when(is_treated, F.col("treated")).otherwise(F.col("control"))
        return (
            pairs.withColumn("is_treated", F.explode(treated_flags))
            .withColumns(
                {
                    **{
                        name: member[name]
                        for name in pairs.schema["treated"].dataType.names
                    },
                    spec.treatment: F.when(is_treated, spec.treated_level).otherwise(
                        spec.control_level
                    ),
                    f"treated_{spec.subject}": F.col("treated")[spec.subject],
                    "match_weight": F.when(is_treated, 1.0).otherwise(
                        1 / F.col("set_size")
                    ),
                    "distance": F.when(~is_treated, F.col("distance")),
                }
            )
            .drop("treated", "control", "is_treated", "pick_no", "set_size", "caliper")
        )

    def _trimmed(self) -> DataFrame:
        return self.subjects.where(self.rule.keeps(self.spec.score))

    def _summary(self, max_days: int | None = None) -> DataFrame:
        """Summarise the strata used by either caliper or fallback matching."""
        strata = stratum_summary(self.subjects, self.spec, self.rule)
        is_caliper_stratum = (
            _is_matched()
            if max_days is None
            else _is_matched() & (F.col("iteration") <= max_days)
        )
        return strata.where(is_caliper_stratum | F.isnotnull("lone_row"))

    def _strata(self, days: DataFrame) -> DataFrame:
        """Return the strata on the given days that can produce a pair."""
        spec = self.spec
        sizes = stratum_summary(self.subjects, spec, self.rule).select(
            *spec.stratum_key, "size", "earlier_sets"
        )
        return sizes.join(days.hint("merge"), list(spec.day_key)).where(_is_matched())

    def _measured(self, strata: DataFrame) -> Lookup:
        """Materialise the strata as a lookup with a surrogate key and size metrics."""
        strata_with_id = strata.withColumn("stratum", F.monotonically_increasing_id())
        size = F.when(_is_matched(), F.col("size"))
        return Lookup(
            strata_with_id, F.col("size"), largest=F.max(size), contenders=F.sum(size)
        )

    def _contenders(self, members: DataFrame) -> DataFrame:
        """Project stratum members to the matcher's input schema. `lot` is the random sort key for treated rows."""
        spec, rule = self.spec, self.rule
        sort_key = F.when(
            F.col("is_treated") & (rule.order == "random"),
            keyed_sort_hash(rule.seed, spec.subject),
        )
        return members.select(
            *("stratum", "caliper", "size", "is_treated"),
            F.col(spec.score).cast("double").alias("score"),
            F.lit(rule.controls).cast("bigint").alias("wanted"),
            sort_key.alias("lot"),
            F.struct(spec.subject, spec.index_time, spec.score, *self.carry).alias(
                "subject"
            ),
        )


def _is_matched() -> Column:
    return F.isnotnull("size") & F.isnotnull("caliper")


def flatten_pairs(pairs: DataFrame, spec: CohortSpec) -> DataFrame:
    """Flatten the `treated` and `control` structs into identifier columns for both rows."""
    id_columns = [
        F.col(arm)[name].alias(f"{arm}_{name}")
        for arm in ("treated", "control")
        for name in (spec.subject, spec.index_time)
    ]
    distance = F.col("distance").alias(f"diff_{spec.score}")
    return pairs.select(*spec.cohort, *id_columns, "pick_no", distance)


def select_published_columns(
    matched: DataFrame, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Project a matched cohort to the published schema, where `ps` is a copy of the score column."""
    return matched.select(
        *spec.scored_columns,
        F.col(spec.score).alias("ps"),
        *("match_weight", "matched_id", "iteration", f"treated_{spec.subject}"),
    )


def _match_whole_strata(
    candidates: DataFrame, order: str, tie_break: Sequence[str]
) -> DataFrame:
    """Return the matched pairs for each stratum. `candidates` must already be partitioned by stratum."""
    subject_type = candidates.schema["subject"].dataType
    pair_schema = (
        StructType()
        .add("stratum", "long")
        .add("treated", subject_type)
        .add("control", subject_type)
        .add("turn", "long")
        .add("pick_no", "integer")
        .add("set_size", "integer")
    )
    return (
        candidates.withColumnRenamed("stratum", "block")
        .sortWithinPartitions("block", "is_treated", "lot", *tie_break)
        .drop("lot", "size")
        .mapInArrow(partial(pair_strata, order=order), pair_schema)
    )
