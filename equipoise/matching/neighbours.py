"""Candidate counts and nearest-neighbour search for matching with replacement.

Joining the two arms would produce a Cartesian product within each stratum. Instead, both arms are
sorted together by score, and a running count of controls gives each treated row's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.functions.recode import any_null
from equipoise.functions.scores import caliper_bound, is_finite
from equipoise.matching.caliper import CaliperMatch, flatten_pairs
from equipoise.matching.days import compute_stratum_sizes
from equipoise.plans.joins import Lookup
from equipoise.plans.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_running_aggregates,
)
from equipoise.plans.staging import materialize, materialize_with_metrics
from equipoise.study import (
    DAY_COLUMN,
    DEFAULT_MATCH_RULE,
    STUDY_SPEC,
    CohortSpec,
    MatchRule,
)

# Sort order for markers with equal scores, chosen so that both range bounds are inclusive.
_LOW_EDGE, _CONTROL, _CENTRE, _HIGH_EDGE = range(4)
_LEVELS_PER_PAGE = 16


def count_candidates(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, rule: MatchRule = DEFAULT_MATCH_RULE
) -> DataFrame:
    """Return each retained treated row's stratum and within-caliper control counts and nearest distance."""
    match = CaliperMatch(df, spec, rule)
    score = F.col(spec.score)
    id_columns = [spec.subject, spec.index_time]
    # Treated rows with a null key column form separate strata that contain no controls.
    eligible_df = match.subjects.where(
        rule.keeps(spec.score) & (spec.is_treated | ~any_null(spec.exact))
    )
    eligible_df = eligible_df.withColumn("key", F.struct(*spec.stratum_key))
    strata = eligible_df.groupBy("key", *spec.day_key).agg(
        F.count_if(spec.is_control).alias("stratum_controls"),
        F.count("*").alias("size"),
    )
    strata = strata.where("size > stratum_controls").join(
        match.days().hint("merge"), list(spec.day_key)
    )
    strata = Lookup(
        strata.withColumn("stratum", F.monotonically_increasing_id()), F.col("size")
    )

    treated_markers = F.array(
        _score_marker(score, _CENTRE), *_boundary_markers(score, F.col("caliper"))
    )
    markers = F.when(spec.is_treated, treated_markers).otherwise(
        F.array(_score_marker(score, _CONTROL))
    )
    markers_df = strata.attach(
        eligible_df, ["key"], columns=["stratum", "caliper"]
    ).select("stratum", *id_columns, F.inline(markers))
    control_score = F.when(F.col("kind") == _CONTROL, F.col("at"))
    preceding_controls = F.col("before")
    cumulative_df = with_running_aggregates(
        markers_df.where(F.isnotnull("at")),
        ["stratum"],
        ["at", "kind", *id_columns],
        before=RunningAggregate("sum", F.isnotnull(control_score).cast("int")),
        below=RunningAggregate("max", control_score),
        above=RunningAggregate("min", control_score, backward=True),
    )
    nearest_distance = F.least(
        F.col("at") - F.col("below"), F.col("above") - F.col("at")
    )
    counts_df = (
        cumulative_df.where(F.col("kind") != _CONTROL)
        .groupBy("stratum", *id_columns)
        .agg(
            (
                _value_at_marker(_HIGH_EDGE, preceding_controls)
                - _value_at_marker(_LOW_EDGE, preceding_controls)
            ).alias("within_caliper"),
            _value_at_marker(_CENTRE, nearest_distance).alias("nearest_distance"),
        )
    )
    enriched_df = strata.attach(
        counts_df, ["stratum"], columns=[*spec.cohort, "stratum_controls"]
    )
    return enriched_df.select(
        *spec.identity, "stratum_controls", "within_caliper", "nearest_distance"
    )


def match_nearest_with_replacement(
    df: DataFrame, spec: CohortSpec = STUDY_SPEC, controls: int = 3
) -> DataFrame:
    """Match each treated row to the nearest controls in its stratum, without trimming or a caliper."""
    valid_df = df.where(spec.has_arm & is_finite(spec.score))
    id_columns = [spec.subject, spec.index_time]
    valid_df = valid_df.withColumn(DAY_COLUMN, spec.day)
    strata = compute_stratum_sizes(valid_df, spec).where(
        "treated_rows > 0 AND control_rows > 0"
    )
    stratum_size = F.col("treated_rows") + F.col("control_rows")
    strata = Lookup(
        strata.withColumn("stratum", F.monotonically_increasing_id()), stratum_size
    )
    subjects_df = strata.attach(valid_df, spec.stratum_key, columns=["stratum"])
    treated_df, controls_df = (
        subjects_df.where(arm).select("stratum", spec.score, *id_columns).distinct()
        for arm in (spec.is_treated, spec.is_control)
    )

    # A level is a distinct control score with its top controls in tie-break order.
    subject_struct = F.struct(*id_columns, spec.score)
    is_level = F.isnull("treated")
    top_controls_df = top_n_per_group(
        controls_df, ["stratum", spec.score], id_columns, controls
    )
    levels_df = top_controls_df.groupBy("stratum", spec.score).agg(
        F.collect_list(subject_struct).alias("members")
    )
    combined_df = levels_df.unionByName(
        treated_df.select("stratum", spec.score, subject_struct.alias("treated")),
        allowMissingColumns=True,
    )
    level_count = RunningAggregate("sum", is_level.cast("int"))
    indexed_df = materialize(
        with_running_aggregates(
            combined_df, ["stratum"], [spec.score, "treated"], level=level_count
        )
    )
    levels_df = indexed_df.where(is_level).drop("treated")
    treated_df = indexed_df.where(~is_level).drop("members")

    nearest_df, metrics = materialize_with_metrics(
        _search_adjacent_levels(treated_df, levels_df, spec, controls),
        unsure=F.count_if("unsure"),
    )
    pairs_df = (
        nearest_df.where(~F.col("unsure"))
        .select("stratum", "treated", F.posexplode("best"))
        .select("stratum", "treated", "col.*", (F.col("pos") + 1).alias("pick_no"))
    )
    if metrics["unsure"]:
        pairs_df = pairs_df.unionByName(
            _search_tied_levels(nearest_df.where("unsure"), levels_df, spec, controls)
        )
    return flatten_pairs(
        strata.attach(pairs_df, ["stratum"], columns=spec.cohort), spec
    )


def _search_adjacent_levels(
    treated_df: DataFrame, levels_df: DataFrame, spec: CohortSpec, controls: int
) -> DataFrame:
    """Find the `best` controls in the levels adjacent to each treated row, using one page lookup.

    One extra level is read on each side. If it ties with the farthest selected control, which can
    only happen through floating-point rounding, the row is flagged `unsure`.
    """
    level, max_offset = F.col("level"), controls + 1

    def get_page_index(level_index: Column) -> Column:
        return F.floor(F.greatest(level_index, F.lit(0)) / _LEVELS_PER_PAGE)

    def compute_distance(row: Column) -> Column:
        return F.abs(row[spec.score] - F.col(spec.score))

    pages_df = (
        levels_df.withColumn(
            "page",
            F.explode(
                F.sequence(
                    get_page_index(level - max_offset), get_page_index(level + controls)
                )
            ),
        )
        .groupBy("stratum", "page")
        .agg(F.collect_list(F.struct("level", spec.score, "members")).alias("levels"))
    )
    joined_df = Lookup(pages_df).attach(
        treated_df.withColumn("page", get_page_index(level)), ["stratum", "page"]
    )
    adjacent_levels = F.filter(
        "levels", lambda other: (other["level"] - level).between(-controls, max_offset)
    )
    candidates = F.transform(
        F.flatten(F.col("near.members")),
        lambda row: F.struct(
            compute_distance(row).alias("distance"), row.alias("control")
        ),
    )
    radius = F.element_at("best", -1)["distance"]
    has_boundary_tie = F.exists(
        "near",
        lambda other: (other["level"] - level).isin(-controls, max_offset)
        & (compute_distance(other) <= radius),
    )
    return (
        joined_df.withColumn("near", adjacent_levels)
        .withColumn("best", F.slice(F.sort_array(candidates), 1, controls))
        .select(
            "stratum",
            "treated",
            "best",
            radius.alias("radius"),
            has_boundary_tie.alias("unsure"),
        )
    )


def _search_tied_levels(
    unresolved_df: DataFrame, levels_df: DataFrame, spec: CohortSpec, controls: int
) -> DataFrame:
    """Select controls for rows where arbitrarily many levels tie at the farthest match distance.

    The levels within that distance form a contiguous range. It is covered by aligned spans of
    1, 2, 4, ... levels, at most two of each length, so only each span's top controls are candidates.
    """
    score = F.col("treated")[spec.score]
    bounds_df = unresolved_df.select(
        "stratum",
        "treated",
        F.inline(F.array(*_boundary_markers(score, F.col("radius")))),
    )
    markers_df = bounds_df.union(
        levels_df.select("stratum", F.lit(None), spec.score, F.lit(_CONTROL))
    )
    is_level = F.col("kind") == _CONTROL
    preceding_levels = F.col("before")
    cumulative_df = with_running_aggregates(
        markers_df,
        ["stratum"],
        ["at", "kind", "treated"],
        before=RunningAggregate("sum", is_level.cast("int")),
    )
    ranges_df, metrics = materialize_with_metrics(
        cumulative_df.where(~is_level)
        .groupBy("stratum", "treated")
        .agg(
            _value_at_marker(_LOW_EDGE, preceding_levels).alias("skipped"),
            _value_at_marker(_HIGH_EDGE, preceding_levels).alias("last"),
        ),
        longest=F.max(F.col("last") - F.col("skipped")),
    )
    span_lengths = F.explode(
        F.lit([1 << power for power in range(metrics["longest"].bit_length())])
    )
    members_df = levels_df.withColumn("length", span_lengths).withColumn(
        "control", F.explode("members")
    )
    members_df = members_df.withColumn("span", F.expr("(level - 1) DIV length"))
    span_key = ["stratum", "length", "span"]
    spans = top_n_per_group(members_df, span_key, ["control"], controls).groupBy(
        *span_key
    )
    spans = Lookup(spans.agg(F.collect_list("control").alias("members")))

    first_span = F.expr("(skipped + length - 1) DIV length")
    last_span = F.expr("last DIV length - 1")
    covering_spans_df = ranges_df.withColumn("length", span_lengths).where(
        first_span <= last_span
    )
    covering_spans_df = covering_spans_df.withColumn(
        "span", F.explode(F.array(first_span, last_span))
    )
    candidates_df = (
        spans.attach(covering_spans_df, span_key)
        .select("stratum", "treated", F.explode("members").alias("control"))
        .union(unresolved_df.select("stratum", "treated", F.explode("best.control")))
        .distinct()
        .withColumn("distance", F.abs(F.col("control")[spec.score] - score))
    )
    matches_df = top_n_per_group(
        candidates_df, ["stratum", "treated"], ["distance", "control"], controls
    )
    return matches_df.withColumnRenamed("place", "pick_no")


def _score_marker(score: Column, kind: int) -> Column:
    return F.struct(score.alias("at"), F.lit(kind).alias("kind"))


def _boundary_markers(score: Column, distance: Column) -> tuple[Column, Column]:
    return (
        _score_marker(caliper_bound(score, distance, -1), _LOW_EDGE),
        _score_marker(caliper_bound(score, distance, 1), _HIGH_EDGE),
    )


def _value_at_marker(kind: int, value: Column) -> Column:
    return F.max(F.when(F.col("kind") == kind, value))
