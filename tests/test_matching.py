import logging
from collections import defaultdict

import pytest

from equipoise import CohortSpec, MatchRule
from equipoise.matching.caliper import CaliperMatch
from equipoise.matching.days import (
    compute_caliper_widths,
    exclude_singleton_days,
    filter_singleton_days,
    singleton_days,
)
from equipoise.matching.diagnostics import compute_match_agreement
from equipoise.matching.fallback import FALLBACK_SET_ID, build_fallback_sets
from equipoise.matching.neighbours import (
    count_candidates,
    match_nearest_with_replacement,
)
from equipoise.session import TASK_ROWS_KEY, settings
from tests import by_hand
from tests.by_hand import SUBJECT_SCHEMA, subject
from tests.made_up import generate_edge_case_strata
from tests.support import assert_same_rows

# Synthetic cohort small enough to verify manually. Keyed by day; each entry is <id><stratum><score * 256>.
_TREATED = {1: "1A128 2A130 3B64 4A224", 2: "21A128", 3: "31A100", 5: "51B64"}
_CONTROLS = {
    1: "11A127 12A129 13A130 14A132 15A133 16B66 17B80 18A0 19A256",
    2: "22A120 23A136 24A16 25A240 26B128",
    4: "41A100",
    5: "52B192",
}
# Seeds for which subject 1 is matched before subject 2, and vice versa.
ONE_FIRST, TWO_FIRST = 1, 2
RULES = [
    MatchRule(order=order, scaled=scaled)
    for order in ("random", "closest")
    for scaled in (True, False)
]


def rule_name(rule: MatchRule) -> str:
    return f"{rule.order}-{'scaled' if rule.scaled else 'absolute'}"


@pytest.fixture(scope="module")
def small(spark):
    rows = []
    for is_treated, entries_by_day in ((True, _TREATED), (False, _CONTROLS)):
        for day, entries in entries_by_day.items():
            for entry in entries.split():
                enrolid, stratum, score = entry.partition("A" if "A" in entry else "B")
                rows.append(
                    subject(int(enrolid), is_treated, int(score) / 256, day, stratum)
                )
    return spark.createDataFrame(rows, SUBJECT_SCHEMA)


def group_controls_by_treated(pairs_df) -> dict[int, list[int]]:
    controls_by_treated = defaultdict(list)
    for pair in sorted(pairs_df.collect(), key=lambda pair: pair.pick_no):
        controls_by_treated[pair.treated_enrolid].append(pair.control_enrolid)
    return controls_by_treated


def test_caliper_is_one_tenth_of_pooled_stddev_after_trimming(small):
    (day,) = compute_caliper_widths(small).collect()
    assert (day.treated_rows, day.control_rows, day.caliper) == (
        4,
        7,
        pytest.approx(0.019806, abs=1e-6),
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (MatchRule(seed=ONE_FIRST), {1: [11, 12, 13], 2: [14, 15], 3: [16]}),
        (MatchRule(seed=TWO_FIRST), {1: [11, 15], 2: [13, 12, 14], 3: [16]}),
        (
            MatchRule(seed=ONE_FIRST, scaled=False),
            {1: [11, 12, 13], 2: [14, 15], 3: [16, 17]},
        ),
        (MatchRule(order="closest"), {1: [11, 12], 2: [13, 14, 15], 3: [16]}),
    ],
)
def test_match_order_determines_assignment_of_shared_candidates(small, rule, expected):
    assert (
        group_controls_by_treated(CaliperMatch(small, rule=rule).pair_list())
        == expected
    )


@pytest.mark.parametrize(
    ("weight", "of_three", "of_one"), [(0.33, 0.33, 0.33), (None, 1 / 3, 1.0)]
)
def test_fallback_keeps_singleton_treated_row_with_nearest_controls(
    small, weight, of_three, of_one
):
    fallback_rows = build_fallback_sets(
        small, rule=MatchRule(fallback_weight=weight)
    ).collect()
    expected_weights = {
        21: 1,
        22: of_three,
        23: of_three,
        24: of_three,
        31: 1,
        51: 1,
        52: of_one,
    }
    assert {row.enrolid: row.match_weight for row in fallback_rows} == expected_weights
    assert {(row.matched_id, row.iteration) for row in fallback_rows} == {
        (FALLBACK_SET_ID, 0)
    }


def test_singleton_detection_ignores_duplicates_but_counts_distinct_timestamps(spark):
    duplicate = subject(1, True, 0.5, day=1)
    undated = subject(3, True, 0.5)._replace(index_dt=None)
    same_day_rows = [subject(2, True, 0.5, day=2, hour=hour) for hour in (0, 9)]
    df = spark.createDataFrame(
        [duplicate, duplicate, *same_day_rows, undated], SUBJECT_SCHEMA
    )
    assert [
        (day.treated_enrolid, day.control_rows) for day in singleton_days(df).collect()
    ] == [(1, 0)]
    assert_same_rows(filter_singleton_days(df), [duplicate, duplicate])
    assert_same_rows(exclude_singleton_days(df), [*same_day_rows, undated])


@pytest.mark.parametrize(
    "rule", [*RULES, MatchRule(controls=1, caliper=0, seed=7)], ids=rule_name
)
def test_caliper_pairs_equal_brute_force_reference(spark, rule):
    rows = generate_edge_case_strata(150)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}):
        pairs_df = CaliperMatch(
            spark.createDataFrame(rows, SUBJECT_SCHEMA), rule=rule
        ).pair_list()
        assert_same_rows(pairs_df, by_hand.match_with_caliper(rows, rule), tolerance=0)


@pytest.mark.parametrize("rule", RULES, ids=rule_name)
def test_splitting_oversized_strata_preserves_pairs(spark, rule):
    rows = generate_edge_case_strata(260, seed=2)
    matcher = CaliperMatch(spark.createDataFrame(rows, SUBJECT_SCHEMA), rule=rule)
    unsplit_pairs = matcher.pairs().collect()
    with settings(
        spark,
        {TASK_ROWS_KEY: 110, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        split_pairs = matcher.pairs().collect()
    assert_same_rows(split_pairs, unsplit_pairs)
    actual = {
        (pair.treated[:2], pair.control[:2], pair.pick_no) for pair in split_pairs
    }
    assert actual == {
        (pair[2:4], pair[4:6], pair[6])
        for pair in by_hand.match_with_caliper(rows, rule)
    }


def count_matching_passes(spark, caplog, rows, rule: MatchRule) -> int:
    """Match with 32 rows per task, check the pairs against the reference, and return the number of passes."""
    caplog.clear()
    with settings(spark, {TASK_ROWS_KEY: 32}), caplog.at_level(
        logging.INFO, "equipoise"
    ):
        pairs_df = CaliperMatch(
            spark.createDataFrame(rows, SUBJECT_SCHEMA), rule=rule
        ).pair_list()
    assert_same_rows(pairs_df, by_hand.match_with_caliper(rows, rule))
    return caplog.text.count("a pass over")


@pytest.mark.parametrize("order", ["random", "closest"])
def test_oversized_stratum_with_identical_scores_matches_in_one_pass(
    spark, caplog, order
):
    rows = [subject(i, i % 7 < 2, 0.5) for i in range(1600)]
    assert count_matching_passes(spark, caplog, rows, MatchRule(order=order)) == 1


def test_doubling_rows_with_hot_scores_does_not_add_passes(spark, caplog):
    def make_stratum(size: int) -> list:
        # Treated subjects at the highest score exhaust its controls, then compete for those at the next score.
        templates = (
            [(False, 0.2)] * 5
            + [(False, 0.46)] * 9
            + [(False, 0.5)] * 2
            + [(True, 0.2), (True, 0.45), (True, 0.5)]
        )
        return [subject(i, *templates[i % len(templates)]) for i in range(size)]

    base_passes, doubled_passes = (
        count_matching_passes(
            spark, caplog, make_stratum(size), MatchRule(scaled=False)
        )
        for size in (900, 1800)
    )
    assert doubled_passes <= base_passes <= 3


def test_hot_score_controls_are_available_to_treated_at_nearby_scores(spark, caplog):
    hot_rows = [subject(i, i % 6 == 0, 0.5) for i in range(1200)]
    nearby_rows = [
        subject(2000 + i, i % 3 == 0, 0.47 + i**1.1 / 700) for i in range(24)
    ]
    assert (
        count_matching_passes(
            spark, caplog, hot_rows + nearby_rows, MatchRule(scaled=False)
        )
        <= 6
    )


def test_treated_row_equidistant_from_two_hot_scores_is_deferred_to_block_matching(
    spark, caplog
):
    rows = [subject(i, i % 5 == 0, 0.5 + i % 2 / 16) for i in range(300)]
    count_matching_passes(
        spark,
        caplog,
        [*rows, subject(1000, True, 0.5 + 1 / 32)],
        MatchRule(scaled=False),
    )
    assert caplog.text.count("a pass over tied scores") > 1


def test_each_matched_set_has_one_treated_row_and_control_weights_sum_to_one(spark):
    matched_rows = (
        CaliperMatch(
            spark.createDataFrame(generate_edge_case_strata(150), SUBJECT_SCHEMA)
        )
        .cohort()
        .collect()
    )
    assert len({(row.enrolid, row.index_dt) for row in matched_rows}) == len(
        matched_rows
    )
    matched_sets = defaultdict(list)
    for row in matched_rows:
        matched_sets[row.index_day, row.matched_id].append(row)
    for members in matched_sets.values():
        (treated,) = [row for row in members if row.vax == "Vaccinated"]
        assert 2 <= len(members) <= 4 and treated.match_weight == 1
        assert sum(row.match_weight for row in members) == pytest.approx(2)
        shared_values = {
            (row.treated_enrolid, row.agegrp, row.medication_use, row.iteration)
            for row in members
        }
        assert shared_values == {
            (
                treated.enrolid,
                treated.agegrp,
                treated.medication_use,
                treated.index_day.day,
            )
        }


def test_max_days_does_not_limit_fallback_matching(small):
    assert {
        row.iteration for row in CaliperMatch(small).cohort(max_days=0).collect()
    } == {0}


def test_empty_input_returns_no_matches(spark):
    assert CaliperMatch(spark.createDataFrame([], SUBJECT_SCHEMA)).cohort().isEmpty()


def test_matching_supports_custom_column_names_and_roles(spark):
    spec = CohortSpec(
        "patient",
        ("site",),
        "visit",
        "drug",
        "new",
        "old",
        "chance",
        exact=(),
        categories=(),
    )
    patients = [
        ("a", "new", 0.5),
        ("b", "new", 0.2),
        ("c", "old", 0.45),
        ("d", "old", 0.9),
    ]
    patients = spark.createDataFrame(
        patients, "patient string, drug string, chance double"
    )
    patients = patients.selectExpr("*", "'north' AS site", "DATE '2021-01-01' AS visit")
    matched_df = CaliperMatch(patients, spec, MatchRule(scaled=False)).cohort()
    assert_same_rows(
        matched_df.select("patient", "drug", "treated_patient"),
        [("a", "new", "a"), ("c", "old", "a")],
    )


@pytest.mark.parametrize("controls", [1, 3])
def test_matching_with_replacement_equals_brute_force_reference(spark, controls):
    rows = generate_edge_case_strata(150)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs_df = match_nearest_with_replacement(
            spark.createDataFrame(rows, SUBJECT_SCHEMA), controls=controls
        )
        assert_same_rows(
            pairs_df, by_hand.match_with_replacement(rows, controls), tolerance=0
        )


def test_candidate_counts_include_controls_on_caliper_boundary(spark, tight_limits):
    rows = generate_edge_case_strata(150)
    valid_rows = [
        row
        for row in set(rows)
        if row.index_dt and row.pscore is not None and 1e-9 <= row.pscore < 1
    ]
    expected = []
    for treated in (row for row in valid_rows if row.vax == "Vaccinated"):
        distances = [
            abs(row.pscore - treated.pscore)
            for row in valid_rows
            if row.vax == "Unvaccinated"
            and row.index_dt.date() == treated.index_dt.date()
            and treated.agegrp is not None
            and (row.agegrp, row.medication_use)
            == (treated.agegrp, treated.medication_use)
        ]
        num_within_caliper = sum(distance <= 0.1 for distance in distances)
        expected.append(
            (
                *treated[:4],
                len(distances),
                num_within_caliper,
                min(distances, default=None),
            )
        )
    counts_df = count_candidates(
        spark.createDataFrame(rows, SUBJECT_SCHEMA), rule=MatchRule(scaled=False)
    )
    assert_same_rows(counts_df, expected, tolerance=0)


def test_match_agreement_distinguishes_shared_rows_from_shared_pairs(small):
    seeds = {"one": ONE_FIRST, "two": TWO_FIRST}
    cohorts = {
        name: CaliperMatch(small, rule=MatchRule(seed=seed)).sets()
        for name, seed in seeds.items()
    }
    expected = [
        ("treated", 3, 3, 3, 1.0),
        ("control", 6, 6, 6, 1.0),
        ("pair", 6, 6, 3, 3 / 9),
    ]
    assert_same_rows(compute_match_agreement(cohorts).drop("aid", "yr"), expected)
