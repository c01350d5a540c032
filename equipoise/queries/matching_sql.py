"""DuckDB SQL reference implementations of the queries in `equipoise.queries.matching`.

These enumerate all candidate pairs and run one recursive iteration per greedy matching step,
so they are only suitable for small tables.
"""

from equipoise.queries.cohorts_sql import (
    CATEGORY_NAMES,
    HAS_ARM,
    STUDY_COLUMNS,
    unpivot_covariates_sql,
)
from equipoise.queries.storage_sql import MERGE_LATE_DELIVERIES_SQL

_STRATUM_KEY = "aid, yr, index_day, agegrp, medication_use"

STUDY_DAYS_CTE = f"""
subjects AS (SELECT DISTINCT *, index_dt::DATE AS index_day FROM study_cohort WHERE {HAS_ARM}),
days AS (
    SELECT aid, yr, index_day, count(*) FILTER (vax = 'Vaccinated') AS treated_rows,
        count(*) FILTER (vax = 'Unvaccinated') AS control_rows,
        min(enrolid) FILTER (vax = 'Vaccinated') AS treated_enrolid
    FROM subjects WHERE index_day IS NOT NULL GROUP BY aid, yr, index_day)"""


def _scored_days_cte(
    table: str = "scored_cohort", caliper: str = "0.1::DOUBLE * pooled_sd"
) -> str:
    """Build CTEs for subjects (with `id` in tie-break order), daily statistics and within-stratum pairs."""
    return f"""
subjects AS MATERIALIZED (
    SELECT *, index_dt::DATE AS index_day, vax = 'Vaccinated' AS treated,
        coalesce(pscore >= 1e-9 AND pscore < 1, false) AS usable,
        row_number() OVER (ORDER BY enrolid, index_dt, aid, yr) AS id
    FROM (SELECT DISTINCT {STUDY_COLUMNS}, pscore FROM {table} WHERE {HAS_ARM})),
days AS MATERIALIZED (
    SELECT *, sqrt((treated_variance + control_variance) / 2) AS pooled_sd, {caliper} AS caliper,
        count(*) FILTER (day_treated >= 2) OVER (PARTITION BY aid, yr ORDER BY index_day)::INT
            AS iteration
    FROM (
        SELECT aid, yr, index_day, count(*) FILTER (treated) AS day_treated,
            count(*) FILTER (usable AND treated) AS kept_treated,
            count(*) FILTER (usable AND NOT treated) AS kept_controls,
            var_samp(if(usable AND treated, pscore, NULL)) AS treated_variance,
            var_samp(if(usable AND NOT treated, pscore, NULL)) AS control_variance
        FROM subjects WHERE index_day IS NOT NULL GROUP BY aid, yr, index_day)),
dated AS MATERIALIZED (FROM subjects LEFT JOIN days USING (aid, yr, index_day)),
kept AS (FROM dated WHERE usable AND day_treated >= 2),
couples AS (
    SELECT t.id AS tid, c.id AS cid, abs(t.pscore - c.pscore) AS distance, t.day_treated,
        t.usable AND c.usable AND t.day_treated >= 2 AS both_kept, t.caliper,
        md5('42:' || t.enrolid) AS lot, dense_rank() OVER (ORDER BY {_STRATUM_KEY}) AS stratum,
        row_number() OVER (PARTITION BY t.id ORDER BY abs(t.pscore - c.pscore), c.id) AS nearness
    FROM dated t JOIN subjects c USING ({_STRATUM_KEY})
    WHERE t.treated AND NOT c.treated AND isfinite(t.pscore) AND isfinite(c.pscore)),
candidates AS (FROM couples WHERE both_kept AND distance <= caliper)"""


_RANDOM_ORDER_CTE = """
turns AS MATERIALIZED (
    SELECT stratum, tid, list(cid ORDER BY distance, cid) AS wishes,
        row_number() OVER (PARTITION BY stratum ORDER BY lot, tid) AS turn
    FROM candidates GROUP BY stratum, tid, lot),
walk AS (
    SELECT stratum, tid, turn, []::BIGINT[] AS used, wishes[:3] AS taken FROM turns WHERE turn = 1
    UNION ALL
    SELECT t.stratum, t.tid, t.turn, w.used || w.taken,
        list_filter(t.wishes, lambda c: NOT list_contains(w.used || w.taken, c))[:3]
    FROM walk w JOIN turns t ON t.stratum = w.stratum AND t.turn = w.turn + 1),
picks AS (SELECT tid, unnest(taken) AS cid, generate_subscripts(taken, 1) AS pick_no FROM walk)"""

_CLOSEST_FIRST_CTE = """
walk AS (
    SELECT list({'t': tid, 'c': cid} ORDER BY distance, tid, cid) AS queue, []::BIGINT[] AS served
    FROM candidates GROUP BY stratum
    UNION ALL
    SELECT list_filter(queue, lambda e: e.c <> best.c AND (e.t <> best.t OR earlier < 2)),
        list_append(served, best.t)
    FROM (SELECT *, queue[1] AS best, len(list_filter(served, lambda s: s = queue[1].t)) AS earlier
        FROM walk WHERE len(queue) > 0)),
picks AS (
    SELECT queue[1].t AS tid, queue[1].c AS cid,
        row_number() OVER (PARTITION BY queue[1].t ORDER BY len(served)) AS pick_no
    FROM walk WHERE len(queue) > 0)"""

_MATCHED_SETS_CTE = """
members AS (
    SELECT cid AS id, tid, 1 / count(*) OVER (PARTITION BY tid) AS match_weight FROM picks
    UNION ALL SELECT DISTINCT tid, tid, 1 FROM picks),
matched AS (
    SELECT m.*, match_weight, t.enrolid AS treated_enrolid, abs(m.pscore - t.pscore) AS distance
    FROM members JOIN dated m USING (id) JOIN subjects t ON t.id = tid)"""

_FALLBACK_CTE = """
fallback AS (
    SELECT *, 1::DOUBLE AS match_weight, enrolid AS treated_enrolid
    FROM dated WHERE treated AND day_treated = 1
    UNION ALL SELECT c.*, 0.33, t.enrolid
    FROM couples JOIN dated c ON c.id = cid JOIN subjects t ON t.id = tid
    WHERE couples.day_treated = 1 AND nearness <= 3)"""

_PAIR_COLUMNS = """t.aid, t.yr, t.enrolid AS treated_enrolid, t.index_dt AS treated_index_dt,
    c.enrolid AS control_enrolid, c.index_dt AS control_index_dt"""
_PAIR_JOINS = "JOIN subjects t ON t.id = tid JOIN subjects c ON c.id = cid"
_PAIR_SELECT = f"""
SELECT {_PAIR_COLUMNS}, pick_no::INT AS pick_no, abs(t.pscore - c.pscore) AS diff_pscore
FROM picks {_PAIR_JOINS}"""
_MATCHING_CTES = (
    f"WITH RECURSIVE {_scored_days_cte()}, {_RANDOM_ORDER_CTE}, {_MATCHED_SETS_CTE}"
)

SINGLETON_DAYS_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT aid, yr, index_day, treated_enrolid, control_rows FROM days WHERE treated_rows = 1"""

SINGLETON_DAY_SUBJECTS_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT {STUDY_COLUMNS} FROM subjects JOIN days USING (aid, yr, index_day) WHERE treated_rows = 1"""

CALIPER_DAY_TREATED_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT {STUDY_COLUMNS} FROM subjects JOIN days USING (aid, yr, index_day)
WHERE treated_rows >= 2 AND vax = 'Vaccinated'"""

NUMBER_MATCH_DAYS_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT aid, yr, index_day, upper(strftime(index_day, '%d%b%Y')) AS day_text, treated_rows,
    row_number() OVER (PARTITION BY aid, yr ORDER BY index_day)::INT AS iteration,
    count(*) OVER (PARTITION BY aid, yr)::INT AS day_count
FROM days WHERE treated_rows >= 2"""

MATCH_DAY_COUNTS_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT aid, yr, count(*) FILTER (treated_rows >= 2) AS caliper_days,
    count(*) FILTER (treated_rows = 1) AS singleton_days
FROM days WHERE treated_rows > 0 GROUP BY aid, yr"""

STRATUM_SUPPLY_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT {_STRATUM_KEY}, count(*) FILTER (vax = 'Vaccinated') AS treated_rows,
    count(*) FILTER (vax = 'Unvaccinated') AS control_rows,
    greatest(3 * treated_rows - control_rows, 0) AS shortfall,
    treated_rows * control_rows AS candidate_pairs
FROM subjects WHERE index_day IS NOT NULL AND agegrp IS NOT NULL AND medication_use IS NOT NULL
GROUP BY {_STRATUM_KEY} HAVING treated_rows > 0"""

ROUTE_SUBJECTS_SQL = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (vax = 'Vaccinated') OVER (PARTITION BY aid, yr, index_dt::DATE) AS n
    FROM (SELECT DISTINCT * FROM scored_cohort))
SELECT enrolid, aid, yr, index_dt, vax,
    CASE WHEN vax IS NULL OR NOT {HAS_ARM} THEN 'no_arm' WHEN index_dt IS NULL THEN 'no_date'
        WHEN n = 0 THEN 'no_treated' WHEN n = 1 THEN 'singleton'
        WHEN pscore >= 1e-9 AND pscore < 1 THEN 'greedy' ELSE 'trimmed' END AS route
FROM counted"""

CALIPER_WIDTHS_SQL = f"""
WITH {_scored_days_cte()}
SELECT aid, yr, index_day, kept_treated AS treated_rows, kept_controls AS control_rows,
    treated_variance, control_variance, caliper
FROM days WHERE day_treated >= 2"""

SINGLETON_CANDIDATE_PAIRS_SQL = f"""
WITH {_scored_days_cte()}
SELECT {_PAIR_COLUMNS}, c.pscore, t.pscore AS pscore_vax, distance AS diff_pscore,
    nearness AS candidate_rank
FROM couples {_PAIR_JOINS} WHERE day_treated = 1"""

SINGLETON_MATCH_SQL = f"""
WITH {_scored_days_cte()}, {_FALLBACK_CTE}
SELECT {STUDY_COLUMNS}, pscore, pscore AS ps, match_weight, 9999999999 AS matched_id, 0 AS iteration
FROM fallback"""

GREEDY_MATCH_PAIRS_SQL = (
    f"WITH RECURSIVE {_scored_days_cte()}, {_RANDOM_ORDER_CTE} {_PAIR_SELECT}"
)

GREEDY_MATCH_ABSOLUTE_CALIPER_SQL = f"""
WITH RECURSIVE {_scored_days_cte(caliper="0.1::DOUBLE")}, {_RANDOM_ORDER_CTE} {_PAIR_SELECT}"""

CLOSEST_FIRST_MATCH_SQL = (
    f"WITH RECURSIVE {_scored_days_cte()}, {_CLOSEST_FIRST_CTE} {_PAIR_SELECT}"
)

NEAREST_CONTROLS_WITH_REUSE_SQL = f"""
WITH {_scored_days_cte()}, picks AS (SELECT *, nearness AS pick_no FROM couples WHERE nearness <= 3)
{_PAIR_SELECT}"""

MATCHED_SETS_SQL = f"""
{_MATCHING_CTES}
SELECT enrolid, aid, yr, index_dt, vax, pscore, match_weight, treated_enrolid FROM matched"""

# Omit `matched_id`: any numbering that uniquely identifies matched sets within a day is valid.
MATCHED_COHORT_WITHOUT_SET_IDS_SQL = f"""
{_MATCHING_CTES}, {_FALLBACK_CTE}
SELECT {STUDY_COLUMNS}, pscore, pscore AS ps, match_weight,
    if(day_treated = 1, 0, iteration) AS iteration, treated_enrolid
FROM (FROM matched UNION ALL BY NAME FROM fallback)"""

REMATCH_CHANGED_DAYS_SQL = f"""
WITH RECURSIVE {_scored_days_cte(f"({MERGE_LATE_DELIVERIES_SQL})")}, {_RANDOM_ORDER_CTE}, {_MATCHED_SETS_CTE}, {_FALLBACK_CTE}
SELECT enrolid, aid, yr, index_dt, vax, pscore, match_weight, treated_enrolid,
    day_treated = 1 AS fallback,
    EXISTS (FROM late_deliveries d
        WHERE d.aid = m.aid AND d.yr = m.yr AND d.index_dt::DATE = m.index_day) AS rematched
FROM (FROM matched UNION ALL BY NAME FROM fallback) m"""

MATCH_BY_DAY_SQL = f"""
{_MATCHING_CTES}
SELECT aid, yr, index_day, d.iteration, count(*) FILTER (treated) AS matched_treated,
    count(*) FILTER (NOT treated) AS matched_controls, coalesce(sum(distance), 0) AS total_distance
FROM days d LEFT JOIN matched USING (aid, yr, index_day) WHERE d.day_treated >= 2 GROUP BY ALL"""

CALIPER_CANDIDATE_COUNTS_SQL = f"""
WITH {_scored_days_cte()}
SELECT enrolid, aid, yr, index_dt, count(cid) AS stratum_controls,
    if(k.caliper IS NULL, NULL, count(*) FILTER (distance <= k.caliper)) AS within_caliper,
    min(distance) AS nearest_distance
FROM kept k LEFT JOIN (FROM couples WHERE both_kept) ON tid = id
WHERE treated GROUP BY enrolid, aid, yr, index_dt, k.caliper"""

MATCH_ATTRITION_SQL = f"""
{_MATCHING_CTES},
fates AS (
    SELECT aid, yr, CASE WHEN index_dt IS NULL THEN -4 WHEN day_treated = 1 THEN -3
        WHEN NOT usable THEN -2 WHEN caliper IS NULL THEN -1
        ELSE (SELECT count(*) FROM picks WHERE tid = id) END AS fate
    FROM dated WHERE treated)
SELECT aid, yr, count(*) AS treated_rows, count(*) FILTER (fate = -4) AS no_date,
    count(*) FILTER (fate = -3) AS alone_on_day, count(*) FILTER (fate = -2) AS trimmed,
    count(*) FILTER (fate = -1) AS no_caliper, count(*) FILTER (fate = 0) AS no_control,
    count(*) FILTER (fate = 1) AS one_control, count(*) FILTER (fate = 2) AS two_controls,
    count(*) FILTER (fate = 3) AS three_controls
FROM fates GROUP BY aid, yr"""

_STAGES_CTE = """
stages AS (
    SELECT *, if(treated, 'treated', 'control') AS arm,
        sum(match_weight) OVER (PARTITION BY aid, yr, stage, treated) AS arm_weight,
        bool_or(stage = 'matched') OVER (PARTITION BY aid, yr) AS any_match,
        bool_or(treated) OVER (PARTITION BY aid, yr) AS any_treated,
        bool_or(NOT treated) OVER (PARTITION BY aid, yr) AS any_control
    FROM (SELECT *, 'kept' AS stage, 1::DOUBLE AS match_weight FROM kept
        UNION ALL BY NAME SELECT *, 'matched' AS stage FROM matched))"""

MATCHED_SCORE_SUMMARY_SQL = f"""
{_MATCHING_CTES}, {_STAGES_CTE}
SELECT aid, yr, stage, arm, count(*) AS row_count, avg(pscore) AS mean_score,
    stddev_samp(pscore) AS sd_score, min(pscore) AS min_score, max(pscore) AS max_score,
    sum(pscore * match_weight) / sum(match_weight) AS weighted_mean
FROM stages GROUP BY aid, yr, stage, arm"""


def _share(stage: str, arm: str, guard_col: str) -> str:
    category_weight = f"sum(match_weight) FILTER (stage = '{stage}' AND arm = '{arm}')"
    arm_weight = f"max(arm_weight) FILTER (stage = '{stage}' AND arm = '{arm}')"
    return f"if(max({guard_col}), coalesce({category_weight} / {arm_weight}, 0), NULL)"


COVARIATE_BALANCE_SQL = f"""
{_MATCHING_CTES}, {_STAGES_CTE},
shares AS (
    SELECT aid, yr, covariate, category,
        {_share("kept", "treated", "any_treated")} AS t,
        {_share("kept", "control", "any_control")} AS c,
        {_share("matched", "treated", "any_match")} AS mt,
        {_share("matched", "control", "any_match")} AS mc,
        nullif(sqrt((t * (1 - t) + c * (1 - c)) / 2), 0) AS spread
    FROM ({unpivot_covariates_sql("stages", CATEGORY_NAMES)})
    WHERE category IS NOT NULL GROUP BY aid, yr, covariate, category)
SELECT aid, yr, covariate, category, t AS treated_share, c AS control_share,
    mt AS matched_treated_share, mc AS matched_control_share,
    round((t - c) / spread, 9) AS smd_before, round((mt - mc) / spread, 9) AS smd_after
FROM shares"""

CONTROL_REUSE_SQL = f"""
{_MATCHING_CTES}
SELECT aid, yr, enrolid, count(*) AS times_used, count(DISTINCT index_day) AS days_used,
    min(index_day) AS first_day, max(index_day) AS last_day, sum(match_weight) AS total_weight,
    (aid, yr, enrolid) IN (SELECT (aid, yr, enrolid) FROM matched WHERE treated) AS also_treated
FROM matched WHERE NOT treated GROUP BY aid, yr, enrolid"""

CALIPER_SENSITIVITY_SQL = " UNION ALL ".join(f"""(
WITH RECURSIVE {_scored_days_cte(caliper=f"{percent} / 100 * pooled_sd")}, {_RANDOM_ORDER_CTE}
SELECT t.aid, t.yr, {percent} AS caliper_percent, count(DISTINCT t.id) AS kept_treated,
    count(DISTINCT tid) AS matched_treated, count(*) FILTER (pick_no = 3) AS full_sets,
    count(cid) AS matched_controls, avg(abs(t.pscore - c.pscore)) AS mean_distance
FROM kept t LEFT JOIN picks ON tid = t.id LEFT JOIN subjects c ON cid = c.id
WHERE t.treated GROUP BY t.aid, t.yr)""" for percent in (5, 10, 20))
