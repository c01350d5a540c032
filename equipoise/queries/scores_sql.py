"""DuckDB SQL reference implementations of the queries in `equipoise.queries.scores`.

These implement the definitions directly and compare all pairs of rows,
so they are only suitable for small tables.
"""

from equipoise.queries.cohorts_sql import HAS_ARM, PROFILE_COLUMNS

_PROFILE_PAIRS_CTE = f"""
aligned AS (
    SELECT c.case_id AS cloglog_case_id, l.case_id AS logit_case_id, {PROFILE_COLUMNS},
        pscore AS cloglog_score, probability[1] AS logit_score
    FROM cloglog_scores c LEFT JOIN logit_scores l USING ({PROFILE_COLUMNS})),
pairs AS (FROM aligned WHERE isfinite(cloglog_score) AND isfinite(logit_score))"""

_CASE_PAIRS_CTE = """
pairs AS (
    SELECT case_id, c.agegrp, c.medication_use, pscore AS cloglog_score,
        probability[1] AS logit_score
    FROM cloglog_scores c JOIN logit_scores USING (case_id)
    WHERE isfinite(pscore) AND isfinite(probability[1]))"""

_RANKED_CTE = """
ranked AS (
    SELECT *, rank() OVER (ORDER BY cloglog_score) AS cloglog_rank,
        rank() OVER (ORDER BY logit_score) AS logit_rank,
        abs(cloglog_rank - logit_rank) AS rank_diff
    FROM pairs)"""

_SCORES_BY_MODEL_CTE = """
scores AS (
    SELECT 'cloglog' AS model, cloglog_score AS score FROM pairs
    UNION ALL SELECT 'logit', logit_score FROM pairs)"""

_CONCORDANT_CONDITION = (
    "a.cloglog_score < b.cloglog_score AND a.logit_score < b.logit_score"
)
_DISCORDANT_CONDITION = (
    "a.cloglog_score < b.cloglog_score AND a.logit_score > b.logit_score"
)


def _build_tie_sums_sql(group_cols: str) -> str:
    return f"""(
    SELECT coalesce(sum(t * (t - 1)), 0) AS twos, sum(t * (t - 1) * (t - 2)) AS threes,
        sum(t * (t - 1) * (2 * t + 5)) AS fives
    FROM (SELECT count(*)::DOUBLE AS t FROM pairs GROUP BY {group_cols}))"""


# DuckDB has no error function (erf), so integrate the normal tail with Simpson's rule.
_KENDALL_TEST_CTE = f"""
counted AS (
    SELECT (SELECT count(*) FROM pairs) AS n, count(*) FILTER ({_CONCORDANT_CONDITION}) AS concordant,
        count(*) FILTER ({_DISCORDANT_CONDITION}) AS discordant
    FROM pairs a JOIN pairs b ON a.cloglog_score < b.cloglog_score),
statistics AS (
    SELECT n, concordant, discordant, (x.twos / 2)::BIGINT AS tied_cloglog,
        (y.twos / 2)::BIGINT AS tied_logit, (xy.twos / 2)::BIGINT AS tied_both,
        if(n >= 3 AND greatest(x.twos, y.twos) < n * (n - 1), concordant - discordant, NULL) AS s,
        2 * s / sqrt((n * (n - 1) - x.twos) * (n * (n - 1) - y.twos)) AS tau,
        s / sqrt(abs((n * (n - 1) * (2 * n + 5) - x.fives - y.fives) / 18
            + x.threes * y.threes / (9 * n * (n - 1) * (n - 2))
            + x.twos * y.twos / (2 * n * (n - 1)))) AS z
    FROM counted POSITIONAL JOIN {_build_tie_sums_sql("cloglog_score")} x
        POSITIONAL JOIN {_build_tie_sums_sql("logit_score")} y
        POSITIONAL JOIN {_build_tie_sums_sql("cloglog_score, logit_score")} xy),
tested AS (
    SELECT *, sqrt(2 / pi()) * 0.001 / 3 * list_sum(list_transform(range(10000), lambda i:
        if(i = 0, 1, 2 + i % 2 * 2) * exp(-pow(abs(z) + i / 1000, 2) / 2))) AS p_value
    FROM statistics)"""

COMPARE_MODEL_SCORES_SQL = f"""
WITH {_PROFILE_PAIRS_CTE}, {_RANKED_CTE}, {_KENDALL_TEST_CTE}
SELECT (SELECT count(*) FROM aligned) AS joined_rows, n AS pair_count, tau, z, p_value,
    (SELECT max(rank_diff) FROM ranked) AS max_rank_diff
FROM tested"""

ALIGN_SCORES_BY_PROFILE_SQL = f"""
WITH {_PROFILE_PAIRS_CTE} SELECT cloglog_case_id, logit_case_id, cloglog_score, logit_score FROM aligned"""

SCORE_PAIR_PREVIEW_SQL = f"""
{ALIGN_SCORES_BY_PROFILE_SQL} ORDER BY cloglog_case_id, logit_case_id LIMIT 100"""

PROFILE_FANOUT_SQL = f"""
SELECT coalesce(c.n, 0) AS cloglog_rows, coalesce(l.n, 0) AS logit_rows, count(*) AS profile_count,
    sum(coalesce(c.n, 0) * coalesce(l.n, 1))::BIGINT AS joined_rows
FROM (SELECT {PROFILE_COLUMNS}, count(*) AS n FROM cloglog_scores GROUP BY ALL) c
FULL JOIN (SELECT {PROFILE_COLUMNS}, count(*) AS n FROM logit_scores GROUP BY ALL) l
    USING ({PROFILE_COLUMNS})
GROUP BY cloglog_rows, logit_rows"""

ALIGN_SCORES_BY_CASE_SQL = f"""
SELECT case_id, c.score AS cloglog_score, l.score AS logit_score,
    abs(c.score - l.score) AS abs_diff,
    CASE WHEN l.case_id IS NULL THEN 'cloglog_only' WHEN c.case_id IS NULL THEN 'logit_only'
        WHEN c.profile <> l.profile THEN 'profile_differs'
        WHEN abs_diff IS NULL THEN 'score_missing' ELSE 'paired' END AS status
FROM (SELECT case_id, ({PROFILE_COLUMNS}) AS profile, if(isfinite(pscore), pscore, NULL) AS score
    FROM cloglog_scores) c
FULL JOIN (SELECT case_id, ({PROFILE_COLUMNS}) AS profile,
    if(isfinite(probability[1]), probability[1], NULL) AS score FROM logit_scores) l USING (case_id)"""

GLOBAL_SCORE_RANKS_SQL = f"""
WITH {_CASE_PAIRS_CTE}, {_RANKED_CTE} SELECT * EXCLUDE (agegrp, medication_use) FROM ranked"""

TOP_RANK_DISAGREEMENTS_SQL = f"""
WITH {_PROFILE_PAIRS_CTE}, {_RANKED_CTE}
SELECT row_number() OVER (ORDER BY rank_diff DESC, cloglog_case_id, logit_case_id)::INT AS place, *
FROM ranked QUALIFY place <= 10"""

KENDALL_TAU_SQL = f"WITH {_CASE_PAIRS_CTE}, {_KENDALL_TEST_CTE} SELECT n AS case_count, * EXCLUDE (n, s) FROM tested"

KENDALL_TAU_BY_STRATUM_SQL = f"""
WITH {_CASE_PAIRS_CTE}
SELECT agegrp, medication_use, count(*) FILTER (a.case_id = b.case_id) AS case_count,
    count(*) FILTER ({_CONCORDANT_CONDITION}) AS concordant, count(*) FILTER ({_DISCORDANT_CONDITION}) AS discordant,
    (concordant - discordant) / nullif(sqrt(count(*) FILTER (a.cloglog_score < b.cloglog_score)
        * count(*) FILTER (a.logit_score < b.logit_score)), 0) AS tau
FROM pairs a JOIN pairs b USING (agegrp, medication_use) GROUP BY agegrp, medication_use"""

SCORE_HISTOGRAM_SQL = f"""
WITH {_PROFILE_PAIRS_CTE}, {_SCORES_BY_MODEL_CTE},
bins AS (
    SELECT model, if(min(score) = max(score), 0.5, 0) AS margin, min(score) - margin AS lo,
        max(score) + margin AS hi, unnest(range(1, 21))::INT AS bin_no
    FROM scores GROUP BY model)
SELECT model, bin_no, lo + (hi - lo) * (bin_no - 1) / 20 AS lower_edge,
    lo + (hi - lo) * bin_no / 20 AS upper_edge,
    count(*) FILTER (least(floor((score - lo) / (hi - lo) * 20) + 1, 20) = bin_no) AS pair_count
FROM bins JOIN scores USING (model) GROUP BY model, bin_no, lo, hi"""

SCORE_DENSITY_SQL = f"""
WITH {_PROFILE_PAIRS_CTE}, {_SCORES_BY_MODEL_CTE},
grids AS (
    SELECT model, stddev_samp(score) * pow(count(*), -0.2) AS h, min(score) - 3 * h AS lo,
        max(score) + 3 * h AS hi, unnest(range(1, 201))::INT AS point_no
    FROM scores GROUP BY model HAVING min(score) < max(score)),
points AS (SELECT *, lo + (hi - lo) * (point_no - 1) / 199 AS grid_score FROM grids)
SELECT model, point_no, h AS bandwidth, grid_score,
    avg(exp(-pow((grid_score - score) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN scores USING (model) GROUP BY model, point_no, h, grid_score"""

ROC_CURVE_SQL = """
SELECT DISTINCT probability[2] AS threshold,
    count(*) FILTER (label = 1) OVER falling AS true_positives,
    count(*) FILTER (label = 0) OVER falling AS false_positives,
    true_positives / nullif(count(*) FILTER (label = 1) OVER (), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (label = 0) OVER (), 0) AS fpr
FROM logit_scores WHERE isfinite(probability[2])
WINDOW falling AS (ORDER BY probability[2] DESC)"""

MODEL_AUC_SQL = " UNION ALL ".join(
    f"""(
WITH v AS (SELECT {score} AS score, {positive} AS positive FROM {table} WHERE isfinite({score}))
SELECT '{name}' AS score_name, count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (SELECT avg(sign(p.score - n.score) + 1) / 2 FROM v p JOIN v n ON p.positive > n.positive) AS auc
FROM v)"""
    for name, table, score, positive in (
        ("cloglog_score", "cloglog_scores", "pscore", "vax = 0"),
        ("logit_score", "logit_scores", "probability[2]", "label = 1"),
        ("logit_prediction", "logit_scores", "prediction", "label = 1"),
    )
)

SCORE_ASSOCIATION_SQL = f"""
WITH subjects AS (SELECT DISTINCT * FROM scored_cohort WHERE {HAS_ARM} AND isfinite(pscore)),
placed AS (
    SELECT aid, yr, vax = 'Vaccinated' AS treated,
        count(*) FILTER (NOT treated) OVER (PARTITION BY aid, yr ORDER BY pscore
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS below,
        count(*) FILTER (NOT treated) OVER (PARTITION BY aid, yr ORDER BY pscore DESC
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS above
    FROM subjects),
counted AS (
    SELECT aid, yr, count(*) FILTER (treated) AS treated_rows,
        count(*) FILTER (NOT treated) AS control_rows,
        sum(if(treated, below, 0))::BIGINT AS concordant,
        sum(if(treated, above, 0))::BIGINT AS discordant,
        treated_rows * control_rows - concordant - discordant AS tied
    FROM placed GROUP BY aid, yr)
SELECT *, (concordant + tied / 2) / nullif(treated_rows * control_rows, 0) AS c_statistic,
    (concordant - discordant) / nullif(treated_rows * control_rows, 0) AS somers_d,
    (concordant - discordant) / nullif(concordant + discordant, 0) AS gamma
FROM counted"""

SCORE_CALIBRATION_SQL = """
WITH scores AS (
    SELECT 'cloglog_score' AS score_name, pscore AS score, (vax = 0)::INT AS event FROM cloglog_scores
    UNION ALL SELECT 'logit_score', probability[1], (label = 0)::INT FROM logit_scores
), placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY score_name ORDER BY score) - 1)
        // count(*) OVER (PARTITION BY score_name) AS tenth
    FROM scores WHERE isfinite(score) AND score BETWEEN 0 AND 1
)
SELECT score_name, tenth::INT AS decile, count(*) AS row_count, sum(event)::BIGINT AS event_rows,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score, avg(event) AS event_rate,
    avg((score - event) ** 2) AS brier
FROM placed GROUP BY ALL"""
