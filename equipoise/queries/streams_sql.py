"""DuckDB SQL for the final states of `equipoise.queries.streams`, which equal the single-batch results."""

from equipoise.queries.cohorts_sql import NOISELESS_COHORT_SQL
from equipoise.queries.matching_sql import SINGLETON_MATCH_SQL, STUDY_DAYS_CTE
from equipoise.queries.models_sql import SCORE_WITH_STORED_MODEL_SQL
from equipoise.queries.storage_sql import LATEST_DELIVERIES_SQL

STREAM_PREPARE_COHORT_SQL = NOISELESS_COHORT_SQL

STREAM_SCORE_SUBJECTS_SQL = SCORE_WITH_STORED_MODEL_SQL

STREAM_DAY_COUNTS_SQL = f"""
WITH {STUDY_DAYS_CTE}
SELECT aid, yr, index_day, treated_rows, control_rows,
    CASE treated_rows WHEN 0 THEN 'no_treated' WHEN 1 THEN 'singleton' ELSE 'greedy' END AS branch
FROM days"""

STREAM_SINGLETON_MATCH_SQL = f"""
SELECT enrolid, aid, yr, index_dt, vax, pscore, match_weight FROM ({SINGLETON_MATCH_SQL})"""

STREAM_LATEST_DELIVERIES_SQL = LATEST_DELIVERIES_SQL
