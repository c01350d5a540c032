"""DuckDB SQL reference implementations of the queries in `equipoise.queries.storage`."""

from equipoise.queries.cohorts_sql import (
    CHECKED_LINES_CTE,
    PROFILE_COLUMNS,
    STUDY_COLUMNS,
)

CSV_FOLDER_SCAN_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT * EXCLUDE (line_id, reason) FROM typed WHERE reason IS NULL OR reason = 'missing_value'"""

CATALOG_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count FROM {name}"""
    for name in ("model_cohort", "cloglog_scores", "logit_scores")
)

APPEND_DELIVERIES_SQL = f"""
SELECT {STUDY_COLUMNS}, pscore FROM scored_cohort
UNION ALL SELECT {STUDY_COLUMNS}, pscore FROM late_deliveries"""

DATABASE_COHORT_READ_SQL = f"SELECT row_id, {PROFILE_COLUMNS}, vax FROM model_cohort"

DATABASE_SCORE_WRITE_SQL = f"""
SELECT case_id, {PROFILE_COLUMNS}, vax, if(isfinite(pscore), pscore, NULL) AS pscore
FROM cloglog_scores"""

PUBLISH_COHORT_FOLDERS_SQL = """
SELECT aid, yr, count(*) AS row_count, count(DISTINCT enrolid) AS subject_count,
    count(*) FILTER (vax = 'Vaccinated') AS treated_rows,
    min(index_dt) AS first_index_dt, max(index_dt) AS last_index_dt
FROM (SELECT DISTINCT * FROM study_cohort WHERE aid = 'RA' AND yr = 2018
    UNION ALL SELECT * FROM study_cohort WHERE NOT (aid = 'RA' AND yr = 2018))
GROUP BY aid, yr"""

LATEST_DELIVERIES_SQL = f"""
SELECT {STUDY_COLUMNS}, pscore, delivery_id, received_at FROM late_deliveries
QUALIFY row_number() OVER (
    PARTITION BY enrolid, aid, yr, index_dt ORDER BY received_at DESC, delivery_id DESC) = 1"""

_ROW_KEY_CONDITION = """s.enrolid = d.enrolid AND s.aid = d.aid AND s.yr = d.yr
    AND s.index_dt IS NOT DISTINCT FROM d.index_dt"""

MERGE_LATE_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (received_at),
    if(EXISTS (FROM scored_cohort s WHERE {_ROW_KEY_CONDITION}), 'updated', 'inserted') AS outcome
FROM ({LATEST_DELIVERIES_SQL}) d
UNION ALL SELECT DISTINCT {STUDY_COLUMNS}, pscore, NULL, 'kept'
FROM scored_cohort s WHERE NOT EXISTS (FROM late_deliveries d WHERE {_ROW_KEY_CONDITION})"""
