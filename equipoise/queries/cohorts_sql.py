"""DuckDB SQL equivalents of `equipoise.queries.cohorts`, run against views named after the tables."""

CATEGORY_COLUMNS = """agegrp, medication_use, sex, race, region, cost_lvl, comor, conco_vax, prev_use,
    nb_inpat, nb_outpt_er"""
STUDY_COLUMNS = f"enrolid, aid, yr, index_dt, vax, {CATEGORY_COLUMNS}"
PROFILE_COLUMNS = """agegrp, cost_lvl, comor, prev_use, medication_use, conco_vax, race, sex,
    nb_inpat, nb_outpt_er, index_dt, region"""
HAS_ARM = "vax IN ('Vaccinated', 'Unvaccinated')"
TEXT_NAMES = (
    "agegrp cost_lvl comor prev_use medication_use conco_vax race sex region".split()
)
CATEGORY_NAMES = [*TEXT_NAMES, "nb_inpat", "nb_outpt_er"]
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in [*CATEGORY_NAMES, "index_dt"]
)


def age_band_sql(age_column: str) -> str:
    return f"""CASE WHEN {age_column} < 20 THEN 'Under 20' WHEN {age_column} < 40 THEN '20-39'
        WHEN {age_column} < 60 THEN '40-59' ELSE '60+' END"""


def unpivot_covariates_sql(table: str, covariates: list[str]) -> str:
    """Build SQL that unpivots each row into one row per covariate, adding `block`, `covariate` and `category`."""
    return " UNION ALL ".join(
        f"SELECT *, {block} AS block, '{name}' AS covariate, {name}::VARCHAR AS category FROM {table}"
        for block, name in enumerate(covariates)
    )


def _feature_entries_sql(categorical: list[str], numeric: list[str]) -> str:
    numeric_entries_sql = " UNION ALL ".join(
        f"SELECT row_id, (SELECT count(*) FROM positions) + {offset}, {name} FROM model_cohort"
        for offset, name in enumerate(numeric)
    )
    return f"""
WITH entries AS ({unpivot_covariates_sql("model_cohort", categorical)}),
indicators AS (
    SELECT block, category, count(*) AS n FROM entries GROUP BY block, category
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY n, category DESC) > 1),
positions AS (
    SELECT *, row_number() OVER (ORDER BY block, n DESC, category) - 1 AS place FROM indicators),
cells AS (
    SELECT row_id, place, 1 AS amount FROM entries JOIN positions USING (block, category)
    UNION ALL {numeric_entries_sql})
SELECT row_id, place::INT AS feature_position, amount::DOUBLE AS feature_value,
    (SELECT count(*) + {len(numeric)} FROM positions)::INT AS vector_size
FROM cells WHERE amount <> 0"""


CHECKED_LINES_CTE = """
fields AS (SELECT *, string_split(line, ',') AS f FROM source_lines),
faults AS (
    SELECT *,
        list_filter([1, 3, 11, 12, 13],
            lambda i: f[i] <> '' AND NOT regexp_full_match(f[i], ' *-?[0-9]{1,18} *'))[1] AS bad,
        list_filter(range(1, 16), lambda i: i NOT IN (1, 5, 15) AND f[i] = '')[1] AS missing
    FROM fields),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN len(f) <> 15 THEN 'field_count' WHEN bad IS NOT NULL THEN 'bad_number'
        WHEN missing IS NOT NULL THEN 'missing_value' END AS reason
    FROM faults),
typed AS (
    SELECT line_id, reason, try_cast(f[1] AS BIGINT) AS age_years, nullif(f[2], '') AS cost_lvl,
        try_cast(f[3] AS BIGINT) AS age, nullif(f[4], '') AS comor, nullif(f[6], '') AS prev_use,
        nullif(f[7], '') AS medication_use, nullif(f[8], '') AS conco_vax,
        nullif(f[9], '') AS race, nullif(f[10], '') AS sex, try_cast(f[11] AS BIGINT) AS nb_inpat,
        try_cast(f[12] AS BIGINT) AS nb_outpt_er, try_cast(f[13] AS BIGINT) AS index_dt,
        nullif(f[14], '') AS region, nullif(f[15], '') AS label_text
    FROM checked)"""

NOISELESS_COHORT_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, {age_band_sql("age_years")} AS agegrp, * EXCLUDE (line_id, reason, age_years, label_text),
    (label_text IS NOT DISTINCT FROM ' <=50K')::INT AS vax
FROM typed WHERE reason IS NULL"""

SOURCE_LINE_REJECTS_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT line_id, file_name, reason, if(len(f) = 15, coalesce(bad, missing), NULL)::INT AS field_no,
    len(f)::INT AS field_count
FROM checked WHERE reason IS NOT NULL"""

VALIDATE_STUDY_COHORT_SQL = f"""
WITH once AS (SELECT *, count(*) AS copies FROM study_cohort GROUP BY ALL),
dated AS (
    SELECT *, count(index_dt) OVER (PARTITION BY enrolid, aid, yr, index_dt::DATE) AS on_day
    FROM once)
SELECT aid, yr, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (vax IS NULL OR NOT {HAS_ARM}) AS unknown_arm,
    count(*) FILTER (index_dt IS NULL) AS no_date,
    count(*) FILTER (year(index_dt) <> yr) AS wrong_year,
    count(*) FILTER (index_dt::TIME <> TIME '00:00:00') AS with_time,
    count(*) FILTER (NOT ({IS_COMPLETE})) AS missing_covariate,
    count(*) FILTER (on_day > 1) AS same_day_rows
FROM dated GROUP BY aid, yr"""

AGE_BAND_CHECK_SQL = f"""
SELECT aid, yr, age_band, agegrp, count(*) AS row_count, count(*) - count(age) AS null_ages,
    agegrp IS NOT DISTINCT FROM age_band AS agrees
FROM (SELECT DISTINCT *, {age_band_sql("age")} AS age_band FROM study_cohort)
GROUP BY aid, yr, age_band, agegrp"""

COMPLETE_CASES_SQL = f"""
SELECT enrolid, aid, yr, index_dt, {CATEGORY_COLUMNS}, (vax = 'Vaccinated')::INT AS label
FROM study_cohort WHERE {HAS_ARM} AND {IS_COMPLETE}"""

DISTINCT_COHORT_ROWS_SQL = f"""
SELECT {STUDY_COLUMNS}, age, count(*) AS copies FROM study_cohort GROUP BY ALL"""

TRIM_SCORES_SQL = f"""
SELECT {STUDY_COLUMNS}, pscore FROM scored_cohort WHERE pscore >= 1e-9 AND pscore < 1"""

INDEX_DAY_EXTRACT_SQL = f"""
SELECT *, upper(strftime(index_dt, '%d%b%Y')) AS day_text,
    row_number() OVER (ORDER BY aid, yr, index_dt, enrolid) AS sort_position
FROM (SELECT DISTINCT {STUDY_COLUMNS} FROM study_cohort WHERE index_dt::DATE = DATE '2018-10-01')"""

STACK_COHORTS_BY_NAME_SQL = f"""
SELECT 'study_cohort' AS source_table, {STUDY_COLUMNS}, age, NULL AS pscore FROM study_cohort
UNION ALL SELECT 'scored_cohort', {STUDY_COLUMNS}, NULL, pscore FROM scored_cohort"""

CATEGORY_INDEX_SQL = f"""
SELECT covariate, category, count(*) AS row_count,
    (row_number() OVER (PARTITION BY covariate ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index,
    row_number() OVER (PARTITION BY covariate ORDER BY count(*), category DESC) = 1 AS dropped
FROM ({unpivot_covariates_sql("model_cohort", TEXT_NAMES)}) GROUP BY covariate, category"""

FEATURE_VECTORS_SQL = _feature_entries_sql(
    TEXT_NAMES, ["nb_inpat", "nb_outpt_er", "index_dt"]
)

CLASS_DESIGN_SQL = _feature_entries_sql(CATEGORY_NAMES, ["index_dt"])

CLASS_LEVEL_PROFILE_SQL = f"""
WITH usable AS (SELECT DISTINCT * FROM study_cohort WHERE {HAS_ARM} AND {IS_COMPLETE})
SELECT aid, yr, covariate, category, count(*) FILTER (vax = 'Vaccinated') AS treated_rows,
    count(*) FILTER (vax = 'Unvaccinated') AS control_rows, count(DISTINCT vax) = 1 AS one_arm,
    (row_number() OVER (PARTITION BY aid, yr, covariate ORDER BY count(*) DESC, category) - 1)::INT
        AS category_index
FROM ({unpivot_covariates_sql("usable", CATEGORY_NAMES)}) GROUP BY aid, yr, covariate, category"""

UNSEEN_CATEGORIES_SQL = f"""
WITH once AS (
    SELECT *, count(*) OVER (PARTITION BY aid, yr) AS cohort_rows
    FROM (SELECT DISTINCT * FROM study_cohort) SEMI JOIN stored_model USING (aid, yr))
SELECT aid, yr, covariate, category, count(*) AS row_count, count(*) / max(cohort_rows) AS row_share
FROM ({unpivot_covariates_sql("once", CATEGORY_NAMES)}) ANTI JOIN stored_model USING (aid, yr, covariate, category)
WHERE category IS NOT NULL GROUP BY aid, yr, covariate, category"""
