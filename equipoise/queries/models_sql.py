"""DuckDB SQL for scoring with stored coefficients. Model fitting is iterative and has no SQL equivalent."""

from equipoise.queries.cohorts_sql import CATEGORY_NAMES, IS_COMPLETE


def _estimate_subquery(covariate: str, category_predicate: str) -> str:
    return f"""(SELECT estimate FROM stored_model m
        WHERE m.aid = s.aid AND m.yr = s.yr AND covariate = '{covariate}' AND category {category_predicate})"""


SCORE_WITH_STORED_MODEL_SQL = f"""
WITH terms AS (
    SELECT *, {_estimate_subquery("intercept", "IS NULL")} AS intercept,
        {_estimate_subquery("index_dt", "IS NULL")} AS slope,
        {" + ".join(_estimate_subquery(name, f"= s.{name}::VARCHAR") for name in CATEGORY_NAMES)} AS effects
    FROM study_cohort s)
SELECT enrolid, aid, yr, index_dt,
    CASE WHEN intercept IS NULL OR slope IS NULL THEN 'no_model'
        WHEN NOT ({IS_COMPLETE}) THEN 'missing_value'
        WHEN effects IS NULL THEN 'unseen_category' ELSE 'scored' END AS status,
    1 - exp(-exp(intercept + slope * (index_dt::DATE - DATE '1970-01-01') + effects)) AS pscore
FROM terms"""
