"""Distributed filtering of separated categories, for when there are too many to collect for a fit.

A nearly unique count or code separates almost every row. Such categories have no
coefficient to estimate, so they stay in a DataFrame and are never passed to the fit.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.models.design import ModelSpec
from equipoise.operators.categories import explode_categories
from equipoise.plans.joins import Lookup
from equipoise.plans.staging import materialize_with_metrics, stage_as_parquet


def set_aside(
    df: DataFrame, spec: ModelSpec, event_col: str
) -> tuple[DataFrame, DataFrame]:
    """Iteratively remove single-response categories, and return the remaining rows and the removed categories.

    Each removed category has its group keys, `covariate`, `category`, `limit_round` and `limit_event`.
    The last two are null for a category that only lost its rows through the removal of other categories.
    """
    term_keys = [*spec.by, "covariate", "category"]
    separated_dfs = []
    all_terms = None
    for round_no in itertools.count(1):
        grouped = df.select(
            *spec.by, event_col, explode_categories(spec.categorical)
        ).groupBy(*term_keys)
        single_response = F.when(
            F.min(event_col) == F.max(event_col), F.min(event_col)
        ).alias("limit_event")
        separated_covariates = F.collect_set(
            F.when(F.isnotnull("limit_event"), F.col("covariate"))
        )
        terms, metrics = materialize_with_metrics(
            grouped.agg(single_response), covariates=separated_covariates
        )
        all_terms = terms if all_terms is None else all_terms
        separated_dfs.append(
            terms.where(F.isnotnull("limit_event")).withColumn(
                "limit_round", F.lit(round_no)
            )
        )
        if not metrics["covariates"]:
            break
        for name in metrics["covariates"]:
            excluded_df = (
                separated_dfs[-1]
                .where(F.col("covariate") == name)
                .select(F.struct(*spec.by, "category").alias("_term"))
            )
            keyed_df = df.withColumn(
                "_term", F.struct(*spec.by, F.col(name).alias("category"))
            )
            df = Lookup(excluded_df).attach(keyed_df, ["_term"], "anti").drop("_term")
        df = stage_as_parquet(df)

    parts = [
        *separated_dfs,
        all_terms.select(*term_keys),
        terms.select(*term_keys, F.lit(True).alias("remains")),
    ]
    history = reduce(
        lambda acc, part: acc.unionByName(part, allowMissingColumns=True), parts
    )
    status_df = history.groupBy(*term_keys).agg(
        *(F.max(name).alias(name) for name in history.columns if name not in term_keys)
    )
    return df, stage_as_parquet(status_df.where(F.isnull("remains")).drop("remains"))
