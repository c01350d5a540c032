"""Frequency counts, indexing and one-hot encoding for categorical covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equipoise.operators.preparation import filter_complete_cases
from equipoise.plans.joins import Lookup
from equipoise.plans.partitions import deduplicate_rows
from equipoise.study import STUDY_SPEC, CohortSpec


def explode_categories(covariates: Sequence[str]) -> Column:
    """Return a generator expression that unpivots the columns into `covariate` and `category` strings."""
    stack_args = [
        expr
        for name in covariates
        for expr in (F.lit(name), F.col(name).cast("string"))
    ]
    return F.stack(F.lit(len(covariates)), *stack_args).alias("covariate", "category")


def build_category_index(df: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Index each covariate's categories from 0 by descending frequency, flagging the last as `dropped`."""
    long_df = df.select(explode_categories(covariates)).where(F.isnotnull("category"))
    counts_df = long_df.groupBy("covariate", "category").agg(
        F.count("*").alias("row_count")
    )
    indexed_df = counts_df.withColumn(
        "category_index", _frequency_index([], F.col("row_count"))
    )
    max_index = F.max("category_index").over(Window.partitionBy("covariate"))
    return indexed_df.withColumn("dropped", F.col("category_index") == max_index)


def build_feature_entries(
    df: DataFrame, key: str, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Return the non-zero entries of each row's feature vector: one-hot blocks, then numeric features."""
    widths = {f"width_{n}": F.count_if(F.col("covariate") == n) for n in categorical}
    index_lookup = Lookup(
        build_category_index(df, categorical).where(~F.col("dropped")), **widths
    )
    stack_args, vector_size = [], 0
    for name in categorical:
        stack_args += [
            F.lit(name),
            F.col(name).cast("string"),
            F.lit(vector_size),
            F.lit(1.0),
        ]
        vector_size += index_lookup.metrics[f"width_{name}"]
    for name in numeric:
        stack_args += [
            F.lit(None),
            F.lit(None),
            F.lit(vector_size),
            F.col(name).cast("double"),
        ]
        vector_size += 1
    stacked = F.stack(F.lit(len(categorical) + len(numeric)), *stack_args)
    long_df = df.select(
        key, stacked.alias("covariate", "category", "offset", "feature_value")
    )
    return (
        index_lookup.attach(
            long_df, ["covariate", "category"], "left", ["category_index"]
        )
        .where(
            (F.isnull("covariate") | F.isnotnull("category_index"))
            & (F.col("feature_value") != 0)
        )
        .select(
            key,
            (F.col("offset") + F.zeroifnull("category_index")).alias(
                "feature_position"
            ),
            "feature_value",
            F.lit(vector_size).alias("vector_size"),
        )
    )


def profile_class_levels(df: DataFrame, spec: CohortSpec = STUDY_SPEC) -> DataFrame:
    """Return the categories in each cohort's model, with row counts per arm.

    `one_arm` flags a category that occurs in only one arm and therefore has no finite coefficient.
    """
    treated = F.col("treated_rows")
    controls = F.col("control_rows")
    return (
        deduplicate_rows(filter_complete_cases(df, spec))
        .select(*spec.cohort, "label", explode_categories(spec.categories))
        .groupBy(*spec.cohort, "covariate", "category")
        .agg(
            F.sum("label").alias("treated_rows"),
            F.sum(1 - F.col("label")).alias("control_rows"),
        )
        .withColumn("one_arm", (treated == 0) | (controls == 0))
        .withColumn("category_index", _frequency_index(spec.cohort, treated + controls))
    )


def find_unseen_categories(
    df: DataFrame, coefficients: DataFrame, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Return the categories that occur in a cohort but not in its stored model, skipping cohorts without one."""
    term_keys = [*spec.cohort, "covariate", "category"]
    categories_df = deduplicate_rows(df.select(*spec.identity, *spec.categories))
    categories_df = categories_df.select(
        *spec.cohort, explode_categories(spec.categories)
    )
    cohort_size = F.sum("row_count").over(Window.partitionBy(*spec.cohort, "covariate"))
    return (
        categories_df.groupBy(*term_keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn("row_share", F.col("row_count") / cohort_size)
        .where(F.isnotnull("category"))
        .join(coefficients.select(*spec.cohort), list(spec.cohort), "semi")
        .join(coefficients.select(*term_keys), term_keys, "anti")
    )


def _frequency_index(by: Sequence[str], frequency: Column) -> Column:
    window = Window.partitionBy(*by, "covariate").orderBy(frequency.desc(), "category")
    return F.row_number().over(window) - 1
