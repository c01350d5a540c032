"""Batch and streaming scoring from model coefficients, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from equipoise.functions.recode import any_null
from equipoise.functions.vectors import sparse_vector
from equipoise.models.design import INTERCEPT, ModelSpec, build_propensity_spec
from equipoise.plans.joins import Lookup
from equipoise.study import STUDY_SPEC, CohortSpec

# The column that holds each row's model terms. See `build_model_schema` for its schema.
MODEL_COLUMN = "_model"
# The fields stored per term. `position` is its index in a feature vector, null for a baseline,
# and the vector's size for the intercept. A separated term sets a row's probability to
# `limit_event` (0 or 1), unless another term of that row has an earlier `limit_round`.
TERM_FIELDS = {
    "estimate": "double",
    "position": "int",
    "limit_round": "int",
    "limit_event": "boolean",
}
# Spark map lookups are linear scans, so a covariate with more categories than this is joined instead.
MAX_MAPPED_CATEGORIES = 256

# A row's `TERM_FIELDS` for the intercept and each covariate, as a struct or as one column per field.
Terms = dict[str, Column | Mapping[str, Column]]


def build_model_schema(model: ModelSpec) -> StructType:
    """Build a schema with a term for the intercept and each numeric covariate, and a term map per categorical one."""
    term_type = StructType.fromDDL(", ".join(map(" ".join, TERM_FIELDS.items())))
    fields = [StructField(name, term_type) for name in (INTERCEPT, *model.numeric)]
    return StructType(
        fields
        + [
            StructField(name, MapType(StringType(), term_type))
            for name in model.categorical
        ]
    )


class RowsWithTerms:
    """`rows` with their model's terms attached, and the scoring expressions derived from them.

    Each expression is null if the model, a covariate or a category is missing. If `terms` provides an
    expression for every field of each covariate's term, `MODEL_COLUMN` only has to be null for a row
    without a model.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: ModelSpec,
        joined: Collection[str] = (),
        terms: Terms | None = None,
    ) -> None:
        self.rows = rows
        self._link = spec.link
        self._numbers = spec.numbers(rows)
        if terms is None:
            mapped_terms = {
                _term_column_name(name): F.try_element_at(
                    F.col(MODEL_COLUMN)[name], F.col(name).cast("string")
                )
                for name in spec.categorical
                if name not in joined
            }
            self.rows = rows.withColumns(mapped_terms)
            terms = {
                name: F.col(MODEL_COLUMN)[name] for name in (INTERCEPT, *spec.numeric)
            }
            terms |= {name: F.col(_term_column_name(name)) for name in spec.categorical}
        self._terms = terms
        self._intercept = terms[INTERCEPT]
        self._categories = [terms[name] for name in spec.categorical]

    def linear_predictor(self) -> Column:
        """Return the linear predictor, which is infinite for a row with a separated term."""
        products = F.array(
            *(
                self._terms[name]["estimate"] * value
                for name, value in self._numbers.items()
            )
        )
        # The lambda makes Spark split the generated code into small methods. A single one is too long for the JIT.
        eta = F.aggregate(
            products.cast("array<double>"),
            self._intercept["estimate"],
            lambda acc, x: acc + x,
        )
        for term in self._categories:
            eta += term["estimate"]
        terms = [self._intercept, *self._categories]
        earliest = F.least(
            F.lit(None),
            *(
                2 * term["limit_round"] + term["limit_event"].cast("int")
                for term in terms
            ),
        )
        return eta + F.coalesce((earliest % 2 - 0.5) * float("inf"), F.lit(0.0))

    def probability(self, eta: Column | None = None) -> Column:
        """Return the event probability for `eta`, which defaults to the row's linear predictor."""
        eta = self.linear_predictor() if eta is None else eta
        return (
            -F.expm1(-F.exp(eta)) if self._link == "cloglog" else 1 / (1 + F.exp(-eta))
        )

    def features(self) -> Column:
        """Build a Spark ML vector of one-hot blocks, then numeric features. An unseen category encodes as zeros."""
        indicators = F.array_compact(
            F.array(*(term["position"] for term in self._categories))
        ).cast("array<int>")
        numeric_positions = F.array(
            *(self._terms[name]["position"] for name in self._numbers)
        )
        values = F.concat(
            F.array_repeat(F.lit(1.0), F.size(indicators)),
            F.array(*self._numbers.values()),
        )
        vector = sparse_vector(
            self._intercept["position"], F.concat(indicators, numeric_positions), values
        )
        return F.when(~any_null([MODEL_COLUMN, *self._numbers.values()]), vector)


class StoredModels:
    """Models stored as a table of group keys, `covariate`, `category`, `estimate` and any other `TERM_FIELDS`.

    A group that lacks the intercept or a numeric covariate has no model.
    """

    def __init__(self, coefficients: DataFrame, spec: ModelSpec) -> None:
        self.spec = spec
        covariate = F.col("covariate")
        category = F.col("category")
        term = F.col("term")
        fields = (
            (F.col(name) if name in coefficients.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in TERM_FIELDS.items()
        )
        terms = coefficients.select(
            _model_join_key(spec), covariate, category, F.struct(*fields).alias("term")
        )
        terms = terms.where(term["estimate"].isNotNull())

        counts = (
            terms.where(covariate.isin(*spec.categorical))
            .groupBy("_group", covariate)
            .count()
        )
        (high_cardinality,) = (
            counts.where(F.col("count") > MAX_MAPPED_CATEGORIES)
            .agg(F.collect_set(covariate))
            .first()
        )
        self._joined = {
            name: Lookup(
                terms.where(covariate == name)
                .drop("covariate")
                .toDF("_group", "_category", _term_column_name(name))
            )
            for name in high_cardinality
        }
        numeric_terms = {
            name: F.max(F.when((covariate == name) & category.isNull(), term))
            for name in (INTERCEPT, *spec.numeric)
        }
        entry = F.when(category.isNotNull(), F.struct(category, term))
        category_maps = {
            name: F.map_from_entries(F.collect_list(F.when(covariate == name, entry)))
            for name in spec.categorical
            if name not in high_cardinality
        }
        model = F.struct(
            *(
                value.alias(name)
                for name, value in (numeric_terms | category_maps).items()
            )
        )
        models = terms.groupBy("_group").agg(model.alias(MODEL_COLUMN))
        self._models = Lookup(
            models.where(~any_null(f"{MODEL_COLUMN}.{name}" for name in numeric_terms))
        )

    def attach(self, rows: DataFrame) -> RowsWithTerms:
        joined_df = self._models.attach(
            rows.select("*", _model_join_key(self.spec)), ["_group"], "left"
        )
        for name, term_lookup in self._joined.items():
            keyed_df = joined_df.withColumn("_category", F.col(name).cast("string"))
            joined_df = term_lookup.attach(keyed_df, ["_group", "_category"], "left")
        return RowsWithTerms(joined_df, self.spec, self._joined)

    def transform(self, rows: DataFrame, score_col: str = "pscore") -> DataFrame:
        """Add the event probability and a `status` column that gives the reason for any unscored row."""
        with_terms = self.attach(rows)
        status = (
            F.when(F.isnull(MODEL_COLUMN), "no_model")
            .when(F.isnotnull(score_col), "scored")
            .when(self.spec.lacks_covariate(rows), "missing_value")
            .otherwise("unseen_category")
        )
        scored_df = with_terms.rows.withColumn(score_col, with_terms.probability())
        return scored_df.select(
            *dict.fromkeys([*rows.columns, score_col]), status.alias("status")
        )


def score_subjects(
    rows: DataFrame, coefficients: DataFrame, spec: CohortSpec = STUDY_SPEC
) -> DataFrame:
    """Score study rows with stored propensity models that measure the index time in whole days."""
    models = StoredModels(
        coefficients, replace(build_propensity_spec(spec), whole_days=True)
    )
    return models.transform(rows, spec.score).select(
        *spec.identity, "status", spec.score
    )


def _model_join_key(spec: ModelSpec) -> Column:
    """Build the join key from the grouping columns, or from a constant if the model is ungrouped."""
    return (F.struct(*spec.by) if spec.by else F.lit(0)).alias("_group")


def _term_column_name(covariate: str) -> str:
    return f"_term_{covariate}"
