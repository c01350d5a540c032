"""Fit one binomial model per group, sharing a few passes over the data across all groups.

Spark ML fits one model at a time, provides no limiting solution when a category separates the
responses, and can't apply its logistic regression penalty with a complementary log-log link. This
module therefore implements a similar training loop: tasks sum the likelihood derivatives over their
rows, and only those sums are collected, subject to a size check. The rows are never shuffled.
"""

from __future__ import annotations

import itertools
import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equipoise.models.design import INTERCEPT, ModelSpec
from equipoise.models.likelihood import (
    LikelihoodSums,
    TrialPoint,
    add_sums,
    pack_blocks,
    recast_blocks,
    sum_blocks,
)
from equipoise.models.newton import NewtonFit, Passes
from equipoise.models.scoring import (
    MODEL_COLUMN,
    MAX_MAPPED_CATEGORIES,
    TERM_FIELDS,
    RowsWithTerms,
    StoredModels,
    Terms,
)
from equipoise.models.separation import set_aside
from equipoise.plans.staging import materialize_with_metrics

log = logging.getLogger(__name__)

# These thresholds select the execution plan and do not affect the result.
_COLLECTED_DOUBLES = 1 << 24
_MAX_COLLECTED_TERMS = 200_000
_MAX_LISTED_SEPARATED_TERMS = 1000
_MAX_LITERAL_MODELS = 16
_BLOCK_SCHEMA = """
    _terms array<struct<covariate: string, category: string, rows: bigint, events: bigint,
                        total: double, median: double>>,
    _events binary, _numbers binary, _codes binary
"""


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge, for example because squaring a numeric value overflows."""


@dataclass(frozen=True)
class FittedModels:
    """The fitted models of all groups, with the categories and coefficients needed to score any rows.

    Fits that did not converge produce no scores. `separated` holds any categories that were
    excluded due to separation and are not listed in a fit.
    """

    spark: SparkSession
    spec: ModelSpec
    key_schema: StructType
    fits: Sequence[NewtonFit]
    separated: DataFrame | None = None

    def require_convergence(self) -> FittedModels:
        if unconverged_keys := [fit.key for fit in self.fits if not fit.converged]:
            raise ConvergenceError(
                f"the {self.spec.link} fit did not converge for {unconverged_keys}"
            )
        return self

    def attach(self, rows: DataFrame) -> RowsWithTerms:
        """Attach each group's model terms to its rows, inlined as literals if the models are few and small."""
        can_inline = len(self.fits) <= _MAX_LITERAL_MODELS and all(
            len(f.terms) <= MAX_MAPPED_CATEGORIES for f in self.fits
        )
        if self.separated is not None or not can_inline:
            return StoredModels(self.coefficients(), self.spec).attach(rows)
        converged_fits = [fit for fit in self.fits if fit.converged]
        # Store only the model's index into literal arrays. A column of whole models would be copied for every row.
        index_cases = (
            F.when(self.is_group_of(fit), index)
            for index, fit in enumerate(converged_fits)
        )
        indexed_rows = rows.withColumn(
            MODEL_COLUMN, F.coalesce(*index_cases, F.lit(None).cast("int"))
        )
        return RowsWithTerms(
            indexed_rows,
            self.spec,
            terms=_build_literal_terms(converged_fits, self.spec),
        )

    def is_group_of(self, fit: NewtonFit) -> Column:
        key_conditions = (
            F.col(name).eqNullSafe(value) for name, value in zip(self.spec.by, fit.key)
        )
        return reduce(
            lambda acc, condition: acc & condition, key_conditions, F.lit(True)
        )

    def transform(self, rows: DataFrame, score: str = "pscore") -> DataFrame:
        """Add the predicted event probability; null for an unseen group or category, or a missing value."""
        with_terms = self.attach(rows)
        return with_terms.rows.withColumn(score, with_terms.probability()).select(
            *dict.fromkeys([*rows.columns, score])
        )

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add `features`, a Spark ML vector of the one-hot encoded categories followed by the numeric covariates."""
        with_terms = self.attach(rows)
        return with_terms.rows.select(
            *rows.columns, with_terms.features().alias("features")
        )

    def coefficients(self) -> DataFrame:
        """Return the coefficient table, from which `StoredModels` reproduces the same scores and encodings."""
        columns = "covariate string, category string, " + ", ".join(
            map(" ".join, TERM_FIELDS.items())
        )
        return self.with_separated(self.table(columns, _iter_term_rows), estimate=0.0)

    def table(
        self, columns: str, build_rows: Callable[[NewtonFit], Iterable[tuple]]
    ) -> DataFrame:
        """Build a report with the group key followed by `columns`, calling `build_rows` on each fit."""
        schema = StructType([*self.key_schema, *StructType.fromDDL(columns)])
        records = [
            dict(zip(schema.names, fit.key + row))
            for fit in self.fits
            for row in build_rows(fit)
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    def with_separated(self, report: DataFrame, **values: object) -> DataFrame:
        """Append the `separated` terms to a per-term report, filling their columns from `values`."""
        if self.separated is None:
            return report
        separated_terms = self.separated.withColumns(
            {name: F.lit(value) for name, value in values.items()}
        )
        return report.unionByName(separated_terms, allowMissingColumns=True).select(
            *report.columns
        )


def fit_models(
    rows: DataFrame,
    spec: ModelSpec,
    event: Column,
    with_covariance: bool = False,
    with_global_tests: bool = False,
    blocks: DataFrame | None = None,
) -> FittedModels:
    """Model the probability of `event`, using the rows where neither it nor any covariate is missing.

    Per-term tests require `with_covariance`, which adds one pass. `with_global_tests` adds two passes
    and also lists the separated categories in each fit. See `TrainingData` for `blocks`.
    """
    training_data = TrainingData(
        rows, spec, event, list_separated=with_global_tests, blocks=blocks
    )
    return training_data.fit(
        spec.penalty,
        [NewtonFit.test_terms] * with_covariance
        + [NewtonFit.test_whole_model] * with_global_tests,
    )


def pack_rows(rows: DataFrame, spec: ModelSpec, event: Column) -> DataFrame:
    """Pack the usable rows into compact blocks. Each block belongs to one group and carries its `by` columns."""
    return _to_blocks(_select_usable_rows(rows, spec, event), spec)


def repack_blocks(blocks: DataFrame, spec: ModelSpec) -> DataFrame:
    """Repack blocks for another model with the same covariates, which may treat integer categories as numeric."""
    return _to_blocks(blocks, spec, recast_blocks)


class TrainingData:
    """Training rows, packed and materialized once so that each pass of any fit reads only a few bytes per row.

    To skip packing, pass `blocks` for these rows derived from existing blocks (see `pack_rows`).
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: ModelSpec,
        event: Column,
        list_separated: bool = False,
        blocks: DataFrame | None = None,
    ) -> None:
        self.spec = spec
        self._key_schema = rows.select(*spec.by).schema.toNullable()
        usable_rows = _select_usable_rows(rows, spec, event)
        terms = self._store(_to_blocks(usable_rows, spec) if blocks is None else blocks)
        collected_terms = terms.take(_MAX_COLLECTED_TERMS + 1)
        num_separated = sum(term.events in (0, term.rows) for term in collected_terms)
        self._separated, self._unlisted = None, {}
        if not (spec.penalty or list_separated) and spec.categorical:
            if (
                num_separated > _MAX_LISTED_SEPARATED_TERMS
                or len(collected_terms) > _MAX_COLLECTED_TERMS
            ):
                remaining_rows, self._separated = set_aside(usable_rows, spec, "_event")
                separated_counts = (
                    self._separated.groupBy(*spec.by).count().toLocalIterator()
                )
                self._unlisted = {tuple(key): count for *key, count in separated_counts}
                categorical_terms = self._store(_to_blocks(remaining_rows, spec)).where(
                    F.isnotnull("category")
                )
                terms = terms.where(F.isnull("category")).union(categorical_terms)
                collected_terms = terms.take(_MAX_COLLECTED_TERMS + 1)
        self._groups: dict[tuple, list[Row]] = defaultdict(list)
        for term in (
            collected_terms
            if len(collected_terms) <= _MAX_COLLECTED_TERMS
            else terms.toLocalIterator()
        ):
            self._groups[tuple(term[: len(spec.by)])].append(term)

    def fit(
        self, penalty: float, tests: Sequence[Callable[[NewtonFit], Passes[None]]] = ()
    ) -> FittedModels:
        """Fit a model for every group. Data packed for a penalised model can be reused with any penalty."""

        def iter_passes(fit: NewtonFit) -> Passes[None]:
            yield from fit.search()
            for test in tests if fit.converged else ():
                yield from test(fit)

        spec = replace(self.spec, penalty=penalty)
        fits = [
            NewtonFit(spec, key, terms, self._unlisted.get(key, 0))
            for key, terms in self._groups.items()
        ]
        self._run({fit.key: iter_passes(fit) for fit in fits})
        for fit in fits:
            log.log(
                logging.INFO if fit.converged else logging.WARNING,
                "%s fit %s: converged=%s after %d iterations, %d rows of which %d set aside",
                *(
                    spec.link,
                    fit.key,
                    fit.converged,
                    fit.iterations,
                    fit.rows,
                    fit.rows_set_aside,
                ),
            )
        return FittedModels(
            self._blocks.sparkSession, spec, self._key_schema, fits, self._separated
        )

    def _store(self, blocks: DataFrame) -> DataFrame:
        """Materialize the blocks and return summary statistics for each group's terms."""
        spec = self.spec
        self._blocks, metrics = materialize_with_metrics(blocks, blocks=F.count("*"))
        self._block_count = metrics["blocks"]
        return (
            self._blocks.select(*spec.by, F.inline("_terms"))
            .groupBy(*spec.by, "covariate", "category")
            .agg(
                *(F.sum(name).alias(name) for name in ("rows", "events", "total")),
                F.max_by("median", F.struct("rows", "median")).alias("centre"),
            )
        )

    def _run(self, passes_by_group: Mapping[tuple, Passes[None]]) -> None:
        """Batch as many groups per pass as the collect limit allows, starting new groups as others finish."""
        unstarted = ((key, next(passes)) for key, passes in passes_by_group.items())
        pending = {}
        while True:
            batch, num_doubles = {}, 0
            for key, trial in itertools.chain(list(pending.items()), unstarted):
                pending[key], num_doubles = trial, num_doubles + LikelihoodSums.length(
                    trial
                )
                if batch and num_doubles > _COLLECTED_DOUBLES:
                    break
                batch[key] = trial
            if not batch:
                return
            for key, sums in zip(batch, self._one_pass(batch)):
                try:
                    pending[key] = passes_by_group[key].send(sums)
                except StopIteration:
                    del pending[key]

    def _one_pass(self, trials: Mapping[tuple, TrialPoint]) -> list[LikelihoodSums]:
        sum_partition = partial(sum_blocks, by=self.spec.by, trials=trials)
        partial_sums = self._blocks.mapInArrow(
            sum_partition, "model bigint, sums binary"
        )
        totals = [np.zeros(LikelihoodSums.length(trial)) for trial in trials.values()]
        # Tree-aggregate on the executors first if there are too many partial sums to collect.
        num_partials = self._block_count
        max_partials = max(_COLLECTED_DOUBLES // sum(map(len, totals)), 1)
        while num_partials > max_partials:
            num_partials = math.ceil(num_partials / max(max_partials, 4))
            buckets = partial_sums.groupBy(
                "model", F.pmod(F.xxhash64("sums"), F.lit(num_partials))
            )
            partial_sums = buckets.applyInArrow(add_sums, partial_sums.schema)
        for model_index, sums in partial_sums.collect():
            totals[model_index] += np.frombuffer(sums)
        return list(map(LikelihoodSums.of, totals, trials.values()))


def _select_usable_rows(rows: DataFrame, spec: ModelSpec, event: Column) -> DataFrame:
    return rows.where(event.isNotNull() & ~spec.lacks_covariate(rows)).select(
        *spec.by,
        event.alias("_event"),
        F.lit(1.0).alias(INTERCEPT),
        *(column.alias(name) for name, column in spec.numbers(rows).items()),
        *(F.col(name).cast("string").alias(name) for name in spec.categorical),
    )


def _to_blocks(
    rows: DataFrame, spec: ModelSpec, pack_fn: Callable = pack_blocks
) -> DataFrame:
    schema = StructType(
        [*rows.select(*spec.by).schema.toNullable(), *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    columns_by_role = {
        "by": spec.by,
        "numeric": (INTERCEPT, *spec.numeric),
        "categorical": spec.categorical,
    }
    return rows.mapInArrow(
        partial(pack_fn, **columns_by_role, schema=to_arrow_schema(schema)), schema
    )


def _iter_term_rows(fit: NewtonFit) -> Iterator[tuple]:
    """Yield each term with its `TERM_FIELDS`. Frequent categories come first to speed up lookups."""
    if not fit.converged:
        return
    estimates = fit.estimates.tolist()
    is_baseline = fit.is_baseline
    feature_indices = itertools.count()
    rounds = fit.limit_rounds.tolist()
    events = fit.limit_events.tolist()
    for covariate in (*fit.spec.categorical, *fit.spec.numeric, INTERCEPT):
        for position in fit.positions_of(covariate):
            limit = (
                (rounds[position], events[position])
                if rounds[position]
                else (None, None)
            )
            yield *fit.terms[position], estimates[position], (
                None if is_baseline[position] else next(feature_indices)
            ), *limit


def _build_literal_terms(fits: Sequence[NewtonFit], spec: ModelSpec) -> Terms:
    """Build a literal lookup expression for each term field, selecting the fit by the row's `MODEL_COLUMN` index."""
    field_values: dict[tuple[str, str], list[dict]] = defaultdict(
        lambda: [{} for _ in fits]
    )
    for model_index, fit in enumerate(fits):
        for covariate, category, *values in _iter_term_rows(fit):
            for field, value in zip(TERM_FIELDS, values):
                if value is not None:
                    field_values[covariate, field][model_index][category] = value

    def get_model_value(values: list, data_type: str) -> Column:
        return F.get(
            F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>"),
            F.col(MODEL_COLUMN),
        )

    def build_lookup(covariate: str, field: str, data_type: str) -> Column:
        if (covariate, field) not in field_values:
            return F.lit(None).cast(data_type)
        if covariate not in spec.categorical:
            return get_model_value(
                [values.get(None) for values in field_values[covariate, field]],
                data_type,
            )
        category_map = get_model_value(
            field_values[covariate, field], f"map<string, {data_type}>"
        )
        return F.try_element_at(category_map, F.col(covariate).cast("string"))

    covariates = (INTERCEPT, *spec.numeric, *spec.categorical)
    return {
        name: {
            field: build_lookup(name, field, data_type)
            for field, data_type in TERM_FIELDS.items()
        }
        for name in covariates
    }
