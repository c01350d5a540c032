"""Executor-side fitting code: pack rows into compact blocks and aggregate the likelihood over them.

Each row stores one value per covariate, so its one-hot vector is never materialized. Sums over indicators
are computed as weighted counts of category codes, at a cost that doesn't grow with cardinality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from equipoise.plans.staging import register_module_by_value

register_module_by_value(__name__)

# Maximum rows per block, chosen so that category codes fit in 16 bits.
_BLOCK_ROWS = 1 << 16
_MAX_EXPONENT = 300.0
# The crosstab of two covariates with this many categories each is no larger than a full block.
_NARROW_THRESHOLD = 256

# (covariate name, category). The category is None for numeric covariates and the intercept.
Term = tuple[str, str | None]


class TrialPoint(NamedTuple):
    """The coefficients at which to evaluate one model's likelihood.

    Rows with a term flagged in `set_aside` are excluded. `columns` maps the other terms to the Hessian's
    `width` columns, of which the first `core` also have a full row. If `direction` is set, the
    Hessian-vector product with it is accumulated instead of the gradient.
    """

    positions: Mapping[Term, int]
    coefficients: np.ndarray
    set_aside: np.ndarray
    centres: np.ndarray
    link: str
    expected: bool
    columns: np.ndarray
    core: int
    width: int
    direction: np.ndarray | None = None


class LikelihoodSums(NamedTuple):
    """Views into one flat vector of sums over the included rows.

    `squares` holds the included row count for a category or the intercept, and the sum of squared
    deviations over all rows for a numeric covariate. `crossed` holds the off-diagonal Hessian entries,
    once per pair of terms. Its last row and column absorb entries that have no dedicated cell.
    """

    loss: np.ndarray
    gradient: np.ndarray
    squares: np.ndarray
    events: np.ndarray
    diagonal: np.ndarray
    crossed: np.ndarray

    @staticmethod
    def length(trial: TrialPoint) -> int:
        return 1 + 4 * len(trial.coefficients) + (trial.core + 1) * (trial.width + 1)

    @classmethod
    def of(cls, buffer: np.ndarray, trial: TrialPoint) -> LikelihoodSums:
        loss, per_term, off_diagonal = np.split(
            buffer, [1, 1 + 4 * len(trial.coefficients)]
        )
        return cls(
            loss, *per_term.reshape(4, -1), off_diagonal.reshape(trial.core + 1, -1)
        )


class _CovariateBundle(NamedTuple):
    """Covariates encoded as one combined code per row, so that a single bincount aggregates all of them.

    `members` is an indicator matrix with one row per term in `positions`, marking the codes that include
    that term. If it is None, the bundle has a single covariate whose codes map directly to its terms.
    """

    codes: np.ndarray
    positions: np.ndarray
    members: np.ndarray | None = None

    @property
    def size(self) -> int:
        return len(self.positions) if self.members is None else self.members.shape[1]

    def per_row(self, values: np.ndarray) -> np.ndarray:
        term_values = values[self.positions]
        return (term_values if self.members is None else term_values @ self.members)[
            self.codes
        ]

    def per_term(self, weights: np.ndarray) -> np.ndarray:
        totals = np.bincount(self.codes, weights, self.size)
        return totals if self.members is None else self.members @ totals


def pack_blocks(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack each model's rows into blocks, yielding one row per block. `numeric` must start with the all-ones intercept."""
    for table in _iter_chunks(batches):
        for group in _groups(table, by):
            key = {name: group[name][0].as_py() for name in by}
            yield pa.RecordBatch.from_pylist(
                [key | _pack_block(group, numeric, categorical)], schema
            )


def recast_blocks(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Like `pack_blocks`, but repack existing blocks, casting categorical covariates now in `numeric` to double."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            (block,) = batch.slice(row_index, 1).to_pylist()
            events, numeric_values, codes = _unpack_block(block)
            columns = {"_event": events} | {
                term["covariate"]: values
                for term, values in zip(block["_terms"], numeric_values)
            }
            for (name, terms), covariate_codes in zip(
                groupby(
                    block["_terms"][len(numeric_values) :], itemgetter("covariate")
                ),
                codes,
            ):
                categories = pa.array([term["category"] for term in terms])
                if name in numeric:
                    columns[name] = categories.cast(pa.float64()).take(covariate_codes)
                else:
                    columns[name] = pa.DictionaryArray.from_arrays(
                        covariate_codes, categories
                    )
            key = {name: block[name] for name in by}
            yield pa.RecordBatch.from_pylist(
                [key | _pack_block(pa.table(columns), numeric, categorical)], schema
            )


def sum_blocks(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    trials: Mapping[tuple, TrialPoint],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's `LikelihoodSums` for each model being evaluated, keyed by its index in `trials`."""
    model_indices = {key: index for index, key in enumerate(trials)}
    totals: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for row_index in range(batch.num_rows):
            key = tuple(batch[name][row_index].as_py() for name in by)
            if key in trials:
                if key not in totals:
                    totals[key] = np.zeros(LikelihoodSums.length(trials[key]))
                _accumulate_block(
                    batch.slice(row_index, 1).to_pylist()[0],
                    trials[key],
                    LikelihoodSums.of(totals[key], trials[key]),
                )
    for key, total in totals.items():
        yield pa.record_batch(
            {"model": [model_indices[key]], "sums": [total.tobytes()]}
        )


def add_sums(partials: pa.Table) -> pa.Table:
    """Merge one model's partial sums from `sum_blocks`."""
    total = sum(np.frombuffer(partial_sum.as_py()) for partial_sum in partials["sums"])
    return pa.table({"model": partials["model"].slice(0, 1), "sums": [total.tobytes()]})


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(part.num_rows for part in pending) >= _BLOCK_ROWS:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, _BLOCK_ROWS)
            pending = table.slice(_BLOCK_ROWS).to_batches()
    if any(part.num_rows for part in pending):
        yield pa.Table.from_batches(pending)


def _groups(table: pa.Table, by: Sequence[str]) -> list[pa.Table]:
    if not by:
        return [table]
    indexed_keys = table.select(list(by)).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    indices_by_group = indexed_keys.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return [
        table.take(row_indices.values) for row_indices in indices_by_group["_row_list"]
    ]


def _pack_block(
    table: pa.Table, numeric: Sequence[str], categorical: Sequence[str]
) -> dict[str, Any]:
    """Serialize the rows as arrays, with a list of the terms present. Codes index their covariate's terms in that list."""
    events = table["_event"].to_numpy()
    numeric_values = np.stack([table[name].to_numpy() for name in numeric])
    terms = [
        {
            "covariate": name,
            "rows": len(values),
            "events": int(events.sum()),
            "total": values.sum(),
            "median": np.median(values),
        }
        for name, values in zip(numeric, numeric_values)
    ]
    codes = np.empty((len(categorical), len(events)), dtype=np.uint16)
    for index, name in enumerate(categorical):
        encoded = table[name].combine_chunks().dictionary_encode()
        codes[index] = encoded.indices.to_numpy()
        row_counts = np.bincount(codes[index]).tolist()
        event_counts = np.bincount(
            codes[index][events], minlength=len(row_counts)
        ).tolist()
        terms += [
            {
                "covariate": name,
                "category": category,
                "rows": row_count,
                "events": event_count,
            }
            for category, row_count, event_count in zip(
                encoded.dictionary.to_pylist(), row_counts, event_counts
            )
        ]
    arrays = {"_events": events, "_numbers": numeric_values, "_codes": codes}
    return {"_terms": terms} | {name: array.tobytes() for name, array in arrays.items()}


def _unpack_block(
    block: Mapping[str, Any],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a block's events, numeric values and category codes. The last two have one row per covariate."""
    events = np.frombuffer(block["_events"], dtype=bool)
    numeric_values = np.frombuffer(block["_numbers"]).reshape(-1, len(events))
    return (
        events,
        numeric_values,
        np.frombuffer(block["_codes"], dtype=np.uint16).reshape(-1, len(events)),
    )


def _accumulate_block(
    block: Mapping[str, Any], trial: TrialPoint, sums: LikelihoodSums
) -> None:
    events, numeric_values, codes = _unpack_block(block)
    numeric_values = numeric_values - trial.centres[:, None]
    positions_by_covariate: dict[str, list[int]] = {}
    for term in block["_terms"][len(numeric_values) :]:
        position = trial.positions[term["covariate"], term["category"]]
        positions_by_covariate.setdefault(term["covariate"], []).append(position)
    factors = list(zip(codes, map(np.array, positions_by_covariate.values())))
    is_narrow = trial.core == trial.width and all(
        len(positions) <= _NARROW_THRESHOLD for _, positions in factors
    )
    bundles = (
        _bundle_covariates(factors)
        if is_narrow
        else [
            _CovariateBundle(covariate_codes.astype(np.intp), term_positions)
            for covariate_codes, term_positions in factors
        ]
    )
    dense_slice = slice(len(numeric_values))

    def compute_linear_predictor(coefficients: np.ndarray) -> np.ndarray:
        total = np.einsum("i,ij->j", coefficients[dense_slice], numeric_values)
        for bundle in bundles:
            if coefficients[bundle.positions].any():
                total += bundle.per_row(coefficients)
        return total

    included_mask = (
        compute_linear_predictor(trial.set_aside.astype(float)) == 0
    ).astype(float)
    eta = np.clip(
        compute_linear_predictor(trial.coefficients), -_MAX_EXPONENT, _MAX_EXPONENT
    )
    loss, row_gradients, row_weights = (
        component * included_mask
        for component in _LOSS_FUNCTIONS[trial.link](eta, events, trial.expected)
    )
    if trial.direction is not None:
        row_gradients = row_weights * compute_linear_predictor(trial.direction)
    sums.gradient[dense_slice] += (numeric_values * row_gradients).sum(axis=1)
    for bundle in bundles:
        sums.gradient[bundle.positions] += bundle.per_term(row_gradients)
    if trial.direction is not None:
        return

    included_events = included_mask * events
    sums.loss[0] += loss.sum()
    sums.events[0] += included_events.sum()
    sums.squares[dense_slice] += [
        included_mask.sum(),
        *(numeric_values[1:] ** 2).sum(axis=1),
    ]
    if included_mask.all():
        categorical_terms = block["_terms"][len(numeric_values) :]
        positions = list(chain(*positions_by_covariate.values()))
        sums.squares[positions] += [term["rows"] for term in categorical_terms]
        sums.events[positions] += [term["events"] for term in categorical_terms]
    else:
        for bundle in bundles:
            sums.squares[bundle.positions] += bundle.per_term(included_mask)
            sums.events[bundle.positions] += bundle.per_term(included_events)

    weighted = numeric_values * row_weights
    numeric_hessian = np.einsum("ik,jk->ij", weighted, numeric_values)
    sums.diagonal[dense_slice] += np.diag(numeric_hessian)
    sums.crossed[dense_slice, dense_slice] += np.triu(numeric_hessian, 1)
    (_accumulate_narrow_hessian if is_narrow else _accumulate_wide_hessian)(
        weighted, bundles, trial, sums
    )


def _bundle_covariates(
    factors: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[_CovariateBundle]:
    """Bundle covariates using first-fit decreasing bin packing on cardinality.

    A bundle grows only while its crosstab with an equally sized bundle has no more cells than the block has rows.
    """
    bundles: list[_CovariateBundle] = []
    for codes, positions in sorted(factors, key=lambda factor: -len(factor[1])):
        cardinality = len(positions)
        for index, bundle in enumerate(bundles):
            if (bundle.size * cardinality) ** 2 <= len(codes):
                members = np.vstack(
                    [
                        bundle.members.repeat(cardinality, axis=1),
                        np.tile(np.eye(cardinality), bundle.size),
                    ]
                )
                bundles[index] = _CovariateBundle(
                    bundle.codes * cardinality + codes,
                    np.append(bundle.positions, positions),
                    members,
                )
                break
        else:
            bundles.append(_CovariateBundle(codes, positions, np.eye(cardinality)))
    return [bundle._replace(codes=bundle.codes.astype(np.intp)) for bundle in bundles]


def _accumulate_narrow_hessian(
    weighted: np.ndarray,
    bundles: Sequence[_CovariateBundle],
    trial: TrialPoint,
    sums: LikelihoodSums,
) -> None:
    """Accumulate the categories' Hessian entries when all are in the core. `weighted` is numeric values times row weights."""
    row_weights = weighted[0]
    for index, bundle in enumerate(bundles):
        columns = trial.columns[bundle.positions]
        bundle_hessian = (
            bundle.members
            * np.bincount(bundle.codes, row_weights, bundle.size)
            @ bundle.members.T
        )
        sums.diagonal[bundle.positions] += np.diag(bundle_hessian)
        sums.crossed[: len(weighted), columns] += [
            np.diag(bundle_hessian),
            *map(bundle.per_term, weighted[1:]),
        ]
        sums.crossed[np.ix_(columns, columns)] += np.triu(bundle_hessian, 1)
        for other in bundles[:index]:
            crosstab = np.bincount(
                other.codes * bundle.size + bundle.codes,
                row_weights,
                other.size * bundle.size,
            )
            cross_hessian = (
                other.members @ crosstab.reshape(other.size, -1) @ bundle.members.T
            )
            sums.crossed[
                np.ix_(trial.columns[other.positions], columns)
            ] += cross_hessian


def _accumulate_wide_hessian(
    weighted: np.ndarray,
    factors: Sequence[_CovariateBundle],
    trial: TrialPoint,
    sums: LikelihoodSums,
) -> None:
    """Like `_accumulate_narrow_hessian`, but for unbundled covariates of any cardinality."""
    dense_slice = slice(len(weighted))
    row_weights = weighted[0]
    core_rows = [
        np.minimum(trial.columns[positions], trial.core)[codes]
        for codes, positions, _ in factors
    ]
    for index, (codes, positions, _) in enumerate(factors):
        columns = trial.columns[positions]
        in_tail = (trial.core <= columns) & (columns < trial.width)
        entries = np.zeros((trial.core + 1, len(columns)))
        entries[dense_slice] = [np.bincount(codes, values) for values in weighted]
        for other_index, row_indices in enumerate(core_rows):
            if other_index < index or (other_index > index and in_tail.any()):
                crosstab = np.bincount(
                    row_indices * len(columns) + codes, row_weights, entries.size
                ).reshape(entries.shape)
                entries += crosstab if other_index < index else crosstab * in_tail
        sums.diagonal[positions] += entries[0]
        sums.crossed[:, columns] += entries


def _cloglog_loss(
    eta: np.ndarray, events: np.ndarray, expected: bool
) -> tuple[np.ndarray, ...]:
    """Return each row's log loss and its first and second derivatives with respect to the linear predictor."""
    hazard = np.exp(eta)
    probability = -np.expm1(-hazard)
    ratio = hazard * np.exp(-hazard) / probability
    observed_information = np.where(
        events, ratio * np.maximum(hazard + ratio - 1, 0), hazard
    )
    return (
        np.where(events, -np.log(probability), hazard),
        np.where(events, -ratio, hazard),
        hazard * ratio if expected else observed_information,
    )


def _logit_loss(
    eta: np.ndarray, events: np.ndarray, expected: bool
) -> tuple[np.ndarray, ...]:
    """Like `_cloglog_loss`, but for the logit link, where the observed and expected information are equal."""
    sign = 1.0 - 2.0 * events
    odds_against = np.exp(sign * eta)
    prob_observed = 1 / (1 + odds_against)
    prob_opposite = odds_against * prob_observed
    return np.log1p(odds_against), sign * prob_opposite, prob_observed * prob_opposite


_LOSS_FUNCTIONS = {"cloglog": _cloglog_loss, "logit": _logit_loss}
