"""Synthetic test data designed to exercise edge cases in the algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equipoise.study import PROFILE, STUDY_SPEC, TEXT_COVARIATES
from tests.by_hand import SUBJECT_SCHEMA, Subject

# A score generator returns the propensity scores and treatment mask for one stratum.
ScoreGenerator = Callable[[np.random.Generator, int], tuple[np.ndarray, np.ndarray]]


def _generate_calibrated_scores(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = random.beta(2, 6, size)
    return scores, random.random(size) < scores


def _generate_rounded_scores(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, treated = _generate_calibrated_scores(random, size)
    return scores.round(2), treated


def _generate_equidistant_scores(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    steps = random.integers(1, 128, size)
    return steps / 128, steps % 4 == 0


def _generate_constant_scores(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.full(size, 0.25), random.random(size) < 0.2


def _generate_skewed_scores(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, treated = _generate_calibrated_scores(random, size)
    return np.where(random.random(size) < 0.4, 0.25, scores), treated


def _generate_separated_arms(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = random.uniform(0.4, 0.6, size)
    return scores, np.abs(scores - 0.52) < 0.03


def _generate_mostly_treated(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    return random.random(size), random.random(size) < 0.85


def _generate_adjacent_doubles(
    random: np.random.Generator, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate distinct control scores whose distances to a treated score tie after floating-point rounding."""
    treated = random.random(size) < 0.15
    control_scores = random.choice([1e-9, 1e-5, 1e-3], size)
    control_scores += random.integers(0, 12, size) * np.spacing(control_scores)
    return np.where(treated, random.uniform(0.01, 0.11, size), control_scores), treated


SCORE_GENERATORS: tuple[ScoreGenerator, ...] = (
    _generate_calibrated_scores,
    _generate_rounded_scores,
    _generate_equidistant_scores,
    _generate_constant_scores,
    _generate_skewed_scores,
    _generate_separated_arms,
    _generate_mostly_treated,
    _generate_adjacent_doubles,
)


def generate_edge_case_strata(
    size: int, seed: int = 1, repeats: int = 1
) -> list[Subject]:
    """Generate one day of rows per score generator, plus duplicate and invalid rows.

    Subjects can appear more than once in a day, with different timestamps.
    """
    random, rows = np.random.default_rng(seed), []
    for day, generate_scores in enumerate(SCORE_GENERATORS * repeats):
        scores, treated = generate_scores(random, size)
        for second, (score, is_treated) in enumerate(zip(scores.tolist(), treated)):
            timestamp = datetime(2021, 1, 1) + timedelta(days=day, seconds=second)
            arm = "Vaccinated" if is_treated else "Unvaccinated"
            rows.append(
                Subject(
                    int(random.integers(size)),
                    "RA",
                    2021,
                    timestamp,
                    arm,
                    "60+",
                    "none",
                    score,
                )
            )
    invalid_values = [
        {"pscore": None},
        {"pscore": math.nan},
        {"pscore": math.inf},
        {"pscore": 0.0},
        {"pscore": 1.0},
        {"agegrp": None},
        {"medication_use": ""},
        {"index_dt": None},
        {"vax": "vaccinated"},
        {"vax": None},
    ]
    invalid_rows = [
        row._replace(enrolid=-1 - n, **invalid_values[n % len(invalid_values)])
        for n, row in enumerate(rows[::23])
    ]
    return rows + invalid_rows + rows[::17]


def make_cohort_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = SUBJECT_SCHEMA
) -> DataFrame:
    """Build a scored cohort DataFrame, filling missing covariate columns with a constant."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: F.lit("any") for name in STUDY_SPEC.categories if name not in df.columns}
    )


def make_deliveries_df(
    spark: SparkSession, versions: Mapping[tuple[int, int], Subject]
) -> DataFrame:
    """Build a deliveries DataFrame from record versions keyed by (day received in June 2021, delivery ID)."""
    rows = [
        (datetime(2021, 6, day), delivery_id, *row)
        for (day, delivery_id), row in versions.items()
    ]
    return make_cohort_df(
        spark, rows, f"received_at timestamp_ntz, delivery_id bigint, {SUBJECT_SCHEMA}"
    )


def write_tables(folder: Path) -> None:
    """Write small model, study and scored cohorts to Parquet, each including edge-case rows."""
    random = np.random.default_rng(4)
    _generate_model_cohort(random).to_parquet(folder / "model_cohort.parquet")
    _generate_study_cohort(random).to_parquet(
        folder / "study_cohort.parquet", coerce_timestamps="us"
    )
    pq.write_table(
        pa.Table.from_pylist([row._asdict() for row in generate_edge_case_strata(80)]),
        folder / "scored_cohort.parquet",
    )


def _generate_covariates(random: np.random.Generator, size: int) -> pd.DataFrame:
    """Generate covariates with edge-case strings, a constant column and singleton categories, plus a 0/1 response `vax`."""
    levels = ["a", "A", " a", "", 'é"\\']
    pdf = pd.DataFrame(
        {
            name: random.choice(levels[: 2 + n % 4], size)
            for n, name in enumerate(TEXT_COVARIATES)
        }
    )
    pdf = pdf.assign(
        sex="F", nb_inpat=random.poisson(0.3, size), nb_outpt_er=random.poisson(1, size)
    )
    pdf.loc[0, "region"], pdf.loc[1, "region"], pdf.loc[2, "nb_inpat"] = (
        "\N{SYRINGE}",
        "\N{FULLWIDTH TILDE}",
        40,
    )
    propensity = 0.15 + 0.25 * (pdf.comor == "a") + 0.05 * pdf.nb_outpt_er
    return pdf.assign(age=50, vax=(random.random(size) < propensity).astype("int32"))


def _generate_model_cohort(random: np.random.Generator) -> pd.DataFrame:
    pdf = _generate_covariates(random, 500).assign(
        index_dt=random.integers(1, 366, 500)
    )
    pdf = pd.concat([pdf, pdf.tail(20).assign(vax=np.int32(1))], ignore_index=True)
    return pdf.assign(row_id=pdf.index)[["row_id", *PROFILE, "vax", "age"]]


def _generate_study_cohort(random: np.random.Generator) -> pd.DataFrame:
    pdf = _generate_covariates(random, 900)
    pdf = pdf.assign(
        enrolid=pdf.index,
        aid=random.choice(["RA", ""], 900),
        yr=np.int32(2018),
        index_dt=pd.Timestamp("2018-10-01")
        + pd.to_timedelta(random.integers(0, 72, 900), unit="h"),
        vax=np.where(pdf.vax == 1, "Vaccinated", "Unvaccinated"),
    )
    pdf.loc[3:5, "vax"], pdf.loc[6, "race"], pdf.loc[7, "index_dt"] = (
        ["vaccinated", "", None],
        None,
        pd.NaT,
    )
    return pd.concat([pdf, pdf.head(30)], ignore_index=True)
