import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from equipoise import MatchRule
from equipoise.functions.days import (
    day_from_text,
    format_day,
    days_since_epoch,
    is_on_day,
    parse_day,
)
from equipoise.functions.recode import band_numeric, recode_binary
from equipoise.functions.scores import class_probability, caliper_bound
from equipoise.operators.preparation import add_label_noise
from equipoise.operators.selection import assign_split, union_by_name, trim_scores
from equipoise.session import settings
from tests.support import assert_same_rows


def evaluate(spark, values, data_type, column_fn):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_age_bands_include_lower_bound_and_map_null_to_last_band(spark):
    bands = evaluate(spark, [-1, 19, 20, 39, 40, 59, 60, None], "bigint", band_numeric)
    assert bands == [
        "Under 20",
        "Under 20",
        "20-39",
        "20-39",
        "40-59",
        "40-59",
        "60+",
        "60+",
    ]


def test_recode_binary_maps_only_exact_match_to_one(spark):
    labels = [" <=50K", "<=50K", " <=50k", " >50K", None]
    assert evaluate(
        spark, labels, "string", lambda label: recode_binary(label, " <=50K")
    ) == [1, 0, 0, 0, 0]


def test_trim_scores_includes_lower_bound_and_excludes_upper_bound(spark):
    valid_scores = [1e-9, 0.5, math.nextafter(1, 0)]
    invalid_scores = [
        0.0,
        math.nextafter(1e-9, 0),
        1.0,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    df = spark.createDataFrame(
        [(score,) for score in valid_scores + invalid_scores], "pscore double"
    )
    assert sorted(score for (score,) in trim_scores(df).collect()) == valid_scores


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_day_functions_are_independent_of_session_time_zone(spark, zone):
    timestamps = [
        datetime(2018, 11, 3, 23, 59, 59),
        datetime(2018, 11, 4),
        datetime(2018, 11, 4, 18),
    ]

    def apply_day_functions(timestamp):
        text = format_day(timestamp.cast("date"))
        return F.struct(
            text,
            day_from_text(text),
            is_on_day(timestamp, date(2018, 11, 4)),
            days_since_epoch(timestamp),
        )

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        before_midnight, midnight, evening = evaluate(
            spark, timestamps, "timestamp_ntz", apply_day_functions
        )
    assert before_midnight[:3] == ("03NOV2018", date(2018, 11, 3), False)
    assert tuple(midnight) == ("04NOV2018", date(2018, 11, 4), True, 17839.0)
    assert evening[2:] == (True, 17839.75)


def test_parse_day_is_case_insensitive_and_rejects_invalid_input():
    assert parse_day("01oCt2018") == date(2018, 10, 1)
    for text in ("1OCT2018", "01OKT2018", "31FEB2018", "2018-10-01"):
        with pytest.raises(ValueError):
            parse_day(text)


def test_caliper_bound_is_exact_at_double_precision(spark):
    rng = np.random.default_rng(3)
    scores = np.concatenate(
        [rng.random(3000), rng.random(1000).round(2), 10 ** rng.uniform(-9, 0, 1000)]
    )
    widths = rng.choice([0.0, 0.1, 0.125, 1e-9, *rng.random(20)], len(scores))
    cases = [
        *zip(scores.tolist(), widths.tolist()),
        (0.1, 0.1),
        (0.3, 0.3 - 1e-9),
        (-2.0, 5.0),
    ]
    df = spark.createDataFrame(cases, "score double, width double")
    bounds = [
        caliper_bound(F.col("score"), F.col("width"), direction)
        for direction in (-1, 1)
    ]
    for score, width, low, high in df.select("*", *bounds).collect():
        assert abs(low - score) <= width < abs(math.nextafter(low, -math.inf) - score)
        assert abs(high - score) <= width < abs(math.nextafter(high, math.inf) - score)


@pytest.mark.parametrize("probabilities", [[0.25, 0.75], Vectors.dense(0.25, 0.75)])
def test_class_probability_supports_arrays_and_vectors(spark, probabilities):
    df = spark.createDataFrame([(probabilities,)], ["probability"])
    assert tuple(
        df.select(class_probability(df, 0), class_probability(df, 1)).first()
    ) == (0.25, 0.75)


def test_split_and_label_noise_match_independent_rates_and_ignore_partitioning(spark):
    def apply_split_and_noise(df, seed=42):
        return add_label_noise(
            assign_split(df.withColumn("vax", F.lit(0)), "id", seed), "id", seed
        )

    df = spark.range(20_000)
    cell_counts = {
        (split, vax): count
        for split, vax, count in apply_split_and_noise(df)
        .groupBy("split", "vax")
        .count()
        .collect()
    }
    expected_rates = {
        ("train", 0): 0.72,
        ("train", 1): 0.08,
        ("test", 0): 0.18,
        ("test", 1): 0.02,
    }
    for cell, rate in expected_rates.items():
        assert abs(cell_counts[cell] - 20_000 * rate) < 4 * math.sqrt(
            20_000 * rate * (1 - rate)
        )
    assert (
        apply_split_and_noise(df)
        .exceptAll(apply_split_and_noise(df.repartition(7)))
        .isEmpty()
    )
    assert (
        not apply_split_and_noise(df)
        .exceptAll(apply_split_and_noise(df, seed=43))
        .isEmpty()
    )


def test_union_by_name_ignores_column_case_and_order(spark):
    first_df = spark.createDataFrame([(1, "x")], "ID int, Race string")
    second_df = spark.createDataFrame([(0.5, 2), (0.5, 2)], "pscore double, id int")
    union_df = union_by_name({"first": first_df, "second": second_df})
    assert union_df.columns == ["source_table", "id", "race", "pscore"]
    assert_same_rows(
        union_df, [("first", 1, "x", None), *[("second", 2, None, 0.5)] * 2]
    )


@pytest.mark.parametrize(
    "setting",
    [{"controls": 0}, {"caliper": -1}, {"caliper": math.nan}, {"order": "best"}],
)
def test_match_rule_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MatchRule(**setting)
