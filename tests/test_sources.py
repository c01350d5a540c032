import logging
import math
import shutil
from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from equipoise.functions.days import within_days
from equipoise.operators.preparation import prepare_rows, get_rejected_lines
from equipoise.session import settings
from equipoise.sources.catalog import (
    append_to_table,
    describe_namespace,
    drop_table,
    list_tables,
    replace_table,
)
from equipoise.sources.cohort_folder import CohortFolder
from equipoise.sources.database import Database
from equipoise.sources.datasets import SchemaError, read_dataset, require_cohort_columns
from equipoise.sources.day_table import DayTable
from equipoise.sources.extracts import LINE_SCHEMA, read_lines, scan_folder, write_lines
from tests.support import assert_same_rows, data_dir, rows_moved

VALID_LINE = "34, tier-4, 30244, mood, 7, never, oral-a, none, group-a, F, 0, 1, 16, North, <=50K"
DAY_TABLE_SCHEMA = "aid string, yr int, index_day date, value int"
MONDAY = ("RA", 2021, date(2021, 1, 4))
TUESDAY = ("RA", 2021, date(2021, 1, 5))
NULL_DAY_KEY = ("RA", 2021, None)


def make_corrupted_line(**overrides: str) -> str:
    """Return VALID_LINE with the given fields, named f1 to f15, replaced by corrupt values."""
    fields = VALID_LINE.split(",")
    for name, value in overrides.items():
        fields[int(name[1:]) - 1] = value
    return ",".join(fields)


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)], LINE_SCHEMA
    )


def inject_failure(df):
    return df.where(F.assert_true(F.rand() < 0, "stopped on purpose").isNull())


def test_rejected_lines_report_first_validation_error(spark):
    expected_errors = {
        "": ("blank", None, 1),
        "   ": ("blank", None, 1),
        "\t": ("field_count", None, 1),
        make_corrupted_line(f4='"mood, low"'): ("field_count", None, 16),
        make_corrupted_line(f2="", f12=" 4.5", f13="x"): ("bad_number", 12, 15),
        make_corrupted_line(f1=" "): ("bad_number", 1, 15),
        make_corrupted_line(f3="+3"): ("bad_number", 3, 15),
        make_corrupted_line(f3="9" * 19): ("bad_number", 3, 15),
        make_corrupted_line(f11="\N{FULLWIDTH DIGIT THREE}"): ("bad_number", 11, 15),
        make_corrupted_line(f13="3\N{LINE SEPARATOR}"): ("bad_number", 13, 15),
        make_corrupted_line(f11="", f14=""): ("missing_value", 11, 15),
    }
    rejected_rows = get_rejected_lines(
        make_lines_df(spark, [VALID_LINE, *expected_errors])
    ).collect()
    assert {
        row.line: (row.reason, row.field_no, row.field_count) for row in rejected_rows
    } == expected_errors


def test_prepare_rows_accepts_valid_edge_cases(spark):
    edge_case_line = make_corrupted_line(
        f1="", f2=" ", f3="-" + "9" * 18, f4='"mood', f5="", f11="  007 ", f15=""
    )
    (row,) = prepare_rows(make_lines_df(spark, [edge_case_line])).collect()
    assert (row.agegrp, row.cost_lvl, row.age, row.comor) == (
        "60+",
        " ",
        1 - 10**18,
        '"mood',
    )
    assert (row.nb_inpat, row.region, row.vax) == (7, " North", 0)


def test_lines_round_trip_through_files(spark, tmp_path):
    lines = [
        "\N{BYTE ORDER MARK}" + VALID_LINE,
        "",
        VALID_LINE,
        VALID_LINE,
        make_corrupted_line(f2="", f14=" Zöe\0 "),
    ]
    write_lines(make_lines_df(spark, lines), str(tmp_path / "extracts"))
    actual_rows = (
        read_lines(spark, str(tmp_path / "extracts")).orderBy("line_id").collect()
    )
    assert [(row.line_id, row.line) for row in actual_rows] == list(
        enumerate(lines, start=1)
    )
    valid_df, malformed_df = scan_folder(spark, str(tmp_path / "extracts"))
    assert_same_rows(
        valid_df.select("cost_lvl", "region"),
        [*[(" tier-4", " North")] * 2, (None, " Zöe\0 ")],
    )
    assert_same_rows(malformed_df.select("reason"), [("bad_number",), ("blank",)])


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    for name in ("b.csv", "a.csv"):
        (tmp_path / name).write_text(
            "".join(f"{name} {number}\n" for number in range(300))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line for row in lines] == [
        f"{name} {number}" for name in ("a.csv", "b.csv") for number in range(300)
    ]


def test_schema_validation_is_case_insensitive_and_reports_all_errors(spark):
    df = read_dataset(spark, data_dir("sf0.001"), "study_cohort")
    assert (
        require_cohort_columns(df.toDF(*map(str.upper, df.columns))).drop("AGE").columns
        == df.drop("age").columns
    )
    with pytest.raises(
        SchemaError, match="index_dt is string.*; race is missing; pscore is missing"
    ):
        require_cohort_columns(
            df.drop("race").withColumn("index_dt", F.lit("01OCT2018")), scored=True
        )


def test_replace_append_list_and_drop_tables(spark, workspace):
    table_name = workspace.table("numbers")
    spark.range(1).createOrReplaceTempView("not_stored")
    assert describe_namespace(spark, workspace.namespace).isEmpty()
    replace_table(spark.range(9), table_name)
    replace_table(spark.sql("SELECT 1 AS a, 2 AS b"), table_name)
    assert_same_rows(
        append_to_table(spark.sql("SELECT 3 AS b, 4 AS a"), table_name),
        [(1, 2), (3, 4)],
    )
    assert_same_rows(
        describe_namespace(spark, workspace.namespace), [("numbers", 2, 2)]
    )
    drop_table(spark, table_name)
    drop_table(spark, table_name)
    assert list_tables(spark, workspace.namespace) == []


def test_overwriting_table_with_itself_fails_without_data_loss(spark, workspace):
    stored_df = replace_table(spark.range(3), workspace.table("numbers"))
    with pytest.raises(AnalysisException):
        replace_table(stored_df, workspace.table("numbers"))
    assert stored_df.count() == 3


@pytest.mark.parametrize("connections", [1, 5])
def test_values_round_trip_through_jdbc(spark, connections):
    database = Database(Database.of_session(spark).url, connections=connections)
    rows = [
        (-(2**63), "", " padded ", 5e-324),
        (0, " Zöe \U0001f489", "x" * 40_000, 0.1 + 0.2),
        (None, None, None, math.nextafter(1, 0)),
        (2**63 - 1, "it's", "y", 1e308),
    ]
    non_finite_rows = [(7, "a", "b", math.nan), (8, "a", "b", -math.inf)]
    df = spark.createDataFrame(
        rows + non_finite_rows, "id bigint, short string, long string, score double"
    )
    database.replace(df.limit(1), "trip")
    database.replace(df, "trip")
    assert database.list_tables(spark) == ["trip"]
    assert_same_rows(
        database.read(spark, "trip", "id"),
        rows + [(*row[:3], None) for row in non_finite_rows],
        tolerance=0,
    )


def test_credentials_do_not_leak_into_repr_plan_or_logs(spark, capsys, caplog):
    # These are dummy credentials.
    url = Database.of_session(spark).url
    jdbc_conf = {
        "spark.equipoise.jdbc.url": url,
        "spark.equipoise.jdbc.password": "made-up-secret",
    }
    with settings(spark, jdbc_conf), caplog.at_level(logging.DEBUG, "equipoise"):
        database = Database.of_session(spark)
        database.replace(spark.range(50), "numbers")
        df = database.read(spark, "numbers", "id")
        df.explain("extended")
    assert database.options == {"password": "made-up-secret"}
    assert df.select(F.spark_partition_id()).distinct().count() == database.connections
    captured_output = repr(database) + capsys.readouterr().out + caplog.text
    assert "made-up-secret" not in captured_output and url not in captured_output


def test_publish_overwrites_only_target_cohort_and_round_trips_special_codes(
    spark, tmp_path
):
    codes = ["RA", "ra", "007", "", "a/b=c", " R*", "null", "x" * 300]
    df = spark.createDataFrame(
        [(code, 2018, 1) for code in codes], "aid string, yr int, value int"
    )
    cohort_folder = CohortFolder(spark, str(tmp_path))
    cohort_folder.publish_all(df)
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.rglob("*.parquet")
        if "RA_2018" not in str(path)
    }

    cohort_folder.publish_one(df.withColumn("value", F.lit(2)), ("RA", 2018))
    assert_same_rows(
        cohort_folder.read(), [(code, 2018, 2 if code == "RA" else 1) for code in codes]
    )
    assert_same_rows(cohort_folder.read(("", 2018)), [("", 2018, 1)])
    cohort_folder.publish_one(df.limit(0), ("RA", 2018))
    assert cohort_folder.read(("RA", 2018)).isEmpty()
    assert len(mtimes) == len(codes) - 1 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


def test_publishing_empty_cohort_removes_stale_rows(spark, tmp_path):
    df = spark.createDataFrame(
        [("RA", 2018), ("IBD", 2018), ("PSO", 2019)], "aid string, yr int"
    )
    cohort_folder = CohortFolder(spark, str(tmp_path))
    cohort_folder.publish_all(df)
    cohort_folder.publish_all(df.where("aid = 'RA'"), source=df.where("yr = 2018"))
    assert_same_rows(cohort_folder.read(), [("RA", 2018), ("PSO", 2019)])


def test_failed_rerun_preserves_published_cohort(spark, tmp_path):
    df = spark.range(100).selectExpr("'RA' AS aid", "2018 AS yr", "id")
    cohort_folder = CohortFolder(spark, str(tmp_path))
    cohort_folder.publish_one(df, ("RA", 2018))
    with pytest.raises(Exception, match="stopped on purpose"):
        cohort_folder.publish_one(inject_failure(df), ("RA", 2018))
    assert_same_rows(cohort_folder.read(("RA", 2018)), df)


def test_rows_scanned_scale_with_requested_days(spark, tmp_path):
    day_expr = "date_add('2021-01-01', int(id % 800)) AS index_day"
    df = spark.range(400_000).selectExpr("'RA' AS aid", "2021 AS yr", day_expr)
    table = DayTable(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 20_000}):
        table.replace(df)
    requested_days_df = table.days().where(
        "day(index_day) <= 7 AND year(index_day) = 2021"
    )
    with rows_moved(spark) as metrics:
        assert table.read(requested_days_df).count() == 84 * 500
    assert (
        len(list(tmp_path.glob("rows/*/*.parquet"))) >= 20
        and metrics["read"] < 2 * 84 * 500
    )


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_day_filter_is_pushed_down_and_keeps_all_matching_rows(spark, tmp_path, kind):
    timestamp_expr = F.expr(
        "TIMESTAMP_NTZ '2020-12-31 23:59:59.999999' + make_dt_interval(0, 12 * id)"
    )
    spark.range(2000).select(timestamp_expr.cast(kind).alias("t")).write.parquet(
        str(tmp_path / "times")
    )
    df = spark.read.parquet(str(tmp_path / "times"))
    days = [date(2021, 1, 1) + timedelta(3 * n) for n in range(300)]
    assert df.where(within_days(F.col("t"), days[:100])).count() == 200
    filtered_df = df.where(within_days(F.col("t"), days))
    assert filtered_df.where(F.col("t").cast("date").isin(days)).count() == 600
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_day_table_overwrites_clears_and_tracks_days(spark, tmp_path):
    table = DayTable(spark, str(tmp_path))
    initial_df = spark.createDataFrame(
        [(*MONDAY, 1), (*TUESDAY, 1), (*NULL_DAY_KEY, 1)], DAY_TABLE_SCHEMA
    )
    days_df = initial_df.drop("value")
    assert not table.exists() and table.unfinished(days_df).count() == 3
    table.replace(initial_df)
    table.replace(
        spark.createDataFrame([(*NULL_DAY_KEY, 2)], DAY_TABLE_SCHEMA),
        days_df.where("NOT index_day <=> '2021-01-04'"),
    )

    reopened_table = DayTable(spark, str(tmp_path))
    assert_same_rows(reopened_table.read(), [(*MONDAY, 1), (*NULL_DAY_KEY, 2)])
    assert_same_rows(
        reopened_table.read(days_df.where("index_day IS NULL")), [(*NULL_DAY_KEY, 2)]
    )
    assert_same_rows(reopened_table.days(), [MONDAY, TUESDAY, NULL_DAY_KEY])
    assert reopened_table.unfinished(days_df).isEmpty()


@pytest.mark.parametrize("stops_in", ["rows", "days"])
def test_failed_update_preserves_previous_table_version(
    spark, tmp_path, tight_limits, stops_in
):
    table = DayTable(spark, str(tmp_path))
    table.replace(spark.createDataFrame([(*MONDAY, 1)], DAY_TABLE_SCHEMA))
    updates_df = spark.createDataFrame([(*MONDAY, 2)], DAY_TABLE_SCHEMA)
    replace_kwargs = {"rows": updates_df, "days": updates_df.drop("value")}
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            **replace_kwargs | {stops_in: inject_failure(replace_kwargs[stops_in])}
        )
    assert_same_rows(DayTable(spark, str(tmp_path)).read(), [(*MONDAY, 1)])
    table.replace(**replace_kwargs)
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)
    assert len(list((tmp_path / "rows").iterdir())) == 1
    assert_same_rows(table.read(), [(*MONDAY, 2)])
