"""Tests for imputation, invalid value replacement and end-to-end preparation of raw records."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.jobs.prepare import (
    export_deidentified_records,
    prepare_training_file,
    quarantine_invalid_records,
    quarantine_outliers,
)
from creditgrove.operators.cleaning import (
    EXACT_OPTIONS,
    CleaningRules,
    TableSpec,
    clean_records,
)
from creditgrove.operators.encoding import STANDARD_CODES, CodeBook
from creditgrove.operators.modes import impute_mode
from creditgrove.operators.quality import split_by_validity
from creditgrove.operators.repair import (
    donor_order,
    find_replacement_values,
    last_value,
    repair_domain,
    repair_sentinel,
)
from creditgrove.plans import common_sql
from creditgrove.plans.preparation import prepare_training_table
from creditgrove.schema import LABEL, NUMERIC_FEATURES, MODEL_COLUMNS, RECORD_TYPES
from creditgrove.sources.csv_files import LOSSLESS, write_csv
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    rank_error,
    run_sql,
)


@pytest.fixture(scope="module")
def records(data):
    return data.scan("credit_records")


@pytest.fixture(scope="module")
def cleaned(records):
    return clean_records(records, EXACT_OPTIONS)


@pytest.mark.parametrize(
    ("kind", "values", "null_competes", "expected"),
    [
        ("string", ["a", "a", "b", None], True, ["a", "a", "b", "a"]),
        ("string", [None, None, "a"], True, [None, None, "a"]),
        ("string", [None, None, ""], False, ["", "", ""]),
        ("string", ["9", "10", None], True, ["9", "10", "10"]),
        ("int", [9, 10, None], True, [9, 10, 9]),
        ("double", [math.nan, None, 1.0], True, [None, None, 1.0]),
        ("double", [-1.0, -0.0, 0.0, math.nan], True, [-1.0, 0.0, 0.0, 0.0]),
        ("int", [], True, []),
    ],
)
def test_impute_mode(spark, kind, values, null_competes, expected):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {kind}")
    imputed = impute_mode(df, null_competes=null_competes)

    assert column(imputed) == expected
    assert imputed.dtypes == df.dtypes


@pytest.mark.parametrize(
    ("jobs", "expected"),
    [
        (["Doctor", "_", "Lawyer"], ["Doctor", "Lawyer", "Lawyer"]),
        (["Doctor", "_"], ["Doctor", "_"]),
        (["_", "Doctor", None], ["Doctor", "Doctor", None]),
        ([None], [None]),
    ],
)
def test_repair_uses_last_value_in_table(spark, jobs, expected):
    df = create_local_dataframe(spark, enumerate(jobs), "age int, job string")

    assert column(repair_sentinel(df, "job", "_", ["age"]), "job") == expected
    assert (
        column(repair_domain(df, "job", ["Doctor", "Lawyer"], ["age"]), "job")
        == expected
    )
    assert (
        df.agg(last_value(F.col("job"), ["age"], ignore_nulls=False)).first()[0]
        == jobs[-1]
    )


def test_valid_donors_skip_invalid_rows_and_missing_ages_sort_first(spark):
    rows = [
        (1, 30.0, "Doctor", None),
        (2, 30.0, "Lawyer", "junk"),
        (3, 40.0, "Pilot", None),
        (4, math.nan, "Writer", None),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "record_id long, age float, occupation string, payment_behaviour string",
    )

    assert find_replacement_values(df, STANDARD_CODES) == {
        "occupation": "Pilot",
        "payment_behaviour": "junk",
    }
    assert list(
        find_replacement_values(df, STANDARD_CODES, listed_only=True).values()
    ) == ["Lawyer", None]
    repaired = repair_sentinel(
        df, "occupation", "Pilot", donor_order(), valid_donor=True
    )
    assert column(repaired, "occupation") == ["Doctor", "Lawyer", "Lawyer", "Writer"]


def test_standard_codes_match_code_table(data):
    assert data.codes() == STANDARD_CODES


def test_rejects_oversized_code_table(spark):
    df = spark.range(5000).selectExpr(
        "'occupation' AS source_column", "int(id) AS code", "string(id) AS category"
    )
    with pytest.raises(ValueError, match="more than 1,000 rows"):
        CodeBook.from_table(df)


def test_saved_rules_reproduce_result_without_shuffle(spark, records, cleaned, out):
    prepared, rules = cleaned
    rules.save(spark, f"{out}/rules.json")
    loaded = CleaningRules.load(spark, f"{out}/rules.json")

    assert loaded == rules
    assert "Exchange" not in get_physical_plan(loaded.apply(records))
    assert_same_rows(loaded.apply(records), prepared)


def test_full_history_months_only_affects_credit_history_age(records, cleaned):
    prepared, rules = cleaned
    corrected = replace(
        rules, options=replace(EXACT_OPTIONS, full_history_months=True)
    ).apply(records)
    months_col = "credit_history_age_numeric"

    assert_same_rows(corrected.drop(months_col), prepared.drop(months_col))
    assert (
        corrected.agg(F.sum(months_col)).first()[0]
        > prepared.agg(F.sum(months_col)).first()[0]
    )


def test_prepare_overwrites_existing_output_with_cleaned_rows(
    spark, data, cleaned, out
):
    Path(out, "part-earlier.csv").write_text("record_id\n1\n")
    written = prepare_training_file(
        spark, data.as_csv("credit_records"), out, EXACT_OPTIONS, reading=LOSSLESS
    )
    assert_same_rows(written, cleaned[0])


def test_prepare_accepts_string_ids_and_any_column_order(spark, records, cleaned, out):
    raw_df = records.withColumns(
        {
            "record_id": F.format_string("0x%x", "record_id"),
            "report_month": F.lit("May"),
        }
    )
    headers = {"record_id": "ID", "report_month": "Month", "age": "Age"}
    write_csv(
        raw_df.select(*reversed(records.columns)).withColumnsRenamed(headers),
        f"{out}/raw",
    )
    prepared = prepare_training_file(
        spark, f"{out}/raw", f"{out}/prepared", EXACT_OPTIONS, reading=LOSSLESS
    )

    assert_same_rows(
        prepared.select(*NUMERIC_FEATURES, LABEL),
        cleaned[0].select(*NUMERIC_FEATURES, LABEL),
    )


def test_preparation_is_exact_except_for_quartile_rank_error(spark, odd_dir, records):
    fences = clean_records(records)[1].fences
    records_cte = f"WITH records AS MATERIALIZED {common_sql.RECORDS}"
    imputed_sql = common_sql.cast_measures(
        common_sql.impute_with_modes("records", "records")
    )

    assert [fence.column for fence in fences] == list(NUMERIC_FEATURES)
    rows = run_sql(odd_dir, f"{records_cte} FROM {imputed_sql}")
    for fence in fences:
        rows = [row for row in rows if row[fence.column] is not None]
        values, margin = [row[fence.column] for row in rows], 1.5 * (
            fence.q3 - fence.q1
        )
        assert (
            max(rank_error(values, fence.q1, 0.25), rank_error(values, fence.q3, 0.75))
            <= 0.01 * len(values) + 1
        )
        rows = [
            row
            for row in rows
            if fence.q1 - margin <= row[fence.column] <= fence.q3 + margin
        ]

    inliers_cte = f"survivors AS MATERIALIZED (FROM {imputed_sql} WHERE record_id IN {[row['record_id'] for row in rows]})"
    prepared_sql = common_sql.encoded(
        common_sql.replace_invalid_categories("survivors", "survivors"), "record_id"
    )
    expected = run_sql(odd_dir, f"{records_cte}, {inliers_cte} FROM {prepared_sql}")
    assert_same_rows(prepare_training_table(spark, odd_dir), expected)


def test_clean_records_with_custom_table_spec(spark):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    rows = [
        (1, "x", "10", june, "red", 1.0),
        (2, "x", "10", may, "?", 2.0),
        (3, "x", None, None, "red", 2.0),
        (4, "x", "12", may, "blue", None),
        (5, "x", "11", june, "red", 90.0),
        (900, "x", "junk", date(2024, 7, 1), "red", 1.0),
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "id int, note string, size string, day date, colour string, extra double",
    )
    spec = TableSpec(
        keys=("id",),
        drop=("note", "absent"),
        text_numbers=("size",),
        placeholders={"colour": "?"},
        donor_order=("size",),
        encoded=("colour",),
    )
    prepared, rules = clean_records(
        df, EXACT_OPTIONS, CodeBook({"colour": {"red": 1, "blue": 2}}), spec
    )

    assert prepared.columns == ["id", "size", "day", "extra", "colour_numeric"]
    expected = [
        (1, 10, june, 1, 1),
        (2, 10, may, 2, 2),
        (3, 10, may, 2, 1),
        (4, 12, may, 1, 2),
    ]
    assert sorted(prepared.collect()) == expected
    assert_same_rows(rules.apply(df), prepared)


def test_prepared_and_quarantined_rows_reconcile_with_input(records, cleaned, out):
    quarantined = quarantine_outliers(records, out)

    assert Counter(column(cleaned[0]) + column(quarantined)) == Counter(column(records))
    assert quarantined.select(*RECORD_TYPES).exceptAll(records).isEmpty()


def test_validation_splits_records_into_valid_and_invalid_tables(spark, records, out):
    violations = quarantine_invalid_records(
        records, STANDARD_CODES, f"{out}/good", f"{out}/bad"
    )
    valid_df, invalid_df = (
        spark.read.parquet(f"{out}/{name}").select(*RECORD_TYPES)
        for name in ("good", "bad")
    )

    assert_same_rows(valid_df.union(invalid_df), records)
    assert set(column(violations)) == set(column(invalid_df))
    assert not set(column(violations)) & set(column(valid_df))


def test_error_lists_missing_columns(records):
    with pytest.raises(ValueError, match="lacks the columns ssn, credit_mix"):
        split_by_validity(records.drop("ssn", "credit_mix"), STANDARD_CODES)
    with pytest.raises(ValueError, match="lacks the columns age"):
        clean_records(records.drop("age"))


def test_export_overwrites_output_and_writes_header_to_every_file(records, out):
    export_deidentified_records(records.union(records), out)
    exported = export_deidentified_records(records.drop("ssn").repartition(3), out)

    assert exported.count() == records.count()
    assert [path.read_text().splitlines()[0] for path in Path(out).glob("*.csv")] == [
        ",".join(MODEL_COLUMNS)
    ] * 3
