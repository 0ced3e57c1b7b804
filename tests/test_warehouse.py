"""Tests for staging, the star schema, quality checks and views. Injected faults are synthetic."""

import hashlib
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.plans.analysis import overview
from lienhouse.plans.warehouse import load, queries
from lienhouse.plans.warehouse.checks import (
    CheckResult,
    require_pass,
    run_checks,
    validate_warehouse,
)
from lienhouse.plans.warehouse.dimensions import (
    ACTION,
    DIMENSIONS,
    LENDER,
    upsert_dimension,
)
from lienhouse.plans.warehouse.load import load_warehouse
from lienhouse.plans.warehouse.quarantine import (
    HAS_REQUIRED_KEYS,
    QUARANTINE,
    publish_quarantine,
)
from lienhouse.plans.warehouse.staging import STAGING, load_staging, read_clean_records
from lienhouse.plans.warehouse.star import FACT, MeasuredTable, Star
from lienhouse.plans.warehouse.views import register_warehouse
from lienhouse.schema import PRODUCT_FIELDS, PROFILE_FIELDS, STAGED_FIELDS
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, table_path
from tests.support import (
    NOON,
    make_arrow_table,
    assert_same_table,
    collect_dicts,
    frame,
    make_record,
    read_table_rows,
    collect_tuples,
    write_tables,
)


def profile_natural_key(row: dict) -> tuple:
    return tuple((row.get(field) or "").strip() for field in PROFILE_FIELDS)


def geography_natural_key(row: dict) -> tuple:
    tract = row["census_tract"]
    county = next(
        c for c in (row["county_code"], tract and tract[:5], "UNKNOWN") if c is not None
    )
    return row["state_code"], county, "UNKNOWN" if tract is None else tract


@pytest.fixture(scope="module")
def warehouse(spark, awkward_tables, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(read_records(spark, awkward_tables), folder)
    return folder


def test_staging_assigns_row_ids_and_profile_hashes(spark, tables):
    records = sorted(
        read_table_rows(tables, "loan_applications"), key=lambda row: row["record_id"]
    )
    staged = sorted(
        collect_dicts(queries.staging_load_job(spark, tables)),
        key=lambda row: row["stg_row_id"],
    )
    assert len({row.pop("load_timestamp") for row in staged} - {None}) == 1
    assert staged == [
        {
            **{
                column: row[column]
                for column in (
                    "record_id",
                    "activity_year",
                    "lei",
                    "loan_amount",
                    "income",
                )
            },
            "stg_row_id": row_id,
            "profile_hash": hashlib.sha256(
                "|".join(profile_natural_key(row)).encode()
            ).hexdigest(),
        }
        for row_id, row in enumerate(records, 1)
    ]


def test_external_parquet_is_staged_in_file_and_row_order(spark, tmp_path):
    (tmp_path / "clean").mkdir()
    for file_stem, incomes in {"b": [3, 4], "a": [1, 2]}.items():
        table = make_arrow_table(
            "loan_applications", [make_record(0, income=n) for n in incomes]
        )
        table = table.drop_columns("record_id")
        table = table.rename_columns(
            [f" {c.upper().replace('_', '-')}" for c in table.column_names]
        )
        pq.write_table(table, tmp_path / "clean" / f"{file_stem}.parquet")
    staged = load_staging(
        read_clean_records(spark, tmp_path / "clean"), tmp_path / "out", NOON
    )
    assert collect_tuples(staged, "stg_row_id", "income") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert set(staged.columns) == {
        *STAGED_FIELDS,
        "record_id",
        "stg_row_id",
        "load_timestamp",
        "profile_hash",
    }
    assert {row["load_timestamp"] for row in collect_dicts(staged)} == {NOON}


def test_staging_casts_columns_to_schema_types(spark, tmp_path):
    mistyped_records = frame(spark, "loan_applications", [make_record(1)]).selectExpr(
        "* EXCEPT (income, loan_type)",
        "string(income) AS income",
        "int(loan_type) AS loan_type",
    )
    assert collect_tuples(
        load_staging(mistyped_records, tmp_path / "out [1]"), "income", "loan_type"
    ) == [(80, "1")]


def test_invalid_input_preserves_existing_staging_table(spark, tmp_path):
    records = frame(spark, "loan_applications", [make_record(1)])
    load_staging(records, tmp_path)
    invalid_inputs = {
        "no records": records.limit(0),
        "missing columns": records.drop("income"),
        "duplicate columns": records.selectExpr("*", "income AS `Loan-Amount`"),
    }
    for message, df in invalid_inputs.items():
        with pytest.raises(InvalidInputError, match=message):
            load_staging(df, tmp_path)
    assert Release.open(spark, tmp_path).read(STAGING).count() == 1
    assert len(list(tmp_path.glob("0*"))) == 1


def write_tables_with_records(folder, records) -> str:
    tables_dir = write_tables(folder)
    pq.write_table(records, table_path(tables_dir, "loan_applications"))
    return tables_dir


def test_loads_normalize_column_names_and_distinguish_profiles_with_same_hash(
    spark, tmp_path
):
    races = [("5|", "3"), ("5", "|3"), ("5| ", "3"), ("5", "3")]
    rows = [
        make_record(n, applicant_race_1=a, applicant_race_2=b)
        for n, (a, b) in enumerate(races)
    ]
    column_aliases = {
        "loan_amount": "Loan-Amount",
        "applicant_race_1": " applicant_race-1",
    }
    records = make_arrow_table("loan_applications", rows).drop_columns(
        "applicant_race_observed"
    )
    tables_dir = write_tables_with_records(
        tmp_path, records.rename_columns(column_aliases)
    )

    assert collect_tuples(
        queries.staging_load_job(spark, tables_dir), "record_id", "profile_hash"
    ) == [
        (n, hashlib.sha256("|".join(profile_natural_key(row)).encode()).hexdigest())
        for n, row in enumerate(rows)
    ]
    facts = queries.warehouse_load_job(spark, tables_dir)
    _, amounts, profile_keys = zip(
        *collect_tuples(facts, "record_id", "loan_amount", "applicant_profile_key")
    )
    assert amounts == (200000,) * 4
    assert profile_keys[0] == profile_keys[2] and len(set(profile_keys)) == 3


@pytest.mark.parametrize(
    "query",
    [queries.staging_load_job, queries.warehouse_load_job, queries.load_calendar],
)
def test_queries_reject_missing_and_duplicate_columns(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        Release, "write", lambda *_, **__: pytest.fail("something was written")
    )
    records = make_arrow_table("loan_applications", [make_record(1)])
    invalid_inputs = {
        r"missing columns \['income'\]": records.drop_columns("income"),
        r"duplicate columns \['lei'\]": records.append_column("LEI ", records["lei"]),
    }
    for message, table in invalid_inputs.items():
        with pytest.raises(InvalidInputError, match=message):
            query(spark, write_tables_with_records(tmp_path / message[:7], table))


def test_rerun_overwrites_quarantine_even_with_no_rejected_rows(spark, tmp_path):
    rows = [
        make_record(1, state_code="", county_code=None),
        make_record(2, lien_status=None, aus_1="x"),
    ]
    records = frame(spark, "loan_applications", rows)
    first_run = publish_quarantine(records, tmp_path)
    assert first_run[1:] == (2, 1, 1)
    assert first_run.rows.columns == [*records.columns, "missing_fields"]
    assert collect_tuples(first_run.rows, "record_id", "aus_1", "missing_fields") == [
        (2, "x", "lien_status")
    ]
    assert publish_quarantine(records.limit(1), tmp_path)[1:] == (1, 1, 0)
    assert Release.open(spark, tmp_path).read(QUARANTINE).isEmpty()


def assert_facts_match_records(spark, tables_dir):
    required_fields = ("state_code", "loan_type", "loan_purpose", "lien_status")
    records_by_id = {
        row["record_id"]: row
        for row in read_table_rows(tables_dir, "loan_applications")
        if all(row[field] is not None for field in required_fields)
    }
    lenders_by_lei = {row["lei"]: row for row in read_table_rows(tables_dir, "lenders")}
    key_pairs = {dimension.key: set() for dimension in DIMENSIONS}
    key_pairs["lei_key"] = {
        (lei, row["lei_key"]) for lei, row in lenders_by_lei.items()
    }
    key_pairs["geography_key"] = {
        (geography_natural_key(row), row["geography_key"])
        for row in read_table_rows(tables_dir, "geographies")
    }

    facts = collect_dicts(queries.warehouse_load_job(spark, tables_dir))

    assert sorted(fact["record_id"] for fact in facts) == sorted(records_by_id)
    for fact in facts:
        source = records_by_id[fact["record_id"]]
        for column in ("loan_amount", "income", "lei", "loan_purpose", "action_taken"):
            assert fact[column] == source[column]
        assert (fact["application_year"], geography_natural_key(fact)) == (
            source["activity_year"],
            geography_natural_key(source),
        )
        assert fact["lender_name"] == lenders_by_lei.get(source["lei"], {}).get(
            "lender_name"
        )
        product = tuple(source[field] for field in PRODUCT_FIELDS)
        natural_keys = (
            source["lei"],
            geography_natural_key(source),
            product,
            profile_natural_key(source),
            source["action_taken"],
        )
        for dimension, natural_key in zip(DIMENSIONS, natural_keys, strict=True):
            key_pairs[dimension.key].add((natural_key, fact[dimension.key]))
    for dimension_pairs in key_pairs.values():
        natural_keys, surrogate_keys = zip(*dimension_pairs)
        assert (
            len(set(natural_keys))
            == len(set(surrogate_keys) - {None})
            == len(dimension_pairs)
        )


def test_each_valid_record_yields_one_fact_with_matching_dimension_keys(spark, tables):
    assert_facts_match_records(spark, tables)


def test_load_produces_same_facts_with_salted_joins(spark, awkward_tables, as_if_large):
    assert_facts_match_records(spark, awkward_tables)


def test_reload_preserves_dimension_keys_and_failed_load_is_not_published(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        make_record(1, lei="M"),
        make_record(2, state_code=None, loan_type=None),
    ]
    reload_records = frame(
        spark, "loan_applications", [make_record(1, lei="M"), make_record(3, lei="A")]
    )
    load_warehouse(frame(spark, "loan_applications", initial_rows), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="Planted failure"
    ):
        patch.setattr(
            load,
            "run_checks",
            lambda *_: [CheckResult(1, "Planted failure", 1, 0, "FAIL")],
        )
        load_warehouse(reload_records, tmp_path)
    published = Release.open(spark, tmp_path)
    assert collect_tuples(published.read(FACT), "record_id", "source_row_id") == [
        (1, 1)
    ]
    assert collect_tuples(
        published.read(QUARANTINE), "record_id", "missing_fields"
    ) == [(2, "state_code,loan_type")]

    star = load_warehouse(reload_records, tmp_path)
    facts = collect_tuples(star.records(["lei"]), "record_id", "lei", "lei_key")
    assert facts == [(1, "M", 1), (3, "A", 2)]
    assert [table.rows.count() for table in star.dimensions.values()] == [2, 1, 1, 1, 1]


def test_keep_ids_preserves_source_ids_and_rejects_duplicates(spark, tmp_path):
    def load_with_ids(*ids: int):
        records = frame(
            spark, "loan_applications", [make_record(record_id) for record_id in ids]
        )
        return load_warehouse(records, tmp_path, keep_ids=True)

    assert collect_tuples(load_with_ids(7, 90).fact, "source_row_id") == [(7,), (90,)]
    with pytest.raises(DataQualityError, match="Staging row ids are unique"):
        load_with_ids(7, 7)


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.table)
def test_dimension_upsert_is_idempotent(spark, awkward_tables, tmp_path, dimension):
    records = read_records(spark, awkward_tables)
    first_run, second_run = (
        upsert_dimension(dimension, records, tmp_path).toArrow() for _ in range(2)
    )
    assert_same_table(second_run, first_run)


def test_views_match_aggregates_of_valid_records(spark, awkward_tables, warehouse):
    register_warehouse(spark, warehouse)
    records = read_records(spark, awkward_tables).filter(HAS_REQUIRED_KEYS)
    expected_by_view = {
        "vw_lending_overview": overview.lending_overview(records),
        "vw_application_outcomes": overview.outcome_shares(records),
        "vw_geographic_analysis": overview.tract_lending(records),
        "vw_lender_performance": overview.lending_totals(records, ["lei"]),
        "vw_data_quality": overview.data_quality(records),
    }
    for view, expected in expected_by_view.items():
        assert_same_table(spark.table(view).toArrow(), expected.toArrow())
    facts_with_profiles = spark.table(FACT).join(
        spark.table("dim_applicant_profile"), "applicant_profile_key"
    )
    borrowers = overview.borrower_incomes(facts_with_profiles)
    assert_same_table(
        spark.table("vw_borrower_analysis").toArrow(), borrowers.toArrow()
    )


def test_valid_warehouse_passes_all_checks_without_being_modified(spark, warehouse):
    original_release = Release.open(spark, warehouse)
    checks = validate_warehouse(spark, warehouse)
    assert [(check.check_no, check.status) for check in checks] == [
        (n, "PASS") for n in range(1, 14)
    ]
    assert Release.open(spark, warehouse) == original_release


def override_first_row(column: str, value_expr: str):
    return lambda df: df.selectExpr(
        f"* EXCEPT ({column})",
        f"IF(source_row_id = 1, {value_expr}, {column}) AS {column}",
    )


@pytest.mark.parametrize(
    ("table", "fault", "failures"),
    [
        (FACT, lambda df: df.filter("source_row_id > 1"), {8: 1, 11: 1}),
        (FACT, lambda df: df.union(df.filter("source_row_id = 1")), {8: -1, 10: 1}),
        (FACT, override_first_row("loan_key", "NULL"), {4: 1, 7: 1}),
        (FACT, override_first_row(LENDER.key, "-99"), {7: 1}),
        (FACT, override_first_row("loan_amount", "0"), {6: 1, 13: 1}),
        (FACT, override_first_row("source_row_id", "NULL"), {11: 1, 12: 1}),
        (STAGING, lambda df: df.union(df.filter("stg_row_id = 1")), {3: 2, 8: 1}),
    ],
)
def test_injected_fault_fails_expected_checks(spark, warehouse, table, fault, failures):
    release = Release.open(spark, warehouse)
    tables = {name: release.read(name) for name in (STAGING, FACT)}
    tables[table] = fault(tables[table])
    checks = run_checks(tables[STAGING], replace(Star.read(release), fact=tables[FACT]))
    assert {
        c.check_no: c.actual_count for c in checks[2:] if c.status == "FAIL"
    } == failures
    assert [check.status for check in checks[:2]] == [
        "FAIL" if 8 in failures else "PASS"
    ] * 2


def test_checks_detect_invalid_action_codes_and_empty_warehouse(spark, warehouse):
    release = Release.open(spark, warehouse)
    star = Star.read(release)
    staging = release.read(STAGING)
    invalid_actions = MeasuredTable(
        release.read(ACTION.table).replace(8, 9, "action_taken")
    )
    cases = {
        5: run_checks(
            staging,
            replace(star, dimensions={**star.dimensions, ACTION: invalid_actions}),
        ),
        9: run_checks(staging.limit(0), replace(star, fact=star.fact.limit(0))),
    }
    for check_no, checks in cases.items():
        assert [check.check_no for check in checks if check.status == "FAIL"] == [
            check_no
        ]


def test_require_pass_rejects_empty_results_and_reports_failed_checks():
    require_pass([CheckResult(1, "Good", 0, 0, "PASS")])
    with pytest.raises(DataQualityError, match="No warehouse check"):
        require_pass([])
    with pytest.raises(DataQualityError, match="passed: Bad$"):
        require_pass(
            [CheckResult(1, "Good", 0, 0, "PASS"), CheckResult(2, "Bad", 1, 0, "FAIL")]
        )
