"""CLI with one subcommand per job. Invalid input and failed checks exit with status 1."""

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lienhouse.catalog import discover_queries
from lienhouse.domain import STATES, YEARS, Coverage
from lienhouse.errors import DataQualityError, InvalidInputError, LienhouseError
from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.dashboard import aggregates, reconciliation
from lienhouse.plans.dashboard.answers import Dashboard, read_exports
from lienhouse.plans.dashboard.executive_export import export_executive
from lienhouse.plans.dashboard.geography_export import export_geography
from lienhouse.plans.dashboard.requests import validate_request
from lienhouse.plans.ingest import job as ingest
from lienhouse.plans.legacy import job as legacy
from lienhouse.plans.lenders.enrichment import enrich_lenders
from lienhouse.plans.lenders.filers import read_saved_responses
from lienhouse.plans.lenders.names import PREFERRED_YEARS
from lienhouse.plans.profiling.jobs import document_file, profile_file
from lienhouse.plans.refresh.job import refresh_all
from lienhouse.plans.reports.export import export_pages
from lienhouse.plans.reports.pages import PAGES, publish_pages
from lienhouse.plans.reports.visuals import Report, Visual
from lienhouse.plans.warehouse import (
    checks,
    counties,
    cycles,
    resubmission,
    staging,
    views,
)
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.plans.warehouse.load import load_warehouse
from lienhouse.plans.warehouse.quarantine import publish_quarantine
from lienhouse.plans.warehouse.star import Star
from lienhouse.session import build_session
from lienhouse.sources import files
from lienhouse.sources.releases import Release, compact
from lienhouse.sources.tables import read_file, read_records, read_table
from lienhouse.streaming.facts import follow_facts
from lienhouse.streaming.ingest import follow_extracts
from lienhouse.streaming.metrics import follow_county_metrics, follow_daily_loads
from lienhouse.streaming.running import read_table_stream

MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "extracts": follow_extracts,
    "county-metrics": follow_county_metrics,
    "daily-loads": follow_daily_loads,
    "facts": follow_facts,
}

_parser = ArgumentParser(
    prog="lienhouse", description="Mortgage-application analytics on Spark."
)
_parser.add_argument(
    "--master", help="the Spark master; leave it out under spark-submit"
)
_commands = _parser.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lienhouse").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except LienhouseError as error:
        print(f"lienhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _command(name: str, *positionals: str, **option_specs: dict) -> Callable:
    """Register a subcommand with the given `positionals` and one option per `option_specs` entry."""

    def register(handler: Callable[[SparkSession, Namespace], None]) -> Callable:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for positional in positionals:
            parser.add_argument(positional)
        for option, settings in option_specs.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        parser.set_defaults(run=handler)
        return handler

    return register


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _key_value_option(help_text: str) -> dict:
    return {
        "type": _parse_key_value,
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


_MULTILINE_OPTION = {
    "action": "store_true",
    "help": "allow line breaks in cells; files are not split",
}
_KEEP_IDS_OPTION = {
    "action": "store_true",
    "help": "allow gaps in staging ids, which saves a shuffle",
}
_OUTPUT_OPTION = {
    "help": f"a new folder for the whole result; else {MAX_DISPLAY_ROWS} rows are shown"
}
_SLICER_OPTION = _key_value_option(
    "values that a field may have; repeat a field for several"
)
_COVERAGE_OPTIONS = {
    "years": {
        "type": int,
        "nargs": "+",
        "default": YEARS,
        "help": "the years to accept",
    },
    "states": {
        "nargs": "+",
        "default": STATES,
        "help": "the postal codes of the states to accept",
    },
}


@_command("ingest", "raw", "output", multiline=_MULTILINE_OPTION, **_COVERAGE_OPTIONS)
def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Split a directory of CSV extracts, or a single file, into clean and rejected rows."""
    job = (
        ingest.ingest_file
        if files.describe(spark, options.raw).is_file
        else ingest.ingest_folder
    )
    release = job(
        spark,
        options.raw,
        options.output,
        options.multiline,
        **_get_coverage_args(options),
    )
    print(f"Published; see {release.path(ingest.REPORT_FILE)}")


@_command("legacy-ingest", "file", "code_lists", "output", multiline=_MULTILINE_OPTION)
def _legacy_ingest(spark: SparkSession, options: Namespace) -> None:
    """Cast, label and validate a CSV extract using the stricter legacy rules."""
    release = legacy.ingest_legacy_file(
        spark, options.file, options.code_lists, options.output, options.multiline
    )
    print(f"Published; see {release.path(legacy.SUMMARY_FILE)}")


@_command("stage", "clean", "output")
def _stage(spark: SparkSession, options: Namespace) -> None:
    """Overwrite only the staging table with the clean records."""
    staged_df = staging.load_staging(
        staging.read_clean_records(spark, options.clean), options.output
    )
    print(f"Staged {staged_df.count()} rows")


@_command("load", "clean", "warehouse", keep_ids=_KEEP_IDS_OPTION)
def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the clean records into the star schema, then validate and publish it."""
    records = staging.read_clean_records(spark, options.clean)
    star = load_warehouse(records, options.warehouse, keep_ids=options.keep_ids)
    print(f"Published {star.fact.count()} facts")


@_command(
    "load-cycle",
    "records",
    "warehouse",
    until={
        "type": datetime.fromisoformat,
        "required": True,
        "help": "such as 2026-01-01T00:00Z",
    },
)
def _load_cycle(spark: SparkSession, options: Namespace) -> None:
    """Append the records received between the warehouse's watermark and --until."""
    records = staging.read_clean_records(spark, options.records)
    cycles.load_cycle(records, options.warehouse, options.until)
    _write_or_show(
        cycles.describe_cycles(spark, options.warehouse).orderBy(
            "batch_id", ascending=False
        )
    )


@_command("quarantine", "clean", "output")
def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write only the clean records that a load would quarantine."""
    result = publish_quarantine(
        staging.read_clean_records(spark, options.clean), options.output
    )
    print(f"Quarantined {result.quarantined_records} of {result.input_records} records")


@_command("compact", "folder", "table", partition_by={"nargs": "+", "default": []})
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the files appended to a table by incremental loads or streaming micro-batches."""
    compact(spark, options.folder, options.table, options.partition_by)


@_command("validate", "warehouse")
def _validate(spark: SparkSession, options: Namespace) -> None:
    """Run the thirteen data quality checks on the published warehouse."""
    results = checks.validate_warehouse(spark, options.warehouse)
    _write_or_show(checks.checks_to_dataframe(spark, results))
    checks.require_pass(results)


@_command(
    "enrich",
    "warehouse",
    "cache",
    responses={
        "help": "a folder of saved JSON responses; without it the cache is used"
    },
    years={
        "type": int,
        "nargs": "+",
        "default": PREFERRED_YEARS,
        "help": "in order of preference",
    },
    apply={
        "action": "store_true",
        "help": "update the dimension; the default is a dry run",
    },
)
def _enrich(spark: SparkSession, options: Namespace) -> None:
    """Resolve official names for the warehouse's lenders."""
    responses = (
        read_saved_responses(spark, options.responses) if options.responses else None
    )
    result = enrich_lenders(
        spark,
        options.warehouse,
        options.cache,
        responses,
        apply=options.apply,
        years=options.years,
    )
    print(json.dumps({**result.summary.asDict(), "applied": options.apply}))


@_command("counties", "gazetteer", "target")
def _counties(spark: SparkSession, options: Namespace) -> None:
    """Build the county reference table from a pipe-delimited gazetteer file."""
    result = counties.build_from_file(spark, options.gazetteer, options.target)
    if result.problems:
        raise DataQualityError(f"Not published: {'; '.join(result.problems)}")
    print(f"Published {result.rows.count()} counties")


@_command("aggregates", "warehouse", "output")
def _aggregates(spark: SparkSession, options: Namespace) -> None:
    """Refresh the four dashboard tables from the published warehouse."""
    tables = aggregates.refresh_from_warehouse(spark, options.warehouse, options.output)
    _write_or_show(aggregates.describe_aggregates(tables))


@_command(
    "refresh",
    "raw",
    "root",
    multiline=_MULTILINE_OPTION,
    keep_ids=_KEEP_IDS_OPTION,
    **_COVERAGE_OPTIONS,
)
def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, load and aggregates, skipping the stages that are up to date."""
    settings = {
        "multiline": options.multiline,
        "keep_ids": options.keep_ids,
        **_get_coverage_args(options),
    }
    tables = refresh_all(spark, options.raw, options.root, **settings)
    _write_or_show(aggregates.describe_aggregates(tables))


@_command(
    "reconcile",
    "warehouse",
    "aggregates",
    scope=_key_value_option("keys that select the scope of --expect"),
    expect=_key_value_option("measures with the values that they must have"),
)
def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the geography aggregate against the fact table and any expected values."""
    aggregate_df = aggregates.read_aggregates(
        spark, options.aggregates
    ).geography_metrics
    fact_df = add_aggregate_keys(_star(spark, options).records(aggregates.STAR_COLUMNS))
    if (
        mismatches := reconciliation.reconcile(fact_df, aggregate_df)
        .filter("NOT matches")
        .take(3)
    ):
        raise DataQualityError(
            f"The aggregate differs from the facts, for instance in {mismatches}"
        )
    if options.expect:
        expected = {name: float(value) for name, value in options.expect}
        comparisons = reconciliation.compare_with_expected(
            aggregate_df, dict(options.scope), expected
        )
        if failures := [
            comparison for comparison in comparisons if not comparison.matches
        ]:
            raise DataQualityError(f"Not as expected: {failures}")
    print("All scopes match")


@_command("store", "clean", "target")
def _store(spark: SparkSession, options: Namespace) -> None:
    """Write the clean records partitioned by year and state to support resubmissions."""
    resubmission.store_records(
        staging.read_clean_records(spark, options.clean), options.target
    )


@_command("resubmit", "raw", "target", output=_OUTPUT_OPTION, **_COVERAGE_OPTIONS)
def _resubmit(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the partitions covered by a directory of per-state CSV extracts."""
    coverage = Coverage.of(**_get_coverage_args(options))
    partitions_df = resubmission.merge_folder(
        spark, options.raw, options.target, coverage
    )
    _write_or_show(partitions_df.filter("replaced"), options.output)


@_command(
    "answer",
    "warehouse",
    "aggregates",
    endpoint={"choices": ["executive", "geography", "lenders"], "default": "executive"},
    filter=_key_value_option("year, state, purpose, county, lender or metric"),
    search={"default": "", "help": "the text of a lender search"},
    counties={"help": "the folder of the county table, for geographic requests"},
    exports={
        "nargs": "+",
        "default": [],
        "help": "folders of exported responses to look in first",
    },
)
def _print_dashboard_response(spark: SparkSession, options: Namespace) -> None:
    """Print the JSON response for a single dashboard request."""
    if options.endpoint != "lenders":
        validate_request(options.endpoint, dict(options.filter))
    dashboard = Dashboard(
        aggregates.read_aggregates(spark, options.aggregates),
        _read_lenders(spark, options),
        _read_county_reference(spark, options) if options.counties else None,
        read_exports(spark, *options.exports),
    )
    if options.endpoint == "lenders":
        response = dashboard.search(options.search)
    else:
        response = dashboard.answer(options.endpoint, dict(options.filter))
    print(json.dumps(response, indent=2))


@_command("export-executive", "warehouse", "aggregates", "output")
def _export_executive(spark: SparkSession, options: Namespace) -> None:
    """Export the executive response for every filter combination as JSON."""
    tables = aggregates.read_aggregates(spark, options.aggregates)
    exported_df = export_executive(
        tables, _read_lenders(spark, options), options.output
    )
    print(f"Published {exported_df.count()} documents")


@_command(
    "export-geography", "warehouse", "aggregates", "counties", "requests", "output"
)
def _export_geography(spark: SparkSession, options: Namespace) -> None:
    """Export the geography response for every scope in a Parquet request log as JSON."""
    exported_df = export_geography(
        spark.read.parquet(options.requests),
        aggregates.read_aggregates(spark, options.aggregates).geography_metrics,
        _read_county_reference(spark, options),
        _read_lenders(spark, options),
        options.output,
    )
    print(f"Published {exported_df.count()} documents")


@_command(
    "visual",
    "warehouse",
    measures={"nargs": "+", "required": True},
    by={"nargs": "+", "default": [], "metavar": "FIELD"},
    slice=_SLICER_OPTION,
    top_lenders={"type": int, "help": "count only this many of the largest lenders"},
    output=_OUTPUT_OPTION,
)
def _evaluate_visual(spark: SparkSession, options: Namespace) -> None:
    """Evaluate governed measures grouped by any fields of the star schema."""
    visual = Visual(options.measures, options.by, options.top_lenders)
    _write_or_show(
        Report(_star(spark, options)).evaluate(visual, _parse_slicers(options)),
        options.output,
    )


@_command(
    "report",
    "warehouse",
    "output",
    pages={"nargs": "+", "choices": PAGES, "default": PAGES},
    slice=_SLICER_OPTION,
)
def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the data for the standard report pages."""
    tables = publish_pages(
        _star(spark, options), options.output, options.pages, _parse_slicers(options)
    )
    print(f"Published {', '.join(tables)}")


@_command("export-report", "tables", "selections", "output")
def _export_report(spark: SparkSession, options: Namespace) -> None:
    """Export the six report pages for every slicer selection in a Parquet table."""
    exported_df = export_pages(
        read_records(spark, options.tables),
        read_table(spark, options.tables, "lenders"),
        read_file(spark, options.selections, "report_selections"),
        options.output,
    )
    print(f"Published {exported_df.count()} figures")


@_command("sql", "warehouse", "statement", output=_OUTPUT_OPTION)
def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and its six analytical views."""
    views.register_warehouse(spark, options.warehouse)
    _write_or_show(spark.sql(options.statement), options.output)


@_command("profile", "file", "output")
def _profile(spark: SparkSession, options: Namespace) -> None:
    """Profile the columns, candidate keys and coded values of a CSV extract."""
    _write_or_show(
        profile_file(spark, options.file, options.output).orderBy("missing_rank")
    )


@_command("dictionary", "file", "output")
def _dictionary(spark: SparkSession, options: Namespace) -> None:
    """Write the data dictionary for a CSV extract."""
    _write_or_show(
        document_file(spark, options.file, options.output).orderBy("column_no")
    )


@_command(
    "follow",
    "arrivals",
    "output",
    job={"choices": _STREAMS, "required": True},
    poll={"help": "keep running and look for files this often, such as '1 minute'"},
    files_per_batch={"type": int},
)
def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Process the Parquet files added to a directory since the last run."""
    table = "extract_rows" if options.job == "extracts" else "loan_applications"
    stream = read_table_stream(spark, options.arrivals, table, options.files_per_batch)
    _STREAMS[options.job](stream, options.output, poll=options.poll).awaitTermination()


@_command("query", "name", "tables", output=_OUTPUT_OPTION)
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of input tables or a published warehouse."""
    queries = discover_queries()
    if options.name not in queries:
        raise InvalidInputError(
            f"No query {options.name}; there are {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[options.name](spark, options.tables), options.output)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_coverage_args(options: Namespace) -> dict[str, list]:
    return {name: getattr(options, name) for name in _COVERAGE_OPTIONS}


def _parse_slicers(options: Namespace) -> dict[str, list[str]]:
    slicers = defaultdict(list)
    for field, value in options.slice:
        slicers[field].append(value)
    return slicers


def _star(spark: SparkSession, options: Namespace) -> Star:
    return Star.read(Release.open(spark, options.warehouse))


def _read_lenders(spark: SparkSession, options: Namespace) -> DataFrame:
    return Release.open(spark, options.warehouse).read(LENDER.table)


def _read_county_reference(spark: SparkSession, options: Namespace) -> DataFrame:
    return Release.open(spark, options.counties).read(counties.COUNTY_REFERENCE)
