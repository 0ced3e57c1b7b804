"""Look up descriptions for coded fields in manually maintained code lists."""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from lienhouse.errors import InvalidInputError
from lienhouse.functions.cells import strip
from lienhouse.functions.sql import (
    alias_exprs,
    literal,
    in_list,
    quoted,
    without_codegen,
)
from lienhouse.operators.joins import lookup_join
from lienhouse.schema import get_record_fields, slots
from lienhouse.session import checkpoint
from lienhouse.sources import extracts, files
from lienhouse.sources.tables import SCHEMAS, create_small_dataframe

logger = logging.getLogger(__name__)

# Code lists are inlined as plan literals up to this many entries in total, and joined above that.
MAX_INLINE_ENTRIES = 2_000

_FIELDS_WITH_OWN_LIST = (
    "action_taken",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "hoepa_status",
    "negative_amortization",
    "interest_only_payment",
    "balloon_payment",
    "other_nonamortizing_features",
    "construction_method",
    "occupancy_type",
    "manufactured_home_secured_property_type",
    "manufactured_home_land_property_interest",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
)

# Maps each coded field to the name of its code list.
CODE_LISTS = {
    **{field: field for field in _FIELDS_WITH_OWN_LIST},
    **dict.fromkeys(
        slots("applicant_ethnicity") + slots("co_applicant_ethnicity"), "ethnicity"
    ),
    **dict.fromkeys(slots("applicant_race") + slots("co_applicant_race"), "race"),
    "applicant_sex_observed": "sex",
    "co_applicant_sex_observed": "sex",
    "derived_ethnicity": "ethnicity",
    "derived_race": "race",
    "derived_sex": "sex",
}


def read_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `<list>.csv` files into one `code_lookups` table, empty if there are none.

    Uses each file's `code` and `description` columns, falling back to its first two columns.
    """
    lookup_by_file = {f"{name}.csv": name for name in CODE_LISTS.values()}
    code_lists = [create_small_dataframe(spark, [], SCHEMAS["code_lookups"])]
    for file_name in sorted(lookup_by_file.keys() & files.list_names(spark, folder)):
        entries = extracts.read_extract(
            spark, f"{folder}/{file_name}", multiline=True
        ).rows
        columns = get_record_fields(entries.columns)
        if {"code", "description"} <= set(columns):
            columns = ["code", "description"]
        if len(columns) < 2:
            raise InvalidInputError(
                f"{file_name} needs a column of codes and one of descriptions"
            )
        name = literal(lookup_by_file[file_name])
        code_lists.append(entries.selectExpr("row_id", name, *map(quoted, columns[:2])))
    return reduce(DataFrame.union, code_lists)


def add_code_descriptions(
    records: DataFrame, code_lookups: DataFrame, id_column: str
) -> DataFrame:
    """Add `<field>_description` for each coded field in `records`, without duplicating rows.

    Unknown codes and missing code lists produce null descriptions; missing lists are logged.
    Duplicate codes within a list resolve to the first entry.
    """
    columns = set(records.columns)
    lookup_by_field = {
        field: name for field, name in CODE_LISTS.items() if field in columns
    }
    if not lookup_by_field:
        return records
    entries = (
        code_lookups.filter(
            f"code IS NOT NULL AND {in_list('lookup_name', lookup_by_field.values())}"
        )
        .groupBy("lookup_name", expr(f"{strip('code')} AS code"))
        .agg(expr(f"min_by({strip('description')}, entry_id) AS description"))
    )
    collected_entries = entries.limit(MAX_INLINE_ENTRIES + 1).collect()
    if len(collected_entries) > MAX_INLINE_ENTRIES:
        return _join_descriptions(
            records, checkpoint(entries), lookup_by_field, id_column
        )
    return _add_descriptions_inline(
        records, collected_entries, lookup_by_field, id_column
    )


def _add_descriptions_inline(
    records: DataFrame,
    entries: list[Row],
    lookup_by_field: Mapping[str, str],
    id_column: str,
) -> DataFrame:
    descriptions = defaultdict(dict)
    for entry in entries:
        descriptions[entry.lookup_name][entry.code] = entry.description
    _warn_missing_code_lists(lookup_by_field, descriptions)

    def build_description_expr(field: str) -> str:
        json_literal = literal(json.dumps(descriptions[lookup_by_field[field]]))
        map_expr = f"from_json({json_literal}, 'map<string, string>')"
        return f"try_element_at({map_expr}, string({field})) AS {field}_description"

    passthrough_exprs = {
        name: without_codegen(name) if name == id_column else quoted(name)
        for name in records.columns
    }
    return records.selectExpr(
        *alias_exprs(passthrough_exprs), *map(build_description_expr, lookup_by_field)
    )


def _join_descriptions(
    records: DataFrame,
    entries: DataFrame,
    lookup_by_field: Mapping[str, str],
    id_column: str,
) -> DataFrame:
    size_expr = "sum(48 + octet_length(code) + coalesce(octet_length(description), 0))"
    bytes_by_lookup = dict(
        entries.groupBy("lookup_name").agg(expr(size_expr)).collect()
    )
    _warn_missing_code_lists(lookup_by_field, bytes_by_lookup)
    for field, name in lookup_by_field.items():
        code_list = entries.filter(f"lookup_name = '{name}'")
        records = lookup_join(
            records.withColumn("_code", expr(f"string({field})")),
            code_list.selectExpr(
                "code AS _code", f"description AS {field}_description"
            ),
            ["_code"],
            salt_by=[id_column],
            table_bytes=bytes_by_lookup.get(name, 0),
        ).drop("_code")
    return records


def _warn_missing_code_lists(
    lookup_by_field: Mapping[str, str], available_lookups: Collection[str]
) -> None:
    if missing_lookups := sorted(
        set(lookup_by_field.values()) - set(available_lookups)
    ):
        logger.warning(
            "No code list for %s; those descriptions are null",
            ", ".join(missing_lookups),
        )
