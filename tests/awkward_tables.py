"""Small input tables with edge-case values, ties and skewed keys.

All data is synthetic, including the deliberately malformed values and response bodies.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from lienhouse.domain import STATES
from lienhouse.schema import (
    DENIAL_REASON_FIELDS,
    NUMERIC_FIELDS,
    PRODUCT_FIELDS,
    PROFILE_FIELDS,
    RECORD_FIELDS,
    TRACT_ATTRIBUTES,
)
from tests.support import NOON, write_tables

NBSP = "\N{NO-BREAK SPACE}"
LEIS = [f"TEST{number:016d}" for number in range(30)]
EDGE_CASE_LEIS = [LEIS[1].lower(), f" {LEIS[2]}", "", " ", "X", "ALL", "%"]
NUMBERS = [
    *(
        None,
        "",
        "NA",
        " NA",
        "Exempt",
        "0",
        "-1",
        "3",
        "3.0",
        " 03 ",
        "+50",
        "96",
        "120.5",
        ".5",
    ),
    *(
        "5.",
        "2.55E2",
        "1e-2",
        "1e999",
        "1d",
        "0x10",
        "1,200",
        "80%",
        "inf",
        "NaN",
        "\t7",
        "7\n",
    ),
    *(
        "9007199254740993",
        "3000000000",
        "99999999999999999999",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
]
CODES = [
    None,
    "",
    " ",
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    " 1",
    "1\t",
    f"{NBSP}2",
    "01",
    "10",
    "1111",
]
RACES = [
    None,
    None,
    None,
    "",
    "1",
    "2",
    " 21 ",
    "27",
    "28",
    "3",
    "4",
    "44",
    "5",
    "5\t",
    "6",
    "7",
]
NAMES = [
    *(
        None,
        "",
        "  ",
        "Oak Bank",
        " Oak Bank ",
        "OAK BANK",
        "Oak\tBank",
        "Oak Bank & Trust",
    ),
    *(
        "Crédito Mutuo",
        "CRÉDITO MUTUO",
        "Credito Mutuo",
        "100% Home_Loans",
        "A.B (C) [D] \\E",
    ),
    *('The "Elm", Inc.', "%", "_", "Line\nBreak Lending", "a" * 300),
]
SEARCHES = [
    *(None, "", " ", "%", "%%", "_", "__%_", "_" * 25),
    *("oak", " OAK BANK ", "oak%trust", "o_k", "k"),
    *(
        "crédito",
        "CREDITO",
        "100%",
        "a.b",
        "a_b (c) [d] \\e",
        "\\",
        "(%]",
        "line_break",
        "zzz",
    ),
    *(
        LEIS[1],
        LEIS[3].lower(),
        "0001",
        "test%9",
        "a" * 80,
        "a" * 81,
        "a%a%a%b",
        "an",
        "9%oak",
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all ten input tables and return the directory path."""
    rng = random.Random(seed)
    files, rows = _generate_extracts(rng)
    return write_tables(
        folder,
        extract_files=files,
        extract_rows=rows,
        loan_applications=_records(rng),
        lenders=[
            {"lei_key": 3 * i - 5, "lei": lei, "lender_name": NAMES[i % len(NAMES)]}
            for i, lei in enumerate(
                [*LEIS[:24], *EDGE_CASE_LEIS[:5], "TESTWITHOUTANYRECORD"]
            )
        ],
        geographies=[
            {
                "geography_key": 4,
                "state_code": "TX",
                "county_code": "48001",
                "census_tract": "UNKNOWN",
            },
            {
                "geography_key": 90,
                "state_code": "TX",
                "county_code": "48001",
                "census_tract": "48001000100",
                "tract_population": 5,
            },
        ],
        filer_responses=_generate_responses(rng),
        county_gazetteer=[
            {
                "geoid": geoid,
                "usps": usps,
                "county_name": name,
                "intptlat": rng.choice(NUMBERS),
            }
            for geoid, usps, name in [
                ("48001", "TX", "Zed County"),
                ("48001", "TX", "D'Éon County"),
                ("48001", "TX", "D'Éon County"),
                ("48003", "TX", None),
                ("48005", "tx", "Lower County"),
                ("06001", "CA", "Bay County"),
                ("UNKNOWN", "CA", "Listed Unknown"),
                (None, "NY", "Codeless County"),
                ("53001", "WA", "Far County"),
                (None, None, None),
            ]
        ],
        code_lookups=[
            {
                "entry_id": 500 - i,
                "lookup_name": rng.choice(
                    ["race", "sex", "action_taken", "loan_type", "other"]
                ),
                "code": rng.choice(CODES),
                "description": rng.choice(
                    [None, "", " One ", "it's ${two}", 'a "b" \\ c']
                ),
            }
            for i in range(60)
        ],
        dashboard_requests=_generate_requests(rng),
        report_selections=_generate_selections(rng),
    )


def _records(rng: random.Random) -> list[dict]:
    counties = [f"480{number:02d}" for number in range(1, 28, 2)]
    pools = {
        **dict.fromkeys(RECORD_FIELDS, CODES),
        **dict.fromkeys(PROFILE_FIELDS, [None] * 40 + CODES),
        **dict.fromkeys(PRODUCT_FIELDS, ["1"] * 8 + ["2", "", None]),
        **dict.fromkeys(
            [*TRACT_ATTRIBUTES, "interest_rate", "rate_spread"], NUMBERS[:-4]
        ),
        **dict.fromkeys(
            ["tract_population", "tract_median_age_of_housing_units"], NUMBERS
        ),
        **dict.fromkeys(["loan_to_value_ratio", "property_value"], NUMBERS[:-4]),
        **dict.fromkeys(
            ["applicant_race_1", "applicant_race_2", "applicant_race_5"], RACES
        ),
        **dict.fromkeys(DENIAL_REASON_FIELDS, [*CODES, "9", "9"]),
        "debt_to_income_ratio": [None, "36", "<20%", "50%-60%", ">60%"],
        "activity_year": [2023, 2023, 2024, 2025, 2025, 2025, 2021, 999, 0],
        "lei": [LEIS[0]] * 18 + LEIS + EDGE_CASE_LEIS,
        "derived_msa_md": [None, "", "99999", "99999", *map(str, range(10100, 10107))],
        "state_code": ["TX"] * 12
        + [*STATES, "CA", None, "", "tx", " TX", "WA", "ALL", "Texas"],
        "county_code": [
            *counties,
            "48001",
            "06001",
            None,
            None,
            "",
            " na ",
            "unknown",
            "UNKNOWN",
        ],
        "census_tract": ["48001000100"] * 4
        + ["48003000200", "480", "", "UNKNOWN", None, None],
        "loan_purpose": ["1", "1", "1", "2", "31", "32", "4", "9", "", "ALL", None],
        "action_taken": [1, 1, 1, 2, 3, 3, 4, 5, 6, 6, 7, 8],
        "loan_amount": [None, 0.5, 5000.0, 5000.0, 255000.0, 255000.25, 1e12],
        "income": [
            None,
            None,
            -3.0,
            0.0,
            49.999,
            50.0,
            100.0,
            100.001,
            100.002,
            249.5,
            250.0,
            1e9,
        ],
    }
    rows = [
        {field: rng.choice(pool) for field, pool in pools.items()} for _ in range(600)
    ]
    rows += [rows[0]] * 40 + rows[1:9] + [{**rows[9], "aus_5": "differs"}]
    rows.append({**rows[10], "lei": "TESTONLYPURCHASES000", "action_taken": 6})
    ids = [-(2**62), -65, -64, -1, 0, 2**62, *rng.sample(range(1, 1500), len(rows) - 6)]
    rng.shuffle(ids)
    midnight = datetime(2025, 1, 1, tzinfo=UTC)
    offsets = [
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(hours=5),
        timedelta(days=400),
    ]
    return [
        {"record_id": record_id, "received_at": midnight + rng.choice(offsets), **row}
        for record_id, row in zip(ids, rows, strict=True)
    ]


def _generate_extracts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    edge_case_states = [None, "", "NA", "WA", "ca", "C A", "T", "TXX", "06", "é"]
    file_specs = [
        (
            "main",
            "HMDA_2023_Multi_State.CSV",
            ["2023", "2023.0"],
            [*STATES, " ny\t"],
            120,
        ),
        ("main", "hmda_2024_tx.csv", ["2024", " 2.024e3 "], ["TX", f"tx{NBSP}"], 90),
        ("main", "hmda_2025_CA.csv", [], [], 0),
        ("main", "hmda_2025_NY.csv\n", NUMBERS, edge_case_states, 40),
        (
            "resubmission",
            "hmda_2025_Tx.csv",
            ["2025", "2025", "2024"],
            ["TX", " tx", "CA"],
            60,
        ),
        ("resubmission", "hmda_2019_WA.csv", ["2019"], ["WA"], 20),
        ("resubmission", "hmda_2023_CA.csv", ["2024"], ["CA"], 5),
        ("resubmission", "hmda_2024_multi_state.csv", ["2024"], STATES, 30),
        ("wrong", "hmda_2024_CA.csv", NUMBERS, edge_case_states, 60),
        ("wrong", "hmda_2024_FL.csv", ["2024"], ["FL"], 5),
        ("partial", "hmda_2024_multi_state.csv", ["2024"], ["CA", "IL"], 10),
        ("hollow", "hmda_2024_multi_state.csv", [], [], 0),
        ("twice", "hmda_2024_multi_state.csv", ["2024"], STATES, 40),
        ("twice", "hmda_2024_IL.csv", ["2024"], ["IL"], 5),
        ("notes é/1", " hmda_2024_IL.csv", ["x"], ["IL"], 3),
    ]
    base_header = ",".join(RECORD_FIELDS)
    headers = [
        base_header,
        base_header.upper().replace("_", "-"),
        None,
        "",
        f"{base_header}, LEI ,,",
        " _A--b _c,x",
    ]
    pools = {
        **dict.fromkeys(RECORD_FIELDS, ["1"] * 60 + NUMBERS),
        **dict.fromkeys(NUMERIC_FIELDS, ["1", "3", "6"] * 15 + NUMBERS),
        "lei": [LEIS[0]] * 20
        + [*LEIS[20:27], *EDGE_CASE_LEIS, None, " nan ", "null", " null"],
        "county_code": ["48001"] * 5 + [None, "NA", " NA ", "4800", "48001\n"],
        "census_tract": ["48001000100"] * 5 + [None, "NA", "4800100010"],
        "aus_3": [None, "", "NA"],
        "aus_4": ["1", "2.0", "1e3", "NA"],
        "aus_5": ["1", "2.5", None],
    }
    files, rows = [], []
    for file_id, (folder, name, years, states, num_rows) in enumerate(file_specs, 10):
        header = headers[file_id % len(headers)]
        metadata = {
            "folder": folder,
            "file_name": name,
            "header_line": header,
            "arrived_at": NOON,
        }
        files.append({"file_id": file_id, **metadata})
        file_pools = {
            **pools,
            "activity_year": years,
            "state_code": states,
            "file_id": [file_id],
        }
        rows += [
            {field: rng.choice(pool) for field, pool in file_pools.items()}
            for _ in range(num_rows)
        ]
    rows += [rows[0], rows[0], {**rows[1], "aus_3": None}, {**rows[1], "aus_3": ""}]
    rows.append({**rows[2], "file_id": 999})
    return files, [{"row_id": 2 * i - 9, **row} for i, row in enumerate(rows)]


def _generate_responses(rng: random.Random) -> list[dict]:
    years = [
        None,
        "",
        2025,
        2025,
        "2024",
        2023,
        2022,
        2025.0,
        "2025.0",
        " 2025",
        -1,
        "-1",
        True,
        2**40,
    ]
    pools = {
        **dict.fromkeys(
            ["lei", "LEI", "institutionId"],
            [*LEIS, *EDGE_CASE_LEIS, None, f"{LEIS[4]}\t"],
        ),
        **dict.fromkeys(
            ["name", "institutionName"], NAMES[:7] + [f"Bank {n}" for n in range(90)]
        ),
        **dict.fromkeys(["period", "year"], years),
        "Name": ["Wrong Key Bank"],
    }
    malformed_items = [
        None,
        7,
        "text",
        json.dumps({"lei": LEIS[0]}),
        [{"lei": LEIS[0]}],
        {},
    ]

    def make_institution():
        if rng.random() < 0.1:
            return rng.choice(malformed_items)
        return {
            key: rng.choice(pool) for key, pool in pools.items() if rng.random() < 0.6
        }

    bodies = [
        json.dumps({"institutions": [make_institution() for _ in range(25)]})
        for _ in range(5)
    ]
    special_name_items = [
        {"lei": LEIS[5 + n], "name": name, "year": 2025}
        for n, name in enumerate(NAMES[8:])
    ]
    payload = json.dumps(
        {"institutions": [{"lei": "TESTUNREADABLE", "name": "Never Read"}]}
    )
    bodies += [
        *(
            bodies[0],
            json.dumps({"institutions": special_name_items}),
            f" {bodies[1]}\n",
        ),
        *(
            None,
            "",
            "null",
            payload[:-1],
            f"{payload} x",
            f"{payload}]",
            f"{payload},1",
            payload * 2,
            f"[{payload}]",
        ),
        *(
            payload.replace('"', "'"),
            '{"error": 503}',
            '{"institutions": []}',
            '{"institutions": {}}',
        ),
    ]
    return [
        {
            "response_id": n,
            "requested_year": 2025 - n % 4,
            "fetched_at": NOON,
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    unset = [None, "all"] * 4 + ["ALL", " all", ""]
    pools = {
        "endpoint": ["geography"] * 3
        + ["executive", "lenders", "lenders", "health", "Geography"],
        "requested_at": [NOON],
        "year_param": [*unset, "2023", " 2025 ", "2025", "2021", "02025", "0"],
        "state_param": [*unset, *["TX"] * 8, " tx\t", "CA", "FL", "WA"],
        "purpose_param": [*unset, "1", "31 ", "3"],
        "county_param": [
            *unset,
            "48001",
            "48003",
            "48999",
            "06001",
            "UNKNOWN",
            "unknown",
            "480",
        ],
        "lender_param": [
            *unset,
            *unset,
            LEIS[0],
            LEIS[1].lower(),
            LEIS[29],
            "Z" * 20,
            "x",
        ],
        "metric_param": [
            None,
            None,
            "applicationVolume",
            "denialRate",
            "originationRate",
            "all",
        ],
        "search_text": SEARCHES,
    }
    requests = [
        {"request_id": n, **{name: rng.choice(pool) for name, pool in pools.items()}}
        for n in range(900)
    ]
    return requests + requests[:60]


def _generate_selections(rng: random.Random) -> list[dict]:
    unset = [None, []] * 5 + [[None]]
    pools = {
        "years": [*unset, [2025], [2025, 2025, None], [2021, 2024], [2023], [1999]],
        "states": [
            *unset,
            ["Texas"],
            ["California", "Unknown", "tx"],
            ["TX"],
            ["it's ${odd}"],
        ],
        "purposes": [
            *unset,
            ["Home purchase", "Unknown"],
            ["Refinancing"],
            [" Refinancing"],
        ],
        "counties": [*unset, ["TX - 48001", "Unknown county"], ["Unmapped county"]],
        "leis": [*unset, LEIS[:12], EDGE_CASE_LEIS, ["TESTONLYPURCHASES000"]],
        "expected_records": [None, 0, 650],
    }
    selections = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(69)
    ]
    return [
        {"selection_id": 7 * n - 20, **row} for n, row in enumerate([*selections, {}])
    ]
