"""Tests for lender search against a brute-force matcher. All names and queries are synthetic."""

import random
import re

from lienhouse.plans.dashboard.search import search_lenders, search_single_query
from tests.support import NOON, frame, make_record, collect_tuples


def search(spark, names_by_lei: dict[str, str], queries: list[str]) -> list[tuple]:
    lenders = [
        {"lei_key": 1, "lei": lei, "lender_name": name}
        for lei, name in names_by_lei.items()
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON,
            "endpoint": "lenders",
            "search_text": query,
        }
        for request_id, query in enumerate(queries)
    ]
    results = search_lenders(
        frame(spark, "dashboard_requests", requests),
        frame(spark, "lenders", lenders),
        frame(
            spark,
            "loan_applications",
            [make_record(0, lei=lei) for lei in names_by_lei],
        ),
    )
    return collect_tuples(results, "request_id", "result_rank", "match_class", "lei")


def match_class(query: str, lei: str, name: str) -> int | None:
    query, lei, name = query.lower(), lei.lower(), name.lower()
    wildcards = {"%": ".*", "_": "."}
    pattern = re.compile(
        "".join(wildcards.get(char) or re.escape(char) for char in query), re.S
    )
    conditions = [
        lei == query,
        name == query,
        pattern.match(name),
        any(map(pattern.search, [lei, name])),
    ]
    return next((rank for rank, matched in enumerate(conditions) if matched), None)


def test_random_queries_match_brute_force_results(spark):
    rng = random.Random(11)

    def random_string(max_length: int) -> str:
        alphabet = "aaAbbÉé%%__.\\$[\N{HOUSE BUILDING}"
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    names_by_lei = {f"{random_string(3)}{i}": random_string(12) for i in range(120)}
    queries = (
        [random_string(5) for _ in range(300)]
        + [*names_by_lei.values()][:40]
        + [*names_by_lei][:10]
    )
    expected = []
    for request_id, query in enumerate(queries):
        candidates = (
            (match_class(query, lei, name), lei) for lei, name in names_by_lei.items()
        )
        top_matches = sorted(match for match in candidates if match[0] is not None)[:20]
        expected += [
            (request_id, rank, *match) for rank, match in enumerate(top_matches, 1)
        ]
    assert search(spark, names_by_lei, queries) == expected


def test_single_query_search_matches_batch_search(spark):
    names_by_lei = {f"L{i:02d}": f"Oak Bank {i}" for i in range(30)}
    names_by_lei |= {
        "OAK": "Elm",
        "M1": "oak",
        "M2": "Red {Oak}'s \\ 100%",
        "M3": None,
        "M4": "ΟΔΟΣ",
    }
    queries = [
        "",
        " OAK\t",
        "%",
        "____",
        "o_k%2",
        "{oak}'s \\",
        "\\ _",
        "m3",
        "οδος",
        "nowhere",
    ]
    lenders = [
        {"lei_key": 1, "lei": lei, "lender_name": name}
        for lei, name in names_by_lei.items()
    ]
    tables = (
        frame(spark, "lenders", lenders),
        frame(
            spark,
            "loan_applications",
            [make_record(0, lei=lei) for lei in names_by_lei],
        ),
    )
    assert search(spark, names_by_lei, queries) == [
        (request_id, rank, row.match_class, row.lei)
        for request_id, query in enumerate(queries)
        for rank, row in enumerate(search_single_query(query, *tables).collect(), 1)
    ]


def test_search_is_case_insensitive_with_context_dependent_lowercasing(spark):
    names_by_lei = {"1": "ΟΔΟΣ", "2": "İZMİR"}
    results = search(spark, names_by_lei, ["οδος", "Σ", "_zmir"])
    assert results == [(0, 1, 1, "1"), (1, 1, 3, "1"), (2, 1, 2, "2")]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    assert search(spark, {"1": "b" + "a" * 300}, ["a%" * 39 + "b"]) == []
