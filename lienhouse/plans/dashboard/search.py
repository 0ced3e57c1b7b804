"""Batch lender search using an inverted index of character n-grams.

Batch search avoids a cross join of queries and lenders. Each distinct pattern is joined only to
lenders containing its rarest n-gram and then evaluated in full, so there are no false negatives.
Wildcard-only patterns just require a minimum length and use the top lenders of each length.

A single query does not justify building an index, so it scans the lenders directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lienhouse.errors import InvalidInputError
from lienhouse.functions.cells import WHITESPACE, strip
from lienhouse.functions.labels import plain_lender_label
from lienhouse.functions.sql import literals
from lienhouse.operators.joins import lookup_join, measure_bytes
from lienhouse.operators.measures import summarize
from lienhouse.operators.parallel import map_concurrently, spread
from lienhouse.operators.ranking import top_per_group
from lienhouse.plans.lenders.directory import VOLUME_ORDER
from lienhouse.session import checkpoint

MAX_TEXT_LENGTH = 80
RESULTS_PER_SEARCH = 20

_NGRAM_LENGTHS = (1, 2, 3, 6)
# Hash lenders into shards to reduce join skew on common n-grams. Each pattern is joined only to
# the shards that contain its n-gram, which are tracked in a bitmask.
_NUM_SHARDS = 64
_RELEVANCE_ORDER = f"match_class, {VOLUME_ORDER}"
_RESULT_COLUMNS = ("lei", "lender_label", "match_class", "application_volume")


def search_lenders(
    requests: DataFrame, lenders: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return the top 20 matches for each search request among lenders that have records.

    Queries match case-insensitive substrings of the LEI or name; `%` matches any sequence of
    characters and `_` matches exactly one. `match_class` is 0 for an exact LEI match, 1 for an
    exact name match, 2 for a name prefix match and 3 otherwise. Queries longer than
    `MAX_TEXT_LENGTH` return no results.
    """
    searches = (
        requests.filter("endpoint = 'lenders'")
        .selectExpr("request_id", f"coalesce({strip('search_text')}, '') AS text")
        .filter(f"length(text) <= {MAX_TEXT_LENGTH}")
        .selectExpr("request_id", f"{_fold_case('text')} AS text")
    )
    candidates = _build_candidates(lenders, activity_df)
    queries = (
        searches.select("text")
        .distinct()
        .selectExpr("text", f"{_normalize_pattern('text')} AS pattern")
    )
    candidates, queries = map_concurrently(
        requests.sparkSession, checkpoint, [candidates, queries]
    )

    # Exact matches rank first and also match the pattern, so the top 20 pattern matches suffice.
    matches = (
        queries.join(
            _best_pattern_matches(queries.select("pattern").distinct(), candidates),
            "pattern",
        )
        .select("text", *_RESULT_COLUMNS)
        .union(_exact_matches(queries, candidates))
        .groupBy("text", "lei", "lender_label", "application_volume")
        .agg(expr("min(match_class) AS match_class"))
    )
    results = top_per_group(
        matches, ["text"], _RELEVANCE_ORDER, RESULTS_PER_SEARCH, "result_rank"
    )
    request_results = lookup_join(
        searches.distinct(),
        checkpoint(results),
        ["text"],
        salt_by=["request_id"],
        how="inner",
    )
    return request_results.select("request_id", "result_rank", *_RESULT_COLUMNS)


def search_single_query(
    query: str, lenders: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return the ranked `search_lenders` matches for one query, with one scan and no writes."""
    if len(query.strip(WHITESPACE)) > MAX_TEXT_LENGTH:
        raise InvalidInputError(
            f"A search text has at most {MAX_TEXT_LENGTH} characters"
        )
    match_class = f"""CASE WHEN folded_lei = text THEN 0 WHEN folded_name = text THEN 1
        WHEN {_starts_with_pattern("folded_name")} THEN 2 ELSE 3 END"""
    matches = (
        _build_candidates(lenders, activity_df)
        .withColumn("asked", lit(query))
        .selectExpr("*", f"{_fold_case(strip('asked'))} AS text")
        .selectExpr("*", f"{_normalize_pattern('text')} AS pattern")
        .selectExpr("*", f"{_pattern_to_regex('pattern')} AS regex")
        .filter(
            f"{_contains_pattern('folded_lei')} OR {_contains_pattern('folded_name')}"
        )
        .selectExpr("*", f"{match_class} AS match_class")
    )
    top_matches_sql = f"SELECT * FROM {{matches}} ORDER BY {_RELEVANCE_ORDER} LIMIT {RESULTS_PER_SEARCH}"
    return lenders.sparkSession.sql(
        top_matches_sql, matches=matches.select(*_RESULT_COLUMNS)
    )


def _build_candidates(lenders: DataFrame, activity_df: DataFrame) -> DataFrame:
    return lenders.join(
        summarize(activity_df, ["lei"], ["application_volume"]), "lei"
    ).selectExpr(
        "lei",
        f"{plain_lender_label('lei', 'lender_name')} AS lender_label",
        "application_volume",
        f"{_fold_case('lei')} AS folded_lei",
        f"coalesce({_fold_case('lender_name')}, '') AS folded_name",
    )


def _fold_case(text: str) -> str:
    """Build SQL that lowercases characters one-to-one, regardless of their position in a word."""
    dotted_i_replaced = (
        f"replace({text}, '\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}', 'i')"
    )
    sigma_args = "'\N{GREEK SMALL LETTER FINAL SIGMA}', '\N{GREEK SMALL LETTER SIGMA}'"
    return f"replace(lower({dotted_i_replaced}), {sigma_args})"


def _normalize_pattern(text: str) -> str:
    """Build SQL that drops `%` from wildcard-only queries, which just require a minimum length."""
    return f"IF(translate({text}, '%_', '') = '', replace({text}, '%'), {text})"


def _exact_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    stack_expr = "stack(2, folded_lei, 0, folded_name, 1) AS (text, match_class)"
    unpivoted = candidates.selectExpr("*", stack_expr).select("text", *_RESULT_COLUMNS)
    top_candidates = top_per_group(
        unpivoted, ["text"], _RELEVANCE_ORDER, RESULTS_PER_SEARCH, "place"
    )
    return top_candidates.join(queries, "text", "left_semi").drop("place")


def _best_pattern_matches(patterns: DataFrame, candidates: DataFrame) -> DataFrame:
    has_literal_chars = "replace(pattern, '_') <> ''"
    matches = _indexed_matches(patterns.filter(has_literal_chars), candidates).union(
        _length_matches(patterns.filter(f"NOT {has_literal_chars}"), candidates)
    )
    return top_per_group(
        matches, ["pattern"], _RELEVANCE_ORDER, RESULTS_PER_SEARCH, "place"
    )


def _length_matches(patterns: DataFrame, candidates: DataFrame) -> DataFrame:
    lengths = ["length(folded_lei)", "length(folded_name)"]
    max_length = f"least(greatest({', '.join(lengths)}), {MAX_TEXT_LENGTH})"
    return (
        top_per_group(candidates, lengths, VOLUME_ORDER, RESULTS_PER_SEARCH, "place")
        .selectExpr("*", f"explode(sequence(0, {max_length})) AS width")
        # Safe to broadcast: there is at most one pattern per length.
        .join(
            patterns.selectExpr("pattern", "length(pattern) AS width").hint(
                "broadcast"
            ),
            "width",
        )
        .selectExpr("*", "IF(width <= length(folded_name), 2, 3) AS match_class")
        .select("pattern", *_RESULT_COLUMNS)
    )


def _indexed_matches(patterns: DataFrame, candidates: DataFrame) -> DataFrame:
    # An n-gram is at least as selective as its substrings, so use only each segment's longest ones.
    segments = patterns.selectExpr(
        "pattern", "explode(split(pattern, '[%_]')) AS source"
    )
    pattern_ngrams = checkpoint(_explode_ngrams(segments, longest_only=True))
    documents = spread(candidates, "lei").selectExpr(
        "lei", "concat(folded_lei, '%', folded_name) AS source"
    )
    size_bytes = measure_bytes(pattern_ngrams)
    lender_ngrams = lookup_join(
        _explode_ngrams(documents),
        pattern_ngrams,
        ["gram"],
        salt_by=["lei"],
        how="left_semi",
        table_bytes=size_bytes,
    )
    index = checkpoint(lender_ngrams).withColumn(
        "shard", expr(f"pmod(hash(lei), {_NUM_SHARDS})")
    )
    rarest_ngrams = _find_rarest_ngrams(pattern_ngrams, size_bytes, index).selectExpr(
        "*",
        f"{_pattern_to_regex('pattern')} AS regex",
        f"explode(sequence(0, {_NUM_SHARDS - 1})) AS shard",
    )
    return (
        index.join(
            rarest_ngrams.filter("bit_get(shards, shard) = 1"), ["gram", "shard"]
        )
        .join(candidates, "lei")
        .filter(
            f"{_contains_pattern('folded_lei')} OR {_contains_pattern('folded_name')}"
        )
        .selectExpr(
            "*", f"IF({_starts_with_pattern('folded_name')}, 2, 3) AS match_class"
        )
        .select("pattern", *_RESULT_COLUMNS)
    )


def _contains_pattern(text: str) -> str:
    return f"nvl2(regex, {text} RLIKE concat('(?s)^(?>.*?', regex), contains({text}, pattern))"


def _starts_with_pattern(text: str) -> str:
    return f"nvl2(regex, {text} RLIKE concat('(?s)^(?>', regex), startswith({text}, pattern))"


def _find_rarest_ngrams(
    pattern_ngrams: DataFrame, size_bytes: int, index: DataFrame
) -> DataFrame:
    """Return each pattern's rarest `gram` and its `shards` bitmask (null if no lender has it)."""
    ngram_stats = index.groupBy("gram").agg(
        expr("count(*) AS holders"), expr("bit_or(shiftleft(1L, shard)) AS shards")
    )
    return (
        lookup_join(
            pattern_ngrams,
            ngram_stats,
            ["gram"],
            salt_by=["pattern"],
            table_bytes=2 * size_bytes,
        )
        .groupBy("pattern")
        .agg(expr("min((coalesce(holders, 0L) AS holders, gram, shards)) AS rarest"))
        .select("pattern", "rarest.gram", "rarest.shards")
    )


def _explode_ngrams(df: DataFrame, longest_only: bool = False) -> DataFrame:
    """Explode each row's `source` into one row per distinct n-gram, in the `gram` column."""
    widths = (
        f"filter(array({literals(_NGRAM_LENGTHS)}), width -> width <= length(source))"
    )
    width = f"array_max({widths})" if longest_only else f"explode({widths})"
    return (
        df.selectExpr("*", f"{width} AS width")
        .selectExpr("*", "explode(sequence(1, length(source) - width + 1)) AS at")
        .selectExpr("*", "substr(source, at, width) AS gram")
        .filter("instr(source, gram) = at")
        .drop("source", "width", "at")
    )


def _pattern_to_regex(pattern: str) -> str:
    """Build SQL that converts a pattern to a regex suffix, or null if it has no wildcards.

    Each `%`-delimited segment is an atomic group that commits to its first match, which prevents
    catastrophic backtracking. The caller must open the first group.
    """
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    regex = f"concat(replace(replace({escaped}, '_', '.'), '%', ')(?>.*?'), ')')"
    return f"IF({pattern} RLIKE '[%_]', {regex}, NULL)"
