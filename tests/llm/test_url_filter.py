"""Tests for URL rule matching, precedence and propagation to aliases. All URLs are synthetic."""

import pytest

from lienhouse.errors import InvalidInputError
from lienhouse.llm import queries
from lienhouse.llm.url_filter import extract_alias_links, judge_urls
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import with_columns, write_corpus
from tests.support import collect_tuples

RULES_SCHEMA = "action string, host string, path string"
LINKS_SCHEMA = "url string, target string"

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    ("http://a.org/x", "a.org", "/x", "org/", "allow"),
    (
        "https://WWW.Example.ORG/es/1?q=/",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://a.com?x=/de/", "a.com", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("http://a.com/de", "a.com", "/de", None, "allow"),
    (
        "ftp://É.A.com/de/\nx://b.org/",
        "É.a.com",
        "/de/\nx://b.org/",
        "com/de/",
        "block",
    ),
    (
        "://" + "a." * 20_000 + "com/fr/",
        "a." * 20_000 + "com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("file:///de/", "", "/de/", None, "allow"),
    ("a.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_applies_and_propagates_via_canonical_link(
    spark, tmp_path
):
    pages = [{"page_id": i, "url": case[0]} for i, case in enumerate(CASES)]
    link = '<link rel="canonical" href="//shop.com/de/1">'
    pages += [
        {"page_id": 98, "html": link},
        {"page_id": 99, "url": "http://m.net/", "html": link},
    ]
    assert collect_tuples(
        queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    ) == [
        *((i, *case[1:], None) for i, case in enumerate(CASES)),
        (98, "", "", None, "allow", None),
        (99, "m.net", "/", None, "block", "com/de/"),
    ]


def test_extracts_alias_links_only_from_valid_tags(spark):
    targets_by_html = {
        "<LINK href='/b?x=1&amp;y=2' REL=canonical>": "http://s.net/b?x=1&y=2",
        '<link title="a>b" rel="alternate canonical"\nhref="../c"/>': "http://s.net/c",
        '<meta http-equiv="Refresh" content="0; URL=\'https://t.net/\'">': "https://t.net/",
        "<p>" * 200_000
        + '<meta content="5;url=d" http-equiv=refresh>': "http://s.net/dir/d",
    }
    ignored_html = [
        None,
        "",
        '<!-- <link rel="canonical" href="/x"> -->',
        "<script>'<link rel=canonical href=/x>'</script>",
        '<link rel="stylesheet" href="/x"><a rel="canonical" href="/x">',
        '<link rel="canonical" data-href="/x"><meta http-equiv="refresh" content="30">',
        '<link rel="canonical" href="http://[broken/">',
        "<link " * 50_000,
    ]
    rows = [("http://s.net/dir/a", html) for html in [*targets_by_html, *ignored_html]]
    links_df = extract_alias_links(
        create_small_dataframe(spark, rows, "url string, html string")
    )
    assert collect_tuples(links_df, "target") == sorted(
        (target,) for target in targets_by_html.values()
    )


def test_block_propagates_through_chains_cycles_and_hubs_unless_alias_is_allowed(
    spark, as_if_large
):
    rules = [("block", "BAD.net", None), ("allow", "good.net", "/")]
    rules += [
        ("block", "tie.net", "/"),
        ("allow", "tie.net", "/"),
        ("allow", "tie.net", "/"),
    ]
    links = [(f"x.net/{i}", f"x.net/{i + 1}") for i in range(6)] + [
        ("bad.net/z", "x.net/6")
    ]
    links += [("x.net/3", "x.net/0"), ("x.net/3", "x.net/3"), ("y.net/a", "y.net/b")]
    links += [(f"hub.net/{i}", "x.net/0") for i in range(40)]
    links += [
        ("both.net/", "bad.net/1"),
        ("both.net/", "good.net/1"),
        ("both.net/", "good.net/1"),
    ]
    expected = [
        ("https://X.net/0#part", None, "bad.net", "block"),
        *[("https://hub.net/7", None, "bad.net", "block")] * 30,
        ("https://x.net/0?other", None, None, "allow"),
        ("https://y.net/a", None, None, "allow"),
        ("https://both.net/", None, "good.net/", "allow"),
        ("https://bad.net/1", "bad.net", None, "block"),
        ("https://good.net/1", "good.net/", None, "allow"),
        ("https://tie.net/", "tie.net/", None, "allow"),
    ]
    pages_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "url string"
    )
    verdicts_df = judge_urls(
        with_columns(pages_df, ["address", "row", "action", "verdict"]),
        create_small_dataframe(spark, rules, RULES_SCHEMA),
        create_small_dataframe(
            spark, [(f"http://{a}", f"http://{b}") for a, b in links], LINKS_SCHEMA
        ),
    )
    actual = collect_tuples(
        verdicts_df, "url", "rule", "alias_rule", "verdict", "address", "row", "action"
    )
    assert actual == sorted((*row, "address", "row", "action") for row in expected)


def test_skewed_host_matches_brute_force_longest_prefix_lookup(spark):
    actions = {f"/é{i}": "block" if i % 2 else "allow" for i in range(0, 90_000, 3)}
    paths = [f"/é{i}" for i in range(0, 210_000, 7)]
    expected = []
    for path in paths:
        prefixes = (path[:length] for length in range(len(path), 0, -1))
        prefix = next(filter(actions.__contains__, prefixes), None)
        expected.append(
            (path, prefix and f"big.net{prefix}", actions.get(prefix, "allow"))
        )

    verdicts_df = judge_urls(
        create_small_dataframe(
            spark, [(f"http://www.big.net{path}",) for path in paths], "url string"
        ),
        create_small_dataframe(
            spark,
            [(action, "big.net", path) for path, action in actions.items()],
            RULES_SCHEMA,
        ),
        create_small_dataframe(spark, [], LINKS_SCHEMA),
    )
    assert collect_tuples(verdicts_df, "path", "rule", "verdict") == sorted(expected)


def test_rejects_invalid_rules(spark):
    rules_df = create_small_dataframe(
        spark,
        [("deny", "a", "/"), ("block", None, "/"), (None, "a", "/")],
        RULES_SCHEMA,
    )
    with pytest.raises(InvalidInputError, match="3 rules"):
        judge_urls(
            create_small_dataframe(spark, [], "url string"),
            rules_df,
            create_small_dataframe(spark, [], LINKS_SCHEMA),
        )
