import random

import pytest

from lateline.llm import queries
from lateline.llm.url_filter import candidate_rules, apply_url_rules
from lateline.sources.workspace import create_dataframe
from tests.llm.brute_force import get_url_verdict
from tests.llm.corpus import assert_columns_preserved, finely_cut, make_table
from tests.support import assert_same_rows, collect_rows, read_table_rows

# Synthetic URLs mapped to the rule that determines their verdict, or None if no rule matches.
EXPECTED_RULE_BY_URL = {
    "https://example.com/en/a": "example.com/en/",
    "https://WWW.Example.COM/en/a?x=/y#z": "www.example.com/en/",
    "https://a.www.example.com/en/": "www.example.com/en/",
    "https://wwww.example.com/en/": "example.com/en/",
    "https://badexample.com/en/": "com/",
    "https://example.com/EN/": "com/",
    "https://example.com/en": "com/",
    "ftp://net/es/\nx": "net/es/",
    "https://example.com": None,
    "https://example.com?q=/en/": None,
    "https://example.com:80/en/": None,
    "https://example.org/a.net/fr/": None,
    "https://a.org/?to=http://example.com/en/": None,
    "example.com/en/": None,
    "://": None,
    "": None,
    None: None,
}


def make_rules_df(spark, rules):
    records = [{"rule": rule, "verdict": verdict} for rule, verdict in rules]
    return create_dataframe(spark, records, {"rule": "string", "verdict": "string"})


def make_pages_df(spark, urls):
    return make_table(
        spark,
        "pages",
        [{"url": url} for url in urls],
        "host",
        "Verdict",
        "token",
        "regex",
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_url = "https://example.com/en/" + "ab/" * 50_000
    pages_df = make_pages_df(
        spark, [*EXPECTED_RULE_BY_URL, *EXPECTED_RULE_BY_URL, long_url]
    )

    verdicts = collect_rows(
        apply_url_rules(
            pages_df, make_rules_df(spark, queries.URL_RULES.items()), default="review"
        )
    )

    assert len(verdicts) == 2 * len(EXPECTED_RULE_BY_URL) + 1
    assert {row["url"]: row["rule"] for row in verdicts} == {
        **EXPECTED_RULE_BY_URL,
        long_url: "example.com/en/",
    }
    assert all(
        row["verdict"] == queries.URL_RULES.get(row["rule"], "review")
        for row in verdicts
    )
    assert_columns_preserved(verdicts)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def make_address(parts, max_parts):
        host, path = (
            rng.choices(parts, k=rng.randint(min_parts, max_parts))
            for min_parts in (1, 0)
        )
        return "/".join([".".join(host), *path])

    urls = [
        f"http://{make_address(['a', 'ab', 'B', 'b-a', 'é', 'a+(', '1', ''], 3)}"
        for _ in range(1500)
    ]
    rule_parts = ["a", "ab", "B", "a*", "*b", "é", "a+(", "b-a"]
    patterns = [
        make_address(rule_parts, 2) + rng.choice(["", "", "$"]) for _ in range(60)
    ]
    rules = [
        (pattern, rng.choice(["allow", "block"]))
        for pattern in [*patterns, *patterns[:9], "*/1*"]
    ]

    with finely_cut(spark):
        verdicts = collect_rows(
            apply_url_rules(
                make_pages_df(spark, urls),
                make_rules_df(spark, [*rules, (None, "block"), ("a", None)]),
            )
        )

    assert len(verdicts) == len(urls) and len({row["rule"] for row in verdicts}) > 20
    assert all(
        get_url_verdict(row["url"], rules).items() <= row.items() for row in verdicts
    )


def test_candidate_rules_are_indexed_by_rarest_token(spark):
    addresses_df = spark.range(200).selectExpr(
        "concat('site', id, '.example.com/en/') AS address"
    )
    rules_df = make_rules_df(
        spark, [(f"site{i}.example.com/en/", "block") for i in range(0, 400, 2)]
    )
    assert (
        sorted(
            row.address == row.rule
            for row in candidate_rules(addresses_df, rules_df).collect()
        )
        == [True] * 100
    )


@pytest.mark.parametrize(
    ("urls", "rules"), [([], [("com/", "block")]), (["http://a.com/"], [])]
)
def test_handles_empty_pages_or_rules(spark, urls, rules):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls), make_rules_df(spark, rules)
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["allow"] * len(urls)


def test_job_returns_verdict_for_every_page(spark, sample_dir):
    expected = [
        {
            "page_id": page["page_id"],
            **get_url_verdict(page["url"], queries.URL_RULES.items()),
        }
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
