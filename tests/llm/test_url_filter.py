"""URL rules and the boosted trees behind them. All URLs are made up for the tests."""

import random

import pytest

from dimwright.llm.queries import (
    URL_RULES,
    URL_VERDICTS_BY_RULE_SQL,
    classify_page_urls,
)
from dimwright.llm.url_filter import (
    UrlRule,
    UrlClassifier,
    classify_urls,
    label_by_host_words,
    with_matching_rule,
)
from tests.helpers import assert_matches_sql, to_multiset, create_df, get_executed_plan
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"

CASES = {
    "https://a.com/x": ("a.com", "/x", "com/", "allow"),
    "https://a.com": ("a.com", "", None, "block"),
    "http://Blog.EXAMPLE.com/en/1?q=/2#3": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/\n?u=http://a.com/": ("net", "/es/\n", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "block"),
    "http://a.com?x=/y": ("a.com", "", None, "block"),
    "http://a.com/" + "9" * 50_000: ("a.com", "/" + "9" * 50_000, "com/", "allow"),
    "a.com/x": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def test_longest_matching_rule_takes_precedence_with_model_as_fallback(spark):
    block_all_model = UrlClassifier.fit(
        create_df(
            spark, [("http://a.org/", True), (None, False), ("b", None)], LABELLED
        )
    )
    pages_df = with_conflicting_columns(
        create_df(
            spark, [*enumerate(CASES), (0, "https://a.com/x"), (None, None)], PAGES
        )
    )
    actual = to_multiset(
        classify_urls(pages_df, URL_RULES, block_all_model).drop("block_probability")
    )
    expected = [(page_id, *outcome) for page_id, outcome in enumerate(CASES.values())]
    assert sorted(actual.elements(), key=str) == sorted(
        [*expected, expected[0], (None, *CASES[None])], key=str
    )


def test_rule_verdicts_on_sample_pages_match_reference_sql(spark, data_dir):
    classified_df = classify_page_urls(spark, f"{data_dir}/sf0.01")
    assert_matches_sql(
        classified_df.where("rule IS NOT NULL"),
        f"{data_dir}/sf0.01",
        URL_VERDICTS_BY_RULE_SQL,
    )
    flagged_hosts = to_multiset(classified_df.where("block_probability >= 0.5"), "host")
    assert (
        any("casino" in host for (host,) in flagged_hosts)
        and flagged_hosts.total() < 0.2 * classified_df.count()
    )
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "UDF", "hashpartitioning")
    )


def test_rule_length_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        UrlRule("block", "org", "/abc"),
        UrlRule("allow", "x.org", "/a"),
        UrlRule("allow", "net"),
        UrlRule("block", "net"),
    ]
    pages_df = create_df(spark, [(1, "h://x.org/abc"), (2, "h://x.net/")], PAGES)
    assert to_multiset(with_matching_rule(pages_df, rules), "page_id", "verdict") == {
        (1, "allow"): 1,
        (2, "block"): 1,
    }
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")


def test_allows_all_urls_when_there_are_no_labels(spark):
    empty_df = create_df(spark, [], PAGES)
    model = UrlClassifier.fit(label_by_host_words(empty_df))
    assert classify_urls(empty_df, URL_RULES, model).isEmpty()
    assert (
        classify_urls(create_df(spark, [(1, "http://a.org/")], PAGES), [], model)
        .first()
        .verdict
        == "allow"
    )


def test_classifier_separates_held_out_spam_from_articles(spark):
    rng = random.Random(0)

    def generate_url(is_spam: bool) -> str:
        host = rng.choice(["news", "garden", "city-library"])
        path = f"story/{rng.randint(1, 999)}"
        query = ""
        match rng.randrange(3) if is_spam else None:
            case 0:
                host = f"{rng.getrandbits(48):x}"
            case 1:
                query = "?" + "&".join(f"{name}=1" for name in "abcde")
            case 2:
                path = "a/b/c/d/e/f"
        return f"https://{host}.{rng.choice(['example', 'test'])}/{path}{query}"

    labelled_urls = [
        (generate_url(index % 3 == 0), index % 3 == 0) for index in range(900)
    ]
    model = UrlClassifier.fit(
        create_df(spark, labelled_urls[:600], LABELLED), trees=3, max_training_urls=500
    )
    scored_rows = model.score(
        create_df(spark, labelled_urls[600:], LABELLED), "blocked"
    ).collect()
    assert len(model.trees) == 3
    assert (
        sum(row.blocked == (row.block_probability >= 0.5) for row in scored_rows)
        >= 0.97 * 300
    )
    edge_case_rows = model.score(
        create_df(spark, enumerate(CASES), PAGES), "page_id"
    ).collect()
    assert all(0 < row.block_probability < 1 for row in edge_case_rows)
