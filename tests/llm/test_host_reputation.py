import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from postsignal.llm.host_reputation import (
    beta_quantile,
    fit_host_reputation,
    classify_urls,
)
from postsignal.llm.queries import URL_RULES, url_verdicts
from postsignal.llm.queries_sql import URL_PARTS_AND_RULES
from postsignal.llm.tables import read_corpus_table
from postsignal.llm.urls import Rule, domain_and_suffix, host_name
from tests.compare import assert_same_rows
from tests.llm.made_up import table

# All hosts and URLs in this file are synthetic.
OUTCOMES_SCHEMA = "url string, is_bad boolean"


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return table(
        spark,
        [*rows, (None, True), ("no scheme", True), ("http://a.test/", None)],
        OUTCOMES_SCHEMA,
    )


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id bigint, url string")


def assert_url_parts_match_sql(classified_df, pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.select("page_id", "url").toArrow())
        expected = connection.sql(URL_PARTS_AND_RULES).fetchall()
    assert_same_rows(classified_df.select("page_id", "host", "path", "rule"), expected)


@pytest.mark.parametrize("share", [0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_form_and_empirical_quantiles(share):
    shapes = np.array([0.05, 0.5, 3, 1e4])
    ones = np.ones(4)
    assert beta_quantile(shapes, ones, share) == pytest.approx(
        share ** (1 / shapes), abs=1e-3
    )
    assert beta_quantile(ones, shapes, share) == pytest.approx(
        1 - (1 - share) ** (1 / shapes), abs=1e-3
    )
    alpha = np.array([0.3, 7, 2e8])
    beta = np.array([0.4, 20, 9e8])
    empirical_quantiles = np.quantile(
        np.random.default_rng(0).beta(alpha, beta, (400_000, 3)), share, axis=0
    )
    assert beta_quantile(alpha, beta, share) == pytest.approx(
        empirical_quantiles, abs=5e-3
    )


def test_registered_domains_and_suffixes(spark):
    expected = {
        "me:pw@www.shop.test.:8080": ("shop.test", "test"),
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "www.otter.pages.test": ("otter.pages.test", "pages.test"),
        "192.0.2.1:80": ("192.0.2.1", "#address"),
        "[2001:db8::1]": ("[2001:db8::1]", "#address"),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = spark.createDataFrame([(host,) for host in expected], "host string")
    domains_df = hosts_df.select(
        *domain_and_suffix(host_name(F.col("host")), ["pages.test"])
    )
    assert domains_df.collect() == list(expected.values())


def test_recovers_prior_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(1)
    domain_rates = np.repeat(rng.beta(2, 6, 60), 25)
    host_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    n_pages = rng.integers(2, 30, 1500)
    hosts = [f"h{host}.d{host // 25}.test" for host in range(1500)]
    n_bad = rng.binomial(n_pages, host_rates)
    reputation = fit_host_reputation(
        make_outcomes_df(spark, dict(zip(hosts, zip(n_bad.tolist(), n_pages.tolist()))))
    )
    assert reputation.levels["name"].strength == pytest.approx(20, rel=0.25)
    empirical_strength = (domain_rates * (1 - domain_rates)).mean() / domain_rates.var(
        ddof=1
    )
    assert reputation.levels["domain"].strength == pytest.approx(
        empirical_strength, rel=0.15
    )
    actual = sorted(
        classify_urls(
            make_pages_df(spark, [f"http://{host}" for host in hosts]), reputation
        ).collect()
    )
    estimates, lower_bounds = np.array(
        [(row.bad_rate, row.bad_rate_bound) for row in actual]
    ).T
    assert (
        np.square(estimates - host_rates).mean()
        < 0.5 * np.square(n_bad / n_pages - host_rates).mean()
    )
    assert (host_rates > lower_bounds).mean() == pytest.approx(0.95, abs=0.03)


def test_hosts_use_domain_prior_and_rules_take_precedence(spark):
    counts = {
        f"h{host}.good{domain}.test": (host % 4, 20)
        for host in range(5)
        for domain in range(6)
    }
    counts |= {f"h{host}.spam.test": (20 - host, 20) for host in range(5)}
    counts |= {"unlucky.good0.test": (1, 1), "giant.good1.test": (450, 500)}
    expected = {
        "http://new.spam.test/": "block",
        "http://user@H1.SPAM.test:80/": "block",
        "http://h1.spam.test/fine/page": "allow",
        "http://unlucky.good0.test/": "allow",
        "http://giant.good1.test/": "block",
        "http://new.good1.test/": "allow",
        "http://new.elsewhere.invalid/": "allow",
        "http://h0.good2.test/tie": "block",
    }
    rules = [
        Rule("allow", "spam.test", "/fine/"),
        *(Rule(kind, "good2.test", "/tie") for kind in ("allow", "block")),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, expected),
        fit_host_reputation(make_outcomes_df(spark, counts)),
        rules,
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == list(
        expected.values()
    )


def test_edge_case_urls_without_labels(spark, either_size):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://NET/",
        "http://a.net",
        "http://a.net?x=/",
        "http://internet/",
    ]
    urls += [
        "x://A.Example.NET/en/É#/de/",
        "http://example.net/EN/",
        "http://É.org/fr/\n?u=http://b.net/",
    ]
    urls += ["http://a.net:80/", "http://example.com/de/" + "long/" * 100_000]
    pages_df = make_pages_df(spark, urls)
    reputation = fit_host_reputation(table(spark, [], OUTCOMES_SCHEMA))
    classified_df = classify_urls(pages_df, reputation, URL_RULES)
    assert_url_parts_match_sql(classified_df, pages_df)
    assert sorted(
        row.page_id for row in classified_df.filter("verdict = 'block'").collect()
    ) == [4, 9, 12]
    duplicates_df = table(
        spark, [(None, "http://a.net/")] * 2, "page_id bigint, url string"
    )
    assert [row[:5] for row in classify_urls(duplicates_df, reputation).collect()] == [
        (None, "a.net", "/", None, "allow")
    ] * 2
    assert classify_urls(pages_df.limit(0), reputation).collect() == []


def test_corpus_urls_match_sql(spark, data_dir):
    assert_url_parts_match_sql(
        url_verdicts(spark, data_dir), read_corpus_table(spark, data_dir, "pages")
    )
