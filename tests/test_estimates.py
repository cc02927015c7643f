"""Tests for approximate aggregations and numerical results against exact, brute-force references."""

import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pytest
import regex

from postsignal.operators.sketches import frequent_terms
from postsignal.operators.terms import CharTerms
from postsignal.queries import errors, estimates, terms
from postsignal.queries.inputs import read_cleaned_posts, read_raw_posts
from postsignal.queries.inputs_sql import (
    CLEANED_POSTS,
    CREATED_TIMESTAMP,
    EVALUABLE_PREDICTIONS,
    char_counts,
    word_counts,
)
from postsignal.session import session_defaults
from tests.compare import assert_matches_sql, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def residuals_by_run(tables_dir):
    predictions = run_sql(f"from {EVALUABLE_PREDICTIONS}", tables_dir).to_pandas()
    return {
        run: np.sort(residuals)
        for run, residuals in predictions.groupby("run_id").residual
    }


def assert_quantile_rank(values, estimate, level, tolerance):
    assert (values < estimate).mean() <= level + tolerance and (
        values > estimate
    ).mean() <= 1 - level + tolerance


def assert_frequent_item_counts(actual, tables_dir, support):
    exact = (
        run_sql(f"from {char_counts(CLEANED_POSTS)}", tables_dir)
        .to_pandas()
        .groupby("term")
        .occurrences.sum()
    )
    total = exact.sum()
    counts = {feature: count for feature, count, _ in actual}
    assert {row[2] for row in actual} == {total} and len(counts) == len(actual)
    assert (
        set(exact[exact >= support * total].index)
        <= set(counts)
        <= set(exact[exact >= support / 2 * total].index)
    )
    assert all(
        abs(exact[feature] - count) <= support / 2 * total
        for feature, count in counts.items()
    )


def test_approx_medians_are_within_rank_tolerance(spark, tables):
    posts = run_sql("from posts where ups is not null", tables).to_pandas()
    groups = {
        (key, name): ups
        for key in ("subreddit", "author")
        for name, ups in posts.groupby(key).ups
    }
    rows = estimates.approx_target_medians(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        assert (row.n, row.mean_ups) == pytest.approx(
            (len(groups[row[:2]]), groups[row[:2]].mean())
        )
        assert_quantile_rank(groups[row[:2]], row.median_ups, 0.5, 0.01)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, tables):
    runs = residuals_by_run(tables)
    rows = estimates.approx_error_quantiles(spark, tables).collect()
    assert sorted(row[:3] for row in rows) == [
        (run, p, len(runs[run])) for run in runs for p in (50, 90, 95, 99)
    ]
    for row in rows:
        assert_quantile_rank(
            np.abs(runs[row.run_id]), row.abs_error, row.percent / 100, 0.002
        )


def test_finds_all_frequent_char_ngrams(spark, tables):
    assert_frequent_item_counts(
        estimates.approx_top_char_ngrams(spark, tables).collect(), tables, 0.0002
    )


def test_sketch_retains_frequent_terms_after_many_evictions(spark, data_dir):
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        actual = frequent_terms(
            read_cleaned_posts(spark, data_dir), CharTerms(), share=0.001
        ).collect()
    assert_frequent_item_counts(actual, data_dir, 0.001)


def test_cardinalities_are_within_five_percent(spark, tables):
    expected_sql = f"""
        select if(grouping(subreddit), 'overall', 'subreddit'), if(grouping(subreddit), 'all', subreddit) as label,
            count(distinct id), count(distinct author),
            count(distinct term) filter (not contains(term, ' ')), count(distinct term) filter (contains(term, ' '))
        from posts left join {word_counts(CLEANED_POSTS)} using (id)
        group by rollup (subreddit) having label is not null"""
    expected = sorted(zip(*run_sql(expected_sql, tables).to_pydict().values()))
    actual = sorted(estimates.approx_feature_cardinality(spark, tables).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05) for row in expected
    ]


def test_residual_density_approximates_exact_kde(spark, tables):
    runs = {
        run: values
        for run, values in residuals_by_run(tables).items()
        if values[0] < values[-1]
    }
    curves = dict(
        list(
            errors.residual_density(spark, tables)
            .toPandas()
            .sort_values("point")
            .groupby("run_id")
        )
    )
    assert set(curves) == set(runs)
    for run, values in runs.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values[0], values[-1], 200)
        exact = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        assert curves[run].x.to_numpy() == pytest.approx(x)
        assert curves[run].bandwidth.to_numpy() == pytest.approx(bandwidth)
        assert curves[run].density.to_numpy() == pytest.approx(
            exact, rel=0.005, abs=1e-5 / bandwidth
        )


def test_qq_line_matches_least_squares_fit(spark, tables, either_size):
    runs = {
        run: values
        for run, values in residuals_by_run(tables).items()
        if len(values) >= 2
    }
    rows = errors.residual_qq_fit(spark, tables).collect()
    assert sorted(row.run_id for row in rows) == sorted(runs)
    for run, n, slope, intercept, r in rows:
        levels = [
            1 - 0.5 ** (1 / n),
            *((np.arange(2, n) - 0.3175) / (n + 0.365)),
            0.5 ** (1 / n),
        ]
        z_scores = [NormalDist().inv_cdf(level) for level in levels]
        assert (slope, intercept) == pytest.approx(
            np.polyfit(z_scores, runs[run], 1), rel=1e-9, abs=1e-9
        )
        assert r == (
            pytest.approx(np.corrcoef(z_scores, runs[run])[0, 1])
            if np.ptp(runs[run])
            else None
        )


def test_hashed_features_account_for_every_token(spark, tables):
    result_df = terms.preprocess_hashed_features(spark, tables)
    expected_sql = f"""select id, ups as label, created_utc, hour({CREATED_TIMESTAMP})::int as hour,
        dayofweek({CREATED_TIMESTAMP})::int + 1 as weekday from posts"""
    assert_matches_sql(
        result_df.select("id", "label", "created_utc", "hour", "weekday"),
        expected_sql,
        tables,
    )
    rows = result_df.collect()
    raw_bodies = dict(read_raw_posts(spark, tables).select("id", "body").collect())
    for kind, n_buckets in (("unigram", 2**15), ("bigram", 2**14)):
        doc_freq = Counter(bucket for row in rows for bucket in row[f"{kind}_slots"])
        assert 0 <= min(doc_freq) and n_buckets * 0.8 < max(doc_freq) < n_buckets
        for row in rows:
            body = raw_bodies[row.id] and re.sub(
                r"\s+", " ", re.sub(r"https?://\S+", " ", raw_bodies[row.id])
            )
            assert (row.body, row.length) == (body, None if body is None else len(body))
            words = regex.findall(r"[\p{L}\p{N}_]{2,}", (body or "").lower())
            ngrams, buckets = (
                words if kind == "unigram" else list(pairwise(words))
            ), row[f"{kind}_slots"]
            idf = np.log(
                [(len(rows) + 1) / (doc_freq[bucket] + 1) for bucket in buckets]
            )
            assert buckets == sorted(set(buckets)) and len(buckets) <= len(set(ngrams))
            assert (row[f"{kind}_weights"] / idf).sum() == pytest.approx(len(ngrams))
