"""Filter URLs by host reputation, estimated with empirical Bayes from pages labelled good or bad.

A host's bad-page rate has a beta prior centred on its registered domain's rate, the domain's on its public suffix's,
and the suffix's on the overall rate. Each level's prior strength is estimated from the variance between siblings.
Hosts with few labels are shrunk toward their parent's rate, while hosts with many stay close to their observed rate.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    domain_and_suffix,
    host_name,
    match_longest_rule,
    url_host,
    url_path,
)
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.lookup import Lookup

LEVELS = ("suffix", "domain", "name")

# Prior strength as a page pseudo-count: minimum, maximum, and the default when no two siblings have labels.
LEAST_STRENGTH = 1.0
MOST_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# Offsets from a density's mode, in units of its width: finely spaced near the mode and extending far into the tails.
QUADRATURE_GRID = np.sinh(np.linspace(-11, 11, 1201))
HOST_BYTES_PER_BATCH = 32 << 10


@dataclass(frozen=True)
class Level:
    """One level of the host hierarchy. ``evidence`` holds the page count ``n`` and bad-page count ``k`` per key."""

    evidence: DataFrame
    strength: float


@dataclass(frozen=True)
class HostReputation:
    overall_rate: float
    levels: dict[str, Level]
    public_suffixes: Collection[str]

    def posteriors(self, hosts: DataFrame) -> DataFrame:
        """Return posterior ``alpha`` and ``beta``, plus ``n_labelled``, for distinct host ``name``s, seen or unseen."""
        df = _with_domain_and_suffix(hosts, self.public_suffixes).withColumn(
            "rate", F.lit(self.overall_rate)
        )
        for key in LEVELS:
            level = self.levels[key]
            df = (
                Lookup(level.evidence, key)
                .attach(df.drop("n", "k"))
                .fillna(0, ["n", "k"])
            )
            concentration = F.col("n") + level.strength
            df = df.withColumn(
                "rate", (F.col("k") + level.strength * F.col("rate")) / concentration
            )
        alpha = (concentration * F.col("rate")).alias("alpha")
        beta = (concentration * (1 - F.col("rate"))).alias("beta")
        return df.select(
            "name", "domain", F.col("n").cast("bigint").alias("n_labelled"), alpha, beta
        )


def fit_host_reputation(
    labels: DataFrame, public_suffixes: Collection[str] = ()
) -> HostReputation:
    """Fit the model on ``url`` and ``is_bad``. Duplicate rows are counted; rows without a host or label are ignored.

    Pages from one host are not independent evidence about its domain. A child with ``n`` pages and prior strength
    ``s`` contributes an effective sample size of ``n (s + 1) / (n + s)`` to its parent, so no large host dominates.
    """
    host_labels = labels.select(
        host_name(url_host(F.col("url"))).alias("name"), F.col("is_bad").cast("boolean")
    )
    by_host = host_labels.filter(
        (F.col("name") != "") & F.col("is_bad").isNotNull()
    ).groupBy("name")
    counts = by_host.agg(
        F.count("*").cast("double").alias("n"),
        F.count_if("is_bad").cast("double").alias("k"),
    )
    df = _with_domain_and_suffix(counts, public_suffixes)
    levels = {}
    for depth, key in reversed(list(enumerate(LEVELS))):
        df = materialize(df, "reputation")
        parent_keys = LEVELS[:depth]
        levels[key] = level = Level(
            df.select(key, "n", "k"), _estimate_prior_strength(df, parent_keys)
        )
        page_weight = (level.strength + 1) / (F.col("n") + level.strength)
        df = df.groupBy(*parent_keys).agg(
            *(
                F.sum(page_weight * F.col(count_col)).alias(count_col)
                for count_col in "nk"
            )
        )
    n, k = df.fillna(0).first()
    return HostReputation((k + 0.5) / (n + 1), levels, public_suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Iterable[Rule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``host``, ``path``, the longest matching ``rule`` and a ``verdict`` for each ``page_id`` and ``url`` row.

    A matching rule takes precedence. Otherwise a page is blocked if its host's bad-page rate exceeds ``max_bad_rate``
    with posterior probability ``confidence``. The output also includes the posterior mean ``bad_rate``, the lower
    credible bound ``bad_rate_bound``, the ``domain`` and the host's labelled page count ``n_labelled``.

    Unseen hosts inherit the reputation of their nearest known ancestor. URLs that are null or lack "://" get an empty
    host and path, and the overall rate. Null ids, duplicate rows and URLs of any length are classified normally.
    Other columns are not read, and empty input returns no rows.
    """

    def add_rate_estimates(batches: Batches) -> Batches:
        for batch in split_batches(batches, HOST_BYTES_PER_BATCH):
            alpha = batch["alpha"].to_numpy()
            beta = batch["beta"].to_numpy()
            with_rate = batch.drop_columns(["alpha", "beta"]).append_column(
                "bad_rate", pa.array(alpha / (alpha + beta))
            )
            yield with_rate.append_column(
                "bad_rate_bound", pa.array(beta_quantile(alpha, beta, 1 - confidence))
            )

    url = F.col("url").cast("string")
    urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls = urls.withColumns(
        {
            "name": host_name(F.col("host")),
            "rule": match_longest_rule(urls["host"], urls["path"], rules),
        }
    )
    schema = "name string, domain string, n_labelled bigint, bad_rate double, bad_rate_bound double"
    hosts = materialize(
        map_batches(
            reputation.posteriors(urls.select("name").distinct()),
            add_rate_estimates,
            schema,
        ),
        "hosts",
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    verdict = F.coalesce("rule.verdict", reputation_verdict).alias("verdict")
    scored_urls = Lookup(hosts, "name").attach(urls)
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict,
        *hosts.columns[1:],
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute beta quantiles by integrating the log-odds density, which is smooth for all shape parameters."""
    alpha, beta = (np.maximum(shape, 1e-3)[:, None] for shape in (alpha, beta))
    log_odds = (
        np.log(alpha / beta)
        + np.minimum(np.sqrt(1 / alpha + 1 / beta), 1) * QUADRATURE_GRID
    )
    midpoints = (log_odds[:, 1:] + log_odds[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
        QUADRATURE_GRID
    )
    excess_mass = np.cumsum(mass, axis=1) - probability * mass.sum(
        axis=1, keepdims=True
    )
    cell = np.arange(len(mass)), np.argmax(excess_mass >= 0, axis=1)
    quantile_log_odds = (
        log_odds[:, 1:][cell] - np.diff(log_odds)[cell] * excess_mass[cell] / mass[cell]
    )
    return np.exp(-np.logaddexp(0, -quantile_log_odds))


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Collection[str]
) -> DataFrame:
    domain, suffix = domain_and_suffix(F.col("name"), public_suffixes)
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _estimate_prior_strength(
    child_counts: DataFrame, parent_keys: tuple[str, ...]
) -> float:
    """Estimate beta prior strength as the ratio of within-child to between-child variance.

    Uses the weighted method of moments (Kleinman, 1973). Weights saturate with page count, so a single large child
    cannot dominate the estimate.
    """
    n = F.col("n")
    rate = F.col("k") / n
    weight = n / (n + DEFAULT_STRENGTH)
    parent_stats = child_counts.groupBy(*parent_keys).agg(
        (F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight)).alias(
            "spread"
        ),
        (F.sum(weight) - F.sum(weight**2) / F.sum(weight)).alias("between_factor"),
        (F.sum(weight / n) - F.sum(weight**2 / n) / F.sum(weight)).alias(
            "within_factor"
        ),
        F.sum(weight * rate * (1 - rate)).alias("within"),
        F.sum(weight * (1 - 1 / n)).alias("within_weight"),
    )
    sums = parent_stats.drop(*parent_keys).groupBy().sum().fillna(0).first()
    sum_of_squares, between_factor, within_factor, within_var, within_weight = sums
    if min(between_factor, within_weight) < 1e-6:
        return DEFAULT_STRENGTH
    within_var /= within_weight
    between_var = (sum_of_squares - within_factor * within_var) / between_factor
    return (
        float(np.clip(within_var / between_var, LEAST_STRENGTH, MOST_STRENGTH))
        if between_var > 0
        else MOST_STRENGTH
    )
