"""Deterministic train/test splits based on ids and a seed, independent of row order and partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import ceil_fraction, seeded_digest, seeded_uniform
from postsignal.operators.ranking import kth_smallest
from postsignal.settings import SplitSettings

# Each score below this cap gets its own histogram bucket. Ranking is needed only if the median reaches the cap.
HIGH_SCORE = 4_096

# For n uniform digests, the probability that any quantile deviates from its expected value by more than
# CUT_MARGIN / sqrt(n) is below 1e-13 (Dvoretzky-Kiefer-Wolfowitz inequality).
CUT_MARGIN = 4.0


def labelled(posts: DataFrame) -> DataFrame:
    """Keep posts with a valid training label: a non-negative score."""
    return posts.filter(F.col("ups") >= 0)


def hash_split(df: DataFrame, settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Add ``draw`` and ``is_test``. Assignments are stable as the table grows; the test fraction is approximate."""
    hashed_df = df.withColumn("draw", seeded_uniform(F.col("id"), settings.seed))
    return hashed_df.withColumn("is_test", F.col("draw") < settings.test_size)


def stratified_split(
    posts: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the labelled posts with ``stratum`` (1 above the median score, else 0) and ``is_test``.

    In a stratum of n posts, exactly the ``ceil(test_size * n)`` with the smallest digests are held out.
    Only the median and one cutoff per stratum are computed eagerly, in two scans of ``id`` and ``ups``.
    The result is a plain projection of ``posts``, with no sort or shuffle.
    """
    posts = labelled(posts)
    median, n, n_low = _lower_median_score(posts)
    if n == 0:
        return posts.withColumns({"stratum": F.lit(0), "is_test": F.lit(False)})
    posts = posts.withColumn("stratum", (F.col("ups") > median).cast("int"))
    min_stratum_size = min(n_low, n - n_low) or n
    sort_key = F.concat(seeded_digest(F.col("id"), settings.seed), "id")
    cutoffs = _find_test_cutoffs(
        posts,
        sort_key,
        settings.test_size,
        margin=CUT_MARGIN / math.sqrt(min_stratum_size),
    )
    return posts.withColumn("is_test", sort_key <= F.lit(cutoffs)[F.col("stratum")])


def _lower_median_score(posts: DataFrame) -> tuple[int, int, int]:
    """Return the lower median score, the total post count and the number of posts at or below that score.

    No score lies between the two middle values, so the lower median yields the same strata as the median.
    """
    histogram = sorted(
        posts.groupBy(F.least("ups", F.lit(HIGH_SCORE))).count().collect()
    )
    n, n_low = sum(count for _, count in histogram), 0
    for score, count in histogram:
        n_low += count
        if score == HIGH_SCORE:
            return kth_smallest(
                posts,
                [],
                F.col("ups"),
                lambda size: ceil_fraction(size, Fraction(1, 2)),
                "ups",
            ).first()
        if 2 * n_low >= n:
            return score, n, n_low
    return 0, 0, 0


def _find_test_cutoffs(
    posts: DataFrame, order: Column, share: float, margin: float
) -> list[str]:
    """Return the ``order`` value of the last test post in each stratum.

    Only digests within ``margin`` of ``share`` are ranked. The rest are clamped to the bounds of that range
    and pre-aggregated before the shuffle. If a cutoff falls on a bound, the search is retried over all digests.
    """
    lower = _digest_threshold(share - margin) if share > margin else ""
    upper = _digest_threshold(share + margin) if share + margin < 1 else "g"
    clamped = F.least(F.greatest(order, F.lit(lower)), F.lit(upper))
    cutoffs_df = kth_smallest(
        posts,
        ["stratum"],
        clamped,
        lambda n: ceil_fraction(n, Fraction(str(share))),
        "cut",
    )
    cutoffs = [row.cut for row in sorted(cutoffs_df.select("stratum", "cut").collect())]
    return (
        _find_test_cutoffs(posts, order, share, margin=1.0)
        if lower in cutoffs or upper in cutoffs
        else cutoffs
    )


def _digest_threshold(share: float) -> str:
    return f"{int(share * 16**12):012x}"
