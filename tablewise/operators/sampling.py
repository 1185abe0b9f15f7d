"""Deterministic random sampling that depends only on the rows and the seed, not on partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

_RANDOM_BITS = 53


def sample_rows(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int, replace: bool = False
) -> DataFrame:
    """Sample each row ``fraction`` times on average and return the sampled rows with a ``copies`` count.

    Without replacement, a row is sampled at most once; with replacement, its count is Poisson-distributed. Sampling
    is based on a hash of the row's ``key``, so task retries and reruns on another cluster select the same rows.
    """
    if fraction < 0 or (fraction > 1 and not replace):
        raise ValueError(
            f"Cannot draw a fraction of {fraction} {'with' if replace else 'without'} replacement."
        )
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), lit(replace), *key), 64 - _RANDOM_BITS
    )
    thresholds = _poisson_cdf(fraction) if replace and fraction else [1.0 - fraction]
    copies = when(col("_draw") < thresholds[0], 0)
    for copy_count, threshold in enumerate(thresholds[1:], start=1):
        copies = copies.when(col("_draw") < threshold, copy_count)
    sampled_df = df.withColumn("_draw", hash_bits / float(2**_RANDOM_BITS)).filter(
        col("_draw") >= thresholds[0]
    )
    return sampled_df.withColumn("copies", copies.otherwise(len(thresholds))).drop(
        "_draw"
    )


def _poisson_cdf(mean: float) -> list[float]:
    """Return P(X <= k) for k = 0, 1, ..., stopping once tail probabilities fall below the sampling precision."""
    cdf = [math.exp(-mean)]
    while True:
        k = len(cdf)
        probability = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if k > mean and probability < 2.0**-_RANDOM_BITS:
            return cdf
        cdf.append(cdf[-1] + probability)
