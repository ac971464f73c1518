"""Line filters applied before decoding: a repeatable hash sample and a substring filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlink.functions.sampling import hash_fraction_kept

DEFAULT_SEED = 1234


HASH = "hash"
BERNOULLI = "bernoulli"


def sample_to_limit(lines: DataFrame, limit: int | None, seed: int = DEFAULT_SEED,
                    method: str = HASH) -> DataFrame:
    """Keep about ``limit`` lines, each with probability ``min(1, limit / n)``. ``limit`` None or
    0 keeps everything; an empty input stays empty. Costs one count of the input.

    ``hash`` (default) decides by a hash of the seed and the line's text, so the sample does not
    depend on partitioning and identical lines are kept or dropped together. ``bernoulli`` draws
    with Spark's seeded sampler, which repeats only on the same partitioning."""
    if method not in (HASH, BERNOULLI):
        raise ValueError(f"unknown sampling method {method!r}")
    if not limit:
        return lines
    n = lines.count()
    if n == 0:
        return lines
    ratio = min(1.0, float(limit) / n)
    if method == BERNOULLI:
        return lines.sample(withReplacement=False, fraction=ratio, seed=seed)
    return lines.where(hash_fraction_kept(F.col("line"), seed, F.lit(ratio)))


def filter_contains(lines: DataFrame, text: str | None) -> DataFrame:
    """Keep raw lines that contain ``text`` as a case-sensitive substring. None keeps all."""
    if text is None:
        return lines
    return lines.where(F.col("line").contains(F.lit(text)))
