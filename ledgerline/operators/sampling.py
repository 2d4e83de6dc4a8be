"""Reproducible Bernoulli sampling within strata."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: Column, fractions: float | dict[str, float],
                      seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` is one probability for every stratum or a map from stratum
    to probability (strata not in the map are not sampled).  Identical
    copies are separate rows.  The same seed on the same input files gives
    the same rows however the files are split into tasks: a row's number is
    hashed from the seed, its file's name and its place there.  ``df`` must
    come from files by filters and projections only.
    """
    if isinstance(fractions, dict):
        lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in fractions.items()))
        p = F.coalesce(lookup[stratum], F.lit(0.0))
    else:
        p = F.lit(float(fractions))
    place = (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return df.withColumn("stratum", stratum).filter(drawn < p)
