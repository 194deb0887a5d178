"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different labels that a model can tell apart.
MOST_LABELS = 1000


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer.

    A row is taken if the hash of its ``key`` lies below its label's share, so
    reruns agree and no label is sorted or gathered. Null labels are left out.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().limit(MOST_LABELS + 1).collect()
    if len(counts) > MOST_LABELS:
        raise ValueError(f"more than {MOST_LABELS} labels in {label}")
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[label], most / r["count"])])
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < shares[F.col(label)] * (1 << 20))
