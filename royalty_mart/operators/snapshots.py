"""Latest-version selection over snapshot tables.

Work, holder and cross-reference tables repeat an entity once per snapshot
(distribution or version number). Two rules pick the current rows; both keep
ties at the top version, but they treat NULLs oppositely:

* ``drop_superseded`` keeps a row unless a row of the same key has a strictly
  higher version. NULL keys and NULL versions are always kept and never hide
  anything.
* ``latest_snapshot`` keeps only rows whose version equals the highest
  version of their key. NULL keys and NULL versions are dropped.

Both are written as a per-key ``max`` aggregate joined back to the rows, not
as a window: the aggregate is combined map-side, so a key holding a third of
all rows never lands in one task, and the join back is either a broadcast of
the (one row per key) maxima or a sort-merge join whose hot partitions AQE
splits. ``row_number`` is never used, since it would break ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX = "__max_version"


def _key_maxima(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    cond = F.col(version).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.max(version).alias(_MAX))


def drop_superseded(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows of ``df`` that no row of the same key beats with a higher ``version``."""
    keys = list(keys)
    maxima = _key_maxima(df, keys, version)
    joined = df.join(maxima, on=keys, how="left")
    keep = F.col(_MAX).isNull() | F.col(version).isNull() | (F.col(version) == F.col(_MAX))
    return joined.where(keep).select(*df.columns)


def latest_snapshot(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows of ``df`` at the highest non-NULL ``version`` of their (non-NULL) key."""
    keys = list(keys)
    maxima = _key_maxima(df, keys, version).withColumnRenamed(_MAX, version)
    return df.join(maxima, on=keys + [version], how="inner").select(*df.columns)
