"""Work on rows that share a bucket, many whole buckets at a time, and groups that grow by links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_bucket(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str, at_once: int) -> DataFrame:
    """``work`` applied to the rows in order of ``bucket`` and ``key``, each key once per bucket.

    Each call gets whole buckets, about ``at_once`` rows together unless one bucket has more.
    """

    def whole_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= at_once:
                ready = pd.concat(held, ignore_index=True).drop_duplicates(["bucket", "key"])
                done = int(np.searchsorted(ready["bucket"], ready["bucket"].iloc[-1]))  # the last bucket may go on
                held = [ready[done:]]
                if done:
                    yield work(ready[:done])
        if held:
            yield work(pd.concat(held, ignore_index=True).drop_duplicates(["bucket", "key"]))

    return rows.repartition("bucket").sortWithinPartitions("bucket", "key").mapInPandas(whole_buckets, schema)


def tile_pairs(bucket: str, key: str, tiles: Column) -> Column:
    """The buckets a row goes to when its own is cut into ``tiles``: one for each tile, to meet that tile's rows."""
    own = F.pmod(F.xxhash64(key), tiles)
    pair = lambda other: F.xxhash64(bucket, F.least(own, other), F.greatest(own, other))
    return F.when(tiles <= 1, F.array(F.xxhash64(bucket))).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), pair))


def merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after joining the groups of each a[i] and b[i]; a group is named after its smallest member."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return group
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]
