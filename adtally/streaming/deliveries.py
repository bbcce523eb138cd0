"""First deliveries of topic records, told from later copies by ranges of offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adtally.operators.topics import RECORD_KEY

#: Offsets of a topic partition whose ranges are kept together.  A busy partition is spread over many such blocks.
BLOCK = 100_000
COLUMNS = [*RECORD_KEY, "key", "value", "timestamp"]


def _keep_new():
    """The state function, built here so that it reaches executors that lack this package."""
    def merged(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted ranges with more offsets, as ranges that neither touch nor overlap; ends are exclusive."""
        starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        first = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
        return starts[first], ends[np.append(first[1:], True)[:len(starts)]]

    def keep(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = [np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], []))]
        for frame in frames:
            frame = frame.drop_duplicates("offset")
            offsets = frame["offset"].to_numpy()
            at = np.searchsorted(starts, offsets, side="right") - 1
            new = (at < 0) | (offsets >= ends[at]) if len(starts) else np.ones(len(offsets), dtype=bool)
            starts, ends = merged(starts, ends, offsets[new])
            yield frame.loc[new, COLUMNS]
        state.update((starts.tolist(), ends.tolist()))
    return keep


def first_deliveries(records: DataFrame) -> DataFrame:
    """A record stream without redelivered copies: one row per (topic, partition, offset).

    State keeps the offsets seen as ranges, so it grows with the gaps between them, not with the records, and a record
    that arrives late for the first time is kept however old it is.
    """
    blocks = (records.select(*COLUMNS, F.floor(F.col("offset") / BLOCK).alias("block"))
              .groupBy("topic", "partition", "block"))
    return blocks.applyInPandasWithState(
        _keep_new(), "topic string, partition int, offset long, key string, value string, timestamp timestamp",
        "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
