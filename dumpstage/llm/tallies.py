"""Corpus-wide sums for each block's keys, with the keys shuffled as packed arrays.

A block of a million tokens has about as many distinct n-grams. Joining them as rows would shuffle
several times the size of the corpus. Instead, a block sends each shard one request row with its
keys for that shard, and the shard replies with only the sums, in request order. Keys are distinct
within a block, so even the hottest key has just one entry per block. If that is still too many for
one task, blocks are pre-aggregated in groups (the ``party`` column), with one request per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpstage.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_list,
    decode_varints,
    encode_varints,
)

REQUEST_SCHEMA = "shard bigint, block bigint, keys binary, numbers binary"
# n_first counts the keys whose first sum is nonzero. Each key is counted in only one block's reply.
REPLY_SCHEMA = "shard bigint, block bigint, numbers binary, n_first bigint"


def _sort_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    return order, shards[order]


def _pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    packed, byte_offsets = encode_varints(rows.ravel())
    return to_binary_array(packed, byte_offsets[offsets * rows.shape[1]])


def _unpack_rows(packed: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    return decode_varints(b"".join(to_bytes_list(packed))).reshape(n_rows, -1)


def requests(
    block: int, keys: np.ndarray, value_columns: list[np.ndarray], n_shards: int
) -> pa.Table:
    """Pack a block's distinct 64-bit ``keys`` and their values into ``REQUEST_SCHEMA`` rows."""
    order, shards = _sort_by_shard(keys, n_shards)
    starts = np.flatnonzero(np.diff(shards.astype(np.int64), prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "shard": shards[starts].astype(np.int64),
            "block": np.full(len(starts), block),
            "keys": to_binary_array(keys[order], offsets * 8),
            "numbers": _pack_rows(
                np.column_stack([values[order] for values in value_columns]), offsets
            ),
        }
    )


class _ShardCounts:
    """Per-key sums of the requests sent to one shard by a set of blocks."""

    def __init__(self, request_table: pa.Table):
        self.asked = request_table.sort_by("block")
        keys = np.frombuffer(b"".join(to_bytes_list(self.asked["keys"])), np.uint64)
        self.codes, self.keys = pd.factorize(keys)
        value_columns = _unpack_rows(self.asked["numbers"], len(keys)).T
        sums = [np.bincount(self.codes, values) for values in value_columns]
        self.sums = np.column_stack(sums).astype(np.int64)

    def joint_request(self) -> pa.Table:
        """Combine the blocks' requests into one, using their group ID as the block ID."""
        return pa.table(
            {
                "shard": self.asked["shard"][:1],
                "block": self.asked["party"][:1],
                "keys": [self.keys.tobytes()],
                "numbers": _pack_rows(self.sums, np.array([0, len(self.keys)])),
            }
        )

    def replies(self, group_reply: pa.Table | None = None) -> pa.Table:
        """Build each block's reply from the local sums, or from ``group_reply`` if given."""
        # Codes are assigned in order of appearance, so a key is new where their running max rises.
        is_first = np.diff(np.maximum.accumulate(self.codes), prepend=-1)
        if group_reply is None:
            sums = self.sums[self.codes]
        else:
            sums = _unpack_rows(group_reply["numbers"], len(self.keys))[self.codes]
            is_first &= sums[:, 0]
            sums[:, 0] >>= 1
        offsets = lengths_to_offsets(
            pc.binary_length(self.asked["keys"]).to_numpy() // 8
        )
        n_first = np.add.reduceat(is_first * (sums[:, 0] > 0), offsets[:-1])
        sums[:, 0] = sums[:, 0] << 1 | is_first
        columns = (
            self.asked["shard"],
            self.asked["block"],
            _pack_rows(sums, offsets),
            n_first,
        )
        return pa.table([*columns], ["shard", "block", "numbers", "n_first"])


def replies(block_requests: DataFrame, n_groups: int = 1) -> DataFrame:
    """Sum all requests into ``REPLY_SCHEMA`` rows, pre-aggregating if ``n_groups`` exceeds 1."""
    if n_groups == 1:
        return block_requests.groupBy("shard").applyInArrow(
            lambda table: _ShardCounts(table).replies(), REPLY_SCHEMA
        )
    group_id = F.pmod(F.xxhash64("block"), F.lit(n_groups))
    grouped = block_requests.withColumn("party", group_id).groupBy("shard", "party")
    group_requests = grouped.applyInArrow(
        lambda table: _ShardCounts(table).joint_request(), REQUEST_SCHEMA
    )
    cogrouped = grouped.cogroup(replies(group_requests).groupBy("shard", "block"))
    return cogrouped.applyInArrow(
        lambda table, reply: _ShardCounts(table).replies(reply), REPLY_SCHEMA
    )


def totals(
    reply_table: pa.Table, keys: np.ndarray, n_value_columns: int, n_shards: int
) -> list[np.ndarray]:
    """Decode a block's replies into a per-key first-occurrence flag, followed by the per-key sums."""
    sums = np.zeros((len(keys), n_value_columns), np.int64)
    if len(keys):
        packed = reply_table.sort_by("shard")["numbers"]
        sums[_sort_by_shard(keys, n_shards)[0]] = _unpack_rows(packed, len(keys))
    return [(sums[:, 0] & 1).astype(bool), sums[:, 0] >> 1, *sums.T[1:]]
