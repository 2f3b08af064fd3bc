"""Run multiple passes over a corpus that is shuffled only once.

Operators that process every shingle or every few bytes cannot afford a Spark row for each.
Instead, documents are partitioned into fixed-size shards. Each shard deduplicates its keys and
sends each receiver one *message*: a row whose binary columns are packed arrays. However frequent a
key is, its receiver gets it at most once per shard. Every pass reuses the same shuffle output,
which Spark recomputes deterministically if it is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from claimcast.llm.arrays import to_binary_array, to_byte_buffer, run_start_mask
from claimcast.llm.frames import salt_hot_ids, get_shuffle_partitions

SHARD_BYTES = 8 << 20
_MIN_SHARD_BYTES = 64 << 10
_ROW_BYTES = 64
_TASK_SOFT_LIMIT = 10_000
_MOST_DIRECT_RECEIVERS = 16_384

# Key frequencies are quantized to one byte on a log scale, with four levels per doubling.
_FREQUENCY_LEVELS = np.exp2(np.arange(256) / 4).astype(np.float32)
_KEY_COUNT_SCHEMA = "to int, sender int, fingerprint binary, times binary"
_FREQUENCY_LEVEL_SCHEMA = "to int, sender int, level binary"


class Shards:
    """Rows hash-partitioned by ``doc_id`` and ``text`` into evenly sized shards.

    Heavily duplicated rows are salted across all shards. Functions that run on a shard take the
    shard id as their first argument. Row order within a shard is not guaranteed.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int) -> None:
        total_bytes = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
        min_parallelism = min(
            get_shuffle_partitions(docs), total_bytes // _MIN_SHARD_BYTES
        )
        self.count = max(math.ceil(total_bytes / shard_bytes), min_parallelism)
        self.mean_bytes = total_bytes / self.count
        shard_id = pmod(xxhash64("doc_id", "copy", "text"), lit(self.count)).cast("int")
        sharded_docs = (
            salt_hot_ids(docs, "doc_id").withColumn("to", shard_id).drop("copy")
        )
        self._docs = group_by_receiver(sharded_docs, self.count)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each receiver's messages."""
        return group_by_receiver(messages, self.count).applyInArrow(
            lambda key, received: func(key[0].as_py(), received), schema
        )

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each shard's documents with its incoming messages and apply ``func``."""
        return self._docs.cogroup(group_by_receiver(messages, self.count)).applyInArrow(
            lambda key, docs, received: func(
                key[0].as_py(), docs.drop_columns("to"), received
            ),
            schema,
        )

    def census(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count well-mixed 64-bit keys across all shards, for :func:`lookup_key_frequencies`."""
        num_shards = self.count
        if num_shards > _MOST_DIRECT_RECEIVERS:
            return self._census_by_relays(extract_keys)

        def count_shard_keys(shard: tuple, docs: pa.Table) -> pa.Table:
            return _pack_key_counts(
                shard[0].as_py(),
                *np.unique(extract_keys(docs), return_counts=True),
                num_shards,
            )

        return self.receive(
            self._docs.applyInArrow(count_shard_keys, _KEY_COUNT_SCHEMA),
            _aggregate_key_counts,
            _FREQUENCY_LEVEL_SCHEMA,
        )

    def _census_by_relays(
        self, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Aggregate counts in two stages to avoid single-key messages with very many receivers.

        Shards form groups of about sqrt(shard count), each with that many relays. A relay
        pre-aggregates one range of its group's keys, forwards the counts, and routes the responses
        back to the shards.
        """
        group_size = math.isqrt(self.count - 1) + 1

        def send_to_relays(shard: tuple, docs: pa.Table) -> pa.Table:
            keys, counts = np.unique(extract_keys(docs), return_counts=True)
            relay_ids = shard[0].as_py() // group_size * group_size + assign_receivers(
                keys, group_size
            )
            return pack_messages(
                shard[0].as_py(), relay_ids, key=keys, times=counts.astype(np.uint32)
            )

        def combine_counts(relay: tuple, messages: pa.Table) -> pa.Table:
            keys, key_idx = np.unique(
                unpack_column(messages, "key", np.uint64), return_inverse=True
            )
            counts = np.bincount(key_idx, unpack_column(messages, "times", np.uint32))
            return _pack_key_counts(relay[0].as_py(), keys, counts, group_size**2)

        def route_responses(
            relay: tuple, messages: pa.Table, responses: pa.Table
        ) -> pa.Table:
            levels = _lookup_frequency_levels(
                unpack_column(messages, "key", np.uint64), responses
            )
            return pack_messages(
                relay[0].as_py(),
                unpack_senders(messages, "key", np.uint64),
                level=levels,
            )

        partial_counts = self._docs.applyInArrow(
            send_to_relays, message_schema("key", "times")
        )
        relays = group_by_receiver(partial_counts, self.count)
        responses = self.receive(
            relays.applyInArrow(combine_counts, _KEY_COUNT_SCHEMA),
            _aggregate_key_counts,
            _FREQUENCY_LEVEL_SCHEMA,
        )
        return relays.cogroup(group_by_receiver(responses, self.count)).applyInArrow(
            route_responses, _FREQUENCY_LEVEL_SCHEMA
        )


def group_by_receiver(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by the destination shard in their ``to`` column.

    Each shard gets its own task, up to the larger of 10,000 and the session's shuffle partitions.
    Beyond that, a task processes several shards sequentially.
    """
    num_partitions = min(num_shards, max(get_shuffle_partitions(df), _TASK_SOFT_LIMIT))
    # Re-alias the columns so Spark can disambiguate two cogroup sides with the same lineage.
    return df.toDF(*df.columns).repartitionById(num_partitions, "to").groupBy("to")


def message_schema(*columns: str) -> str:
    """Return the DDL schema for messages with the given payload columns."""
    return ", ".join(["to int", "sender int", *(f"{name} binary" for name in columns)])


def assign_receivers(keys: np.ndarray, receivers: int) -> np.ndarray:
    """Range-partition keys across receivers, so sorted keys map to sorted receiver ids."""
    return (((keys >> 32) * np.uint64(receivers)) >> 32).astype(np.int32)


def pack_messages(sender: int, to: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack records into one message per receiver in ``to``, preserving their order."""
    order = np.argsort(to, kind="stable")
    starts = np.flatnonzero(run_start_mask(to[order]))
    offsets = np.append(starts, len(to))
    header = {
        "to": to[order[starts]].astype(np.int32),
        "sender": np.full(len(starts), sender, np.int32),
    }
    return pa.table(
        header
        | {
            name: to_binary_array(values[order], offsets)
            for name, values in columns.items()
        }
    )


def unpack_column(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Unpack one payload column from all messages into a flat array."""
    return to_byte_buffer(messages[column])[0].view(dtype)


def unpack_senders(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return the sender of each record from :func:`unpack_column`."""
    record_counts = (
        np.diff(to_byte_buffer(messages[column])[1]) // np.dtype(dtype).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), record_counts)


def lookup_key_frequencies(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the approximate corpus-wide frequency of each key that a shard reported.

    A key gets the same value in every shard, and exactly 1 only if it occurs once. Other counts
    are rounded up by less than 20%. In rare cases, keys collide on both their receiver and their
    low 32 bits and are counted together.
    """
    return _FREQUENCY_LEVELS[_lookup_frequency_levels(keys, responses)]


def _lookup_frequency_levels(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return each key's level. Responses sorted by sender align with the sorted distinct keys."""
    levels = unpack_column(responses.sort_by("sender"), "level", np.uint8)
    return levels[np.unique(keys, return_inverse=True)[1]]


def _pack_key_counts(
    sender: int, keys: np.ndarray, times: np.ndarray, receivers: int
) -> pa.Table:
    times = np.minimum(times, np.iinfo(np.uint32).max).astype(np.uint32)
    receiver_ids = assign_receivers(keys, receivers)
    return pack_messages(
        sender, receiver_ids, fingerprint=keys.astype(np.uint32), times=times
    )


def _aggregate_key_counts(receiver: int, reports: pa.Table) -> pa.Table:
    _, key_idx = np.unique(
        unpack_column(reports, "fingerprint", np.uint32), return_inverse=True
    )
    totals = np.bincount(key_idx, unpack_column(reports, "times", np.uint32))
    levels = _FREQUENCY_LEVELS.searchsorted(totals).astype(np.uint8)
    return pack_messages(
        receiver, unpack_senders(reports, "times", np.uint32), level=levels[key_idx]
    )
