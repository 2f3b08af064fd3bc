"""Pack documents into training sequences, each with a target mixture of sources."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from claimcast.llm.arrays import (
    to_binary_array,
    iter_block_ranges,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from claimcast.llm.frames import (
    attach_by_row_address,
    typed_literal,
    salt_hot_ids,
    get_shuffle_partitions,
    text_or_empty,
    with_row_address,
)
from claimcast.llm.mixture import WeightedRoundRobin
from claimcast.llm.shards import group_by_receiver
from claimcast.llm.token_ids import build_text_encoder
from claimcast.llm.word_cache import iter_text_blocks
from claimcast.sources.workspace import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)
_DRAWS = 1 << 32
# Documents sorted per task: about 8 MB, excluding token ids.
_SHARD_DOCS = 100_000
# Input partitions above this share of the corpus are repartitioned to avoid a straggler task.
_SKEWED_PARTITION_SHARE = 0.2


def pack_mixture(
    docs: DataFrame,
    tokenizer: str | Path,
    window: int = 1024,
    end_id: int = 0,
    shares: Mapping[str, float] | None = None,
    min_share: float = 0.01,
    shard_tokens: int = 4 << 20,
) -> DataFrame:
    """Split documents into pieces that fill every sequence with the target share of each source.

    Each source's documents are queued in a pseudo-random order independent of partitioning, and
    :class:`WeightedRoundRobin` schedules the queues. Every sequence but the last is full, and every
    token is used once: an exhausted source's share is redistributed proportionally. Texts are
    tokenized once. Their lengths are shuffled into balanced shards that each hold a range of every
    queue, while token ids are split in their existing partitions. Token ids are shuffled only for
    rows with tied sort keys, such as duplicates, and for partitions with over 20% of all tokens.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed.
    Null ids are passed through, and duplicate rows are packed separately. When more than 100 rows
    share an id, their queue positions also depend on their input positions. Empty input yields no
    pieces.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``. Other columns are ignored.
        tokenizer: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        window: Sequence length in tokens.
        end_id: Token id appended to each document.
        shares: Target share by source. Unlisted and null sources form one queue that gets the
            remaining share. Defaults to each source's share of the corpus.
        min_share: Minimum corpus share for a dedicated queue when ``shares`` is not given.
        shard_tokens: Number of tokens a task splits at a time. Does not affect the result.

    Returns:
        One row per piece, with ``doc_id``, ``source`` and ``doc_tokens``; ``start`` and ``length``
        within the document; ``sequence_id`` and ``offset``; and ``ids`` as little-endian
        unsigned 32-bit integers.
    """
    if window < 1 or not 0 < min_share <= 1:
        raise ValueError("window must be positive, and min_share above 0 and at most 1")
    if shares and (min(shares.values()) <= 0 or sum(shares.values()) > 1 + 1e-9):
        raise ValueError("shares must be positive and add up to at most 1")
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = np.min_scalar_type(max_token_id)
    encoded = materialize(
        _tokenize_documents(docs, tokenizer_json, end_id, token_dtype)
    )
    lengths = materialize(with_row_address(encoded).drop("ids"))
    n_docs = lengths.count()
    if not n_docs:
        return docs.sparkSession.createDataFrame([], from_arrow_schema(_PIECE_SCHEMA))

    sources, queue_tokens = _plan_source_queues(lengths, shares, min_share)
    weights = (
        [*map(shares.get, sources), max(1 - sum(shares.values()), 0)]
        if shares
        else queue_tokens
    )
    schedule = WeightedRoundRobin(
        queue_tokens, weights if any(weights) else [1], window
    )

    queue_offsets = materialize(
        _assign_queue_offsets(lengths, sources, math.ceil(n_docs / _SHARD_DOCS))
    )
    queued_docs = attach_by_row_address(encoded, queue_offsets)
    needs_shuffle = col("tied") | col("part").isin(
        _find_skewed_partitions(lengths, sum(queue_tokens))
    )
    if not queue_offsets.where(needs_shuffle).isEmpty():
        min_parallelism = min(
            get_shuffle_partitions(docs), sum(queue_tokens) // (16 * window)
        )
        n_shards = max(math.ceil(sum(queue_tokens) / shard_tokens), min_parallelism, 1)
        queued_docs = queued_docs.where(~needs_shuffle).unionByName(
            _repartition_documents(queued_docs.where(needs_shuffle), n_shards)
        )

    def split_batches(batches):
        for batch in batches:
            for start, end in iter_block_ranges(
                lengths_to_offsets(batch["doc_tokens"].to_numpy()), shard_tokens
            ):
                yield from _split_shard_into_pieces(
                    batch[start:end], schedule, token_dtype
                )

    return queued_docs.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_mixture` into one row per sequence.

    Returns:
        ``sequence_id``, its ``ids`` padded to ``window``, and the ``piece_lengths`` in order, from
        which a trainer builds the attention mask.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    def tokenize(batches):
        encode = build_text_encoder(tokenizer_json)
        for block in iter_text_blocks(batches):
            token_lists = encode(block["text"])
            lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            yield (
                block.drop_columns("text")
                .append_column("doc_tokens", pa.array(lengths + 1))
                .append_column(
                    "ids",
                    to_binary_array(
                        ids.astype(token_dtype), lengths_to_offsets(lengths + 1)
                    ),
                )
            )

    rows = salt_hot_ids(docs.select("doc_id", "source", "text"), "doc_id").select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        pmod(xxhash64("doc_id", "copy", text_or_empty()), lit(_DRAWS)).alias("draw"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = "doc_id long, source string, draw long, doc_tokens long, ids binary"
    return rows.mapInArrow(tokenize, schema)


def _plan_source_queues(
    lengths: DataFrame, shares: Mapping[str, float] | None, min_share: float
) -> tuple[list[str], list[int]]:
    """Return the sources with dedicated queues and each queue's token count, shared queue last."""
    source_sizes = materialize(
        lengths.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    total = source_sizes.agg(F.sum("tokens")).first()[0] or 0
    is_dedicated = (
        col("source").isin(*shares) if shares else col("tokens") >= min_share * total
    )
    queue_tokens = dict(
        sorted(source_sizes.where(is_dedicated & col("source").isNotNull()).collect())
    )
    return list(queue_tokens), [
        *queue_tokens.values(),
        total - sum(queue_tokens.values()),
    ]


def _assign_queue_offsets(
    lengths: DataFrame, sources: list[str], n_shards: int
) -> DataFrame:
    """Assign each document a ``queue`` and the queue offset of its ``first`` token.

    Documents with the same queue, draw and id are marked ``tied`` and share the first one's offset.
    """
    source_index = (
        array_position(typed_literal(sources, "array<string>"), col("source")) - 1
    )
    queued = lengths.withColumns(
        {
            "queue": when(source_index >= 0, source_index).otherwise(len(sources)),
            "to": floor(col("draw") / _DRAWS * n_shards).cast("int"),
        }
    ).drop("source")
    # In each shard, a leading sentinel row per queue carries its token count from earlier shards.
    base_offset = F.sum("tokens").over(Window.partitionBy("queue").orderBy("to")) - col(
        "tokens"
    )
    sentinels = (
        queued.groupBy("queue", "to")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select("queue", "to", lit(-1).alias("draw"), base_offset.alias("doc_tokens"))
    )
    by_shard = group_by_receiver(
        queued.unionByName(sentinels, allowMissingColumns=True), n_shards
    )
    schema = "part int, row long, queue long, first long, tied boolean"
    return by_shard.applyInArrow(_assign_shard_offsets, schema).dropna(subset="row")


def _assign_shard_offsets(docs: pa.Table) -> pa.Table:
    sort_keys = ("queue", "draw", "doc_id")
    docs = docs.sort_by([(name, "ascending") for name in sort_keys])
    queues = docs["queue"].to_numpy()
    offsets = lengths_to_offsets(docs["doc_tokens"].to_numpy())[:-1]
    doc_starts = offsets - offsets[queues.searchsorted(queues)]

    # Compare ranks rather than raw ids so that two nulls are equal.
    ranks = [pc.rank(docs[name], tiebreaker="dense").to_numpy() for name in sort_keys]
    is_group_start = np.any([run_start_mask(rank) for rank in ranks], axis=0)
    group_ids = np.cumsum(is_group_start) - 1
    return (
        docs.select(["part", "row", "queue"])
        .append_column("first", pa.array(doc_starts[is_group_start][group_ids]))
        .append_column("tied", pa.array(np.bincount(group_ids)[group_ids] > 1))
    )


def _find_skewed_partitions(lengths: DataFrame, total: int) -> list[int]:
    sizes = lengths.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    return [
        row.part
        for row in sizes.where(
            col("tokens") > _SKEWED_PARTITION_SHARE * total
        ).collect()
    ]


def _repartition_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Repartition documents into balanced shards and break offset ties by source and token ids."""
    tie_window = (
        Window.partitionBy("queue", "first")
        .orderBy(asc_nulls_last("source"), "ids")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tie_offset = F.sum("doc_tokens").over(tie_window) - col("doc_tokens")
    return docs.repartition(n_shards, "queue", "first").withColumn(
        "first", col("first") + tie_offset
    )


def _split_shard_into_pieces(
    docs: pa.RecordBatch, schedule: WeightedRoundRobin, token_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    docs = docs.sort_by([("queue", "ascending"), ("first", "ascending")])
    queues = docs["queue"].to_numpy()
    for queue in np.unique(queues):
        queue_docs = docs[
            queues.searchsorted(queue) : queues.searchsorted(queue, "right")
        ]
        doc_starts = queue_docs["first"].to_numpy()
        doc_tokens = queue_docs["doc_tokens"].to_numpy()
        doc_ends = doc_starts + doc_tokens
        sequence_ids, offsets, slot_starts = schedule.slots(queue, doc_starts, doc_ends)

        # A piece ends at a document boundary or at the end of its queue's slot.
        first_slots = slot_starts.searchsorted(doc_starts, "right") - 1
        n_pieces = slot_starts.searchsorted(doc_ends) - first_slots
        doc_idx = np.repeat(np.arange(len(queue_docs)), n_pieces)
        slot_idx = concat_ranges(first_slots, n_pieces)
        split_points = np.maximum(doc_starts[doc_idx], slot_starts[slot_idx])
        starts = split_points - doc_starts[doc_idx]
        ids = to_byte_buffer(queue_docs["ids"])[0].view(token_dtype).astype("<u4")
        bounds = np.append(lengths_to_offsets(doc_tokens)[doc_idx] + starts, len(ids))
        columns = [
            *queue_docs.select(["doc_id", "source", "doc_tokens"])
            .take(doc_idx)
            .columns,
            starts,
            np.diff(bounds),
            sequence_ids[slot_idx],
            offsets[slot_idx] + split_points - slot_starts[slot_idx],
            to_binary_array(ids, bounds),
        ]
        yield pa.record_batch(columns, schema=_PIECE_SCHEMA)
