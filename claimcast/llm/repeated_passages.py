"""Remove passages that occur in an earlier document, using longest previous factors (LPF).

The corpus's suffix array is never built in one place. Suffixes are partitioned by the anchor
(minimizer) of their first bytes (:mod:`claimcast.llm.segments`), which co-locates all matches:

1. A global anchor count filters out the suffixes whose anchor occurs only once.
2. The other suffixes are shuffled, as deduplicated segments, to their anchor's receiver. To avoid
   skew, those of a hot anchor are partitioned individually by the hash of the whole window.
3. Each receiver sorts its suffixes and computes their longest previous factors.
4. Each shard gets back the positions with a long enough match and removes those spans.

Hashes only determine where bytes are compared. The result depends on exact byte comparisons.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimcast.llm.arrays import (
    to_binary_array,
    iter_block_ranges,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from claimcast.llm.frames import PassthroughColumns, text_or_empty
from claimcast.llm.segments import (
    Segments,
    build_segments,
    find_first_occurrences,
    hash_records,
    max_segment_windows,
    record_bytes,
    encode_records,
    split_segments,
    get_window_counts,
)
from claimcast.llm.shards import (
    SHARD_BYTES,
    Shards,
    lookup_key_frequencies,
    pack_messages,
    message_schema,
    assign_receivers,
    unpack_senders,
    unpack_column,
)
from claimcast.llm.suffix_array import longest_previous_factors

_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, spans array<struct<start: long, length: long>>,"
    " kept_bytes binary"
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_SEGMENTS_PER_SORT = 2048
_SEGMENTS_PER_SPLIT = 1 << 14


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Matching runs on the UTF-8 bytes of the original texts. Matches may overlap but never cross
    document boundaries. Repeats within one document are ignored, so the first occurrence of a
    passage is always kept.

    There is one output row per input row, and empty input gives empty output. Null text is treated
    as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and null ids
    sort last. Each text is processed in full by one task, regardless of its length.

    Args:
        docs: Rows with an integer ``doc_id`` and a ``text``.
        min_bytes: Minimum length of a passage to remove, from 8 to 4096.
        whole_characters: Shrink each removed span to character boundaries, so that the remaining
            text is valid UTF-8.
        shard_bytes: Target bytes of text a task holds at a time. Does not affect the result.

    Returns:
        The columns other than ``text``, then ``n_bytes``, ``n_removed``, the maximal removed
        ``spans`` (``start`` and ``length`` in bytes) and ``kept_bytes``. These replace input
        columns of the same names.
    """
    if not 8 <= min_bytes <= 4096:
        raise ValueError(f"min_bytes must be from 8 to 4096, not {min_bytes}")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    binary_docs = passthrough.rows.withColumn("text", text_or_empty().cast("binary"))
    shards = Shards(binary_docs, shard_bytes)
    # An anchor is hot if its segments alone could take up half the size of a shard.
    hot_threshold = max(shards.mean_bytes / (2 * record_bytes(min_bytes)), 2)

    anchor_frequencies = shards.census(
        lambda shard_docs: build_segments(
            *to_byte_buffer(shard_docs["text"]), min_bytes
        ).key
    )
    segment_messages = shards.revisit(
        anchor_frequencies,
        partial(
            _emit_segments, length=min_bytes, hot=hot_threshold, receivers=shards.count
        ),
        message_schema("record", "key", "rank", "start", "copies"),
    )
    repeat_messages = shards.receive(
        segment_messages,
        partial(_find_repeats, length=min_bytes),
        message_schema("start", "windows", "copies"),
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    result = shards.revisit(
        repeat_messages,
        partial(
            _remove_repeated_spans, length=min_bytes, whole_characters=whole_characters
        ),
        StructType([*binary_docs.drop("text").schema, *result_schema]).toNullable(),
    )
    return passthrough.restore(result, *result_schema.names)


class _ShardText:
    """A shard's texts, concatenated in the same deterministic order on every pass."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.bounds = to_byte_buffer(self.docs["text"])
        self._ranks = (
            self.docs["doc_id"].cast(pa.int64()).fill_null(_NULL_ID_SENTINEL).to_numpy()
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[self.row_at(positions)]


def _emit_segments(
    shard: int,
    docs: pa.Table,
    census: pa.Table,
    length: int,
    hot: float,
    receivers: int,
) -> pa.Table:
    """Send distinct segments to their receivers, and duplicate positions to this shard itself."""
    text, duplicate_messages = _ShardText(docs), []

    def deduplicate(segments: Segments) -> tuple[Segments, np.ndarray]:
        records = encode_records(text.data, segments, length)
        source_starts = segments.start[find_first_occurrences(records)]
        is_first = source_starts == segments.start
        duplicates = np.column_stack([segments.start, segments.windows, source_starts])[
            ~is_first
        ]
        duplicate_messages.append(
            pack_messages(
                shard,
                np.full(len(duplicates), shard),
                copies=duplicates.astype(np.uint32),
            )
        )
        return segments.take(is_first), records[is_first]

    def build_messages(
        starts: np.ndarray, records: np.ndarray, keys: np.ndarray
    ) -> pa.Table:
        locations = {"rank": text.rank_at(starts), "start": starts.astype(np.uint32)}
        receiver_ids = assign_receivers(keys, receivers)
        return pack_messages(
            shard, receiver_ids, record=records, key=keys.astype(np.uint32), **locations
        )

    segments = build_segments(text.data, text.bounds, length)
    frequencies = lookup_key_frequencies(segments.key, census)
    shared_segments, records = deduplicate(
        segments.take((frequencies > 1) & (frequencies <= hot))
    )
    messages = [build_messages(shared_segments.start, records, shared_segments.key)]
    hot_segments, _ = deduplicate(segments.take(frequencies > hot))
    for batch_start in range(0, len(hot_segments.start), _SEGMENTS_PER_SPLIT):
        batch = hot_segments.take(
            np.s_[batch_start : batch_start + _SEGMENTS_PER_SPLIT]
        )
        windows, records = deduplicate(split_segments(batch, 1))
        messages.append(build_messages(windows.start, records, hash_records(records)))
    return pa.concat_tables(messages + duplicate_messages, promote_options="default")


def _find_repeats(receiver: int, mail: pa.Table, length: int) -> pa.Table:
    """Send each shard its runs of repeated windows, passing ``copies`` messages through as is."""
    records = unpack_column(mail, "record", np.uint8).reshape(-1, record_bytes(length))
    ranks = unpack_column(mail, "rank", np.int64)
    keys = unpack_column(mail, "key", np.uint32)
    order = np.lexsort((ranks, keys))
    key_bounds = np.append(np.flatnonzero(run_start_mask(keys[order])), len(order))

    # The padding column stops runs in adjacent records from merging.
    repeated = np.zeros((len(records), max_segment_windows(length) + 1), bool)
    for block_start, block_end in iter_block_ranges(key_bounds, _SEGMENTS_PER_SORT):
        block_idx = order[key_bounds[block_start] : key_bounds[block_end]]
        repeated[block_idx, :-1] = _flag_repeated_windows(
            records[block_idx], ranks[block_idx], keys[block_idx], length
        )

    starts, ends = find_true_runs(repeated.ravel())
    record_idx, window_offsets = np.divmod(starts, repeated.shape[1])
    responses = pack_messages(
        receiver,
        unpack_senders(mail, "start", np.uint32)[record_idx],
        start=(
            unpack_column(mail, "start", np.uint32)[record_idx] + window_offsets
        ).astype(np.uint32),
        windows=(ends - starts).astype(np.uint16),
    )
    duplicate_messages = mail.select(["to", "sender", "copies"]).drop_null()
    return pa.concat_tables([responses, duplicate_messages], promote_options="default")


def _flag_repeated_windows(
    records: np.ndarray, ranks: np.ndarray, keys: np.ndarray, length: int
) -> np.ndarray:
    """Flag windows with a full-length previous factor. Records must be sorted by key and rank."""
    first_idx = find_first_occurrences(records)
    has_window = (
        np.arange(max_segment_windows(length)) < get_window_counts(records)[:, None]
    )

    # Only distinct records enter the suffix array, and only if another one has the same key.
    distinct_idx = np.flatnonzero(first_idx == np.arange(len(records)))
    is_new_key = np.append(run_start_mask(keys[distinct_idx]), True)
    candidates = distinct_idx[~(is_new_key[:-1] & is_new_key[1:])]
    candidate_idx, window_offsets = np.nonzero(has_window[candidates])
    record_idx = candidates[candidate_idx]
    starts = record_idx * records.shape[1] + window_offsets

    repeated = np.zeros_like(has_window)
    factors = longest_previous_factors(
        records.ravel(), starts, ranks[record_idx], length
    )
    repeated[record_idx, window_offsets] = factors >= length
    return np.where(
        (ranks > ranks[first_idx])[:, None], has_window, repeated[first_idx]
    )


def _remove_repeated_spans(
    _: int, docs: pa.Table, found: pa.Table, length: int, whole_characters: bool
) -> pa.Table:
    text = _ShardText(docs)
    starts, ends = _merge_windows_into_spans(
        text, _flag_repeated_starts(text, found), length
    )
    if whole_characters:
        is_continuation = np.append((text.data & 0xC0) == 0x80, False)
        is_continuation[text.bounds] = False
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]

    span_offsets = np.searchsorted(starts, text.bounds)
    removed_before = lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = text.data[~_coverage_mask(len(text.data), starts, ends)]
    relative_starts = starts - text.bounds[text.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [relative_starts, ends - starts], ["start", "length"]
    )
    return (
        text.docs.drop_columns("text")
        .append_column("n_bytes", pa.array(np.diff(text.bounds)))
        .append_column("n_removed", pa.array(np.diff(removed_before)))
        .append_column(
            "spans", pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        )
        .append_column(
            "kept_bytes", to_binary_array(kept_bytes, text.bounds - removed_before)
        )
    )


def _flag_repeated_starts(text: _ShardText, found: pa.Table) -> np.ndarray:
    """Flag the reported windows, plus the repeats in duplicates that the shard did not send."""
    size = len(text.data)
    reported_starts = unpack_column(found, "start", np.uint32)
    duplicate_starts, window_counts, source_starts = (
        unpack_column(found, "copies", np.uint32).reshape(-1, 3).T.astype(np.int64)
    )
    is_later = text.rank_at(duplicate_starts) > text.rank_at(source_starts)
    repeated = _coverage_mask(
        size,
        reported_starts,
        reported_starts + unpack_column(found, "windows", np.uint16),
    )
    repeated |= _coverage_mask(
        size, duplicate_starts[is_later], (duplicate_starts + window_counts)[is_later]
    )

    # A duplicate with the same rank as its source inherits the source's flags. A source segment
    # may itself contain duplicates of single windows, so propagation takes two passes.
    duplicate_idx, source_idx = (
        concat_ranges(starts[~is_later], window_counts[~is_later])
        for starts in (duplicate_starts, source_starts)
    )
    for _ in range(2):
        repeated[duplicate_idx] = repeated[source_idx]
    return repeated


def _merge_windows_into_spans(
    text: _ShardText, repeated: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the flagged windows into maximal byte spans within each document."""
    starts, ends = find_true_runs(repeated)
    ends = ends + length - 1
    is_span_start = run_start_mask(text.row_at(starts))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag the positions covered by the given ranges, which must not overlap."""
    toggles = np.zeros(size + 1, bool)
    toggles[starts] = True
    toggles[ends] ^= True
    return np.logical_xor.accumulate(toggles[:-1])
