"""Token ids of many texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from claimcast.llm.arrays import to_byte_buffer, lengths_to_offsets
from claimcast.llm.word_cache import WordCache, join_words_into_runs

_RUNS_PER_LINE = 16


def build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function from valid UTF-8 texts to their ids, for the JSON ``definition`` of a tokenizer.

    No special token is added, and one that is spelled out in a text counts as ordinary text.
    """
    # A task has one core. More threads would only bring memory of their own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_whole(texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).to_pylist()
        encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([each.ids for each in encoded], pa.list_(pa.int32()))

    if not _is_plain_byte_level(tokenizer):
        return encode_whole

    # The library's own cache would never be hit, and it outlives the tokenizer in a reused worker.
    tokenizer.model._resize_cache(0)
    # A byte-level token is spelled with one character for each of its bytes.
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs = join_words_into_runs(words).cast(pa.string()).to_pylist()
        lines = [
            runs[at : at + _RUNS_PER_LINE] for at in range(0, len(runs), _RUNS_PER_LINE)
        ]
        encoded = tokenizer.encode_batch_fast(
            lines, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(chain.from_iterable(each.ids for each in encoded), np.int32)
        return ids, np.diff(
            lengths_to_offsets(token_bytes[ids]).searchsorted(to_byte_buffer(words)[1])
        )

    return WordCache(encode_words).encode


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    split = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, BPE)
        and isinstance(split, ByteLevel)
        and split.use_regex
        and not split.add_prefix_space
    )
