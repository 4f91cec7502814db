"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from salesmill.llm.arrays import flatten_bytes

SLICE_BYTES = 2**22

_WORD_CACHE_SIZE = 2**20
_WORDS_PER_CALL = 512
_SEPARATOR = " ~"
_JOINABLE_WORD_PATTERN = r"^ [\pL\pN]+$"
_PROBE_TEXT = "It's 12.5, not  1,000.\n\n A naïve end,\tof ÉTÉ. 中文 x  "


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Most tokenizers split text before spaces and punctuation and encode each word independently. Words repeat across a
    corpus, so each is encoded once and cached. Falls back to encoding full texts if the results differ on a probe text.
    """

    def __init__(self, definition: str) -> None:
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode_each([_SEPARATOR]).values.to_numpy()
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encode_each([])
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE_TEXT]))
        self._works_by_word = np.array_equal(
            probe_ids, self._encode_each([_PROBE_TEXT]).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the text boundaries."""
        if self._works_by_word:
            ids, bounds = self._encode_by_word(texts)
        else:
            encoded = self._encode_each(texts.to_pylist())
            ids = encoded.values.to_numpy()
            bounds = encoded.offsets.to_numpy()
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        word_bounds = _find_word_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        )
        dict_array = words.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_bounds, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct words. A full cache retains its oldest half, which holds the common words."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._word_ids = (
                self._words[: _WORD_CACHE_SIZE // 2],
                self._word_ids[: _WORD_CACHE_SIZE // 2],
            )
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        joinable = pc.match_substring_regex(
            words.take(misses), _JOINABLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        joinable_words = words.take(misses[joinable])
        other_words = words.take(misses[~joinable])
        cache_indices[np.concatenate([misses[joinable], misses[~joinable]])] = len(
            self._words
        ) + np.arange(len(misses))
        encoded_batches = [
            encode(
                group[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for group, encode in (
                (joinable_words, self._encode_joined),
                (other_words, self._encode_each),
            )
            for start in range(0, len(group), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, joinable_words, other_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded_batches])
        return self._word_ids.take(cache_indices)

    def _encode_joined(self, words: list[str]) -> pa.LargeListArray:
        """Encode alphanumeric words as one text with a single-token separator after each, halving the cost per word."""
        ids = self._encode_each([_SEPARATOR.join([*words, ""])]).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(ends) != len(words):
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            np.r_[0, ends - np.arange(len(ends))], np.delete(ids, ends)
        )

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        bounds = np.cumsum([0, *map(len, id_lists)])
        return pa.LargeListArray.from_arrays(
            bounds, np.fromiter(chain.from_iterable(id_lists), np.uint32, bounds[-1])
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    The file only needs to exist on the driver. Python workers reuse broadcast values across tasks, so the encoder and
    its word cache are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice of ``ids`` between consecutive ``bounds`` as little-endian uint32 values."""
    offsets = (4 * (bounds - bounds[0])).astype(np.int32)
    data = ids[bounds[0] : bounds[-1]].astype("<u4", copy=False)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall between texts, between a visible character and a space, and between a letter and a period or comma.
    Unicode has non-ASCII whitespace, so a character only counts as visible if its last two bytes confirm it.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercase = data | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    next_byte = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (next_byte == 0x20) | is_letter[:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
