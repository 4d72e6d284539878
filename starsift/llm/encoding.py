"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.batches import to_list_array, split_by_bytes

MAX_REMEMBERED_BYTES = 16 << 20

_WORDS_PER_TEXT = 200
_SENTINEL = "\x7f"

# A mix of words and separators, used to detect whether a tokenizer is sensitive to whitespace.
_PROBE_TEXT = " It's  3.14,\tisn 't\r\nİT ?\v12 34\f(ΟΔΟΣ) e ́x 漢字 a-b !! \n\n"


class Encoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    If the tokenizer splits on whitespace and discards it, a text's IDs are the concatenated IDs of
    its words. Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so extra threads would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words)
        self._mark_ids = self._encode_each(pa.array([_SENTINEL])).values.to_numpy()
        probe_ids = self._encode_each(pa.array([_PROBE_TEXT])).values
        self.by_words = (
            probe_ids == self._encode_each(pa.array(_PROBE_TEXT.split())).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets that delimit each text."""
        if not self.by_words:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self._encode_words(words.values)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        if self._words.nbytes + self._word_ids.nbytes > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        return ids

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        # This argument order builds the hash table from the small input instead of the cache.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_new(new_words)])
        return cache_indices

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs, batching the words into sentinel-delimited texts.

        Batching amortizes the tokenizer's per-text overhead. If the sentinel count is off because
        a word contains the sentinel, falls back to encoding each word separately.
        """
        delimited = pc.binary_join_element_wise(words, _SENTINEL, " ")
        offsets = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        ids = self._encode_each(
            pc.binary_join(to_list_array(delimited, offsets), " ")
        ).values.to_numpy()
        sentinels = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(sentinels) != len(words):
            return self._encode_each(words)
        return to_list_array(
            np.delete(ids, sentinels),
            np.append(0, sentinels - np.arange(len(sentinels))),
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for row_slice in split_by_bytes(texts):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, reusing it and its word cache across tasks."""
    return Encoder(tokenizer_json)
