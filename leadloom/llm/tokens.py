"""Batched byte-level BPE tokenization."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from leadloom.llm.batches import to_list_array, flat, string_buffers

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


def end_of_text_id(ranks: dict[bytes, int]) -> int:
    """Return the id that terminates each document. It follows the highest rank, so no text encodes to it."""
    return max(ranks.values()) + 1


def token_dtype(ranks: dict[bytes, int]) -> np.dtype:
    """Return the storage dtype for token ids: little-endian uint16, or uint32 if the ids do not fit."""
    return np.dtype("<u2" if end_of_text_id(ranks) < 1 << 16 else "<u4")


class BatchTokenizer:
    """Tokenizer that encodes each distinct word in a batch only once.

    The ids are the same as when encoding each text separately: a space that follows a visible character
    always starts a new token, so texts can safely be split there.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._type = token_dtype(ranks)
        self._end_of_text = end_of_text_id(ranks)
        self._token_bytes = np.zeros(self._end_of_text, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, appending the end-of-text id to each. Return the ids and each text's end offset."""
        data, text_offsets = string_buffers(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _is_visible_ascii(data[:-1])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets[1:])]
        return np.insert(flat(ids), ends, self._end_of_text), ends + np.arange(
            1, len(ends) + 1
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Interior words are concatenated into one call, which is unsafe at text boundaries."""
        data, offsets = string_buffers(words)
        lengths = np.diff(offsets)
        is_interior = (data[offsets[:-1]] == ord(" ")) & _is_visible_ascii(
            data[offsets[1:] - 1]
        )
        chunks = [
            data[np.repeat(is_interior, lengths)].tobytes().decode(),
            *words.filter(~is_interior).to_pylist(),
        ]
        ids = np.concatenate(
            [
                self._encoding.encode_to_numpy(text, disallowed_special=())
                for text in chunks
            ]
        )
        order = np.argsort(~is_interior, kind="stable")
        byte_starts = np.cumsum(lengths[order]) - lengths[order]
        token_starts = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_starts, side="right"
        )
        return to_list_array(ids.astype(self._type), token_starts).take(
            np.argsort(order)
        )


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > ord(" ")) & (data <= ord("~"))
