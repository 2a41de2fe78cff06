"""Token ids of many texts at once, for byte-level BPE vocabularies in tiktoken's rank format."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from parcelkit.llm.word_hashing import SOLID, hash_segments, text_bytes

#: How byte-level BPE vocabularies of this family split text before merging.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
_REMEMBERED = 400_000  # segments whose ids are kept


class TokenIds:
    """Encodes batches of texts, each distinct stretch of text between single spaces once.

    The split pattern never joins what lies on both sides of a single space between two
    other characters, so the stretches can be encoded on their own.
    """

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
        )
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)  # hashes of segments, sorted
        self._numbers = np.zeros(0, np.int64)  # and the number of each
        self._ids = np.zeros(1 << 20, np.uint32)
        self._starts = np.zeros(_REMEMBERED * 2, np.int64)  # of each number's ids; the next is its end
        self._used = 0

    def _learn(self, hashes: np.ndarray, segments: list[bytes]) -> None:
        """Keep the ids of new ``segments``, given their sorted hashes."""
        numbers = np.arange(len(segments)) + len(self._known)
        for number, segment in zip(numbers.tolist(), segments, strict=True):
            text = segment.decode()
            ids = self._encoding.encode(text, allowed_special="all") if "<|" in text else self._encoding.encode_ordinary(text)
            end = self._used + len(ids)
            while end > len(self._ids):
                self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
            if number + 2 > len(self._starts):
                self._starts = np.concatenate((self._starts, np.zeros_like(self._starts)))
            self._ids[self._used : end] = ids
            self._starts[number + 1] = self._used = end
        places = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, places, hashes)
        self._numbers = np.insert(self._numbers, places, numbers)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end; null is empty."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(self._known) > _REMEMBERED:
            self._forget()
        cut = np.zeros(len(data) + 1, bool)
        # Before a space between two characters that aren't white space. Of characters beyond
        # ASCII only those that begin with byte C3 (accented letters) are known not to be.
        letter = data < 0x80
        letter[1:] |= data[:-1] == 0xC3
        letter &= SOLID[data] & (data > 0x1F)
        cut[1:-2] = (data[1:-1] == 0x20) & letter[:-2] & SOLID[data[2:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        hashes = hash_segments(data, edges)
        distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.isin(distinct, self._known, assume_unique=True, invert=True)
        if new.any():
            self._learn(distinct[new], [data[edges[i] : edges[i + 1]].tobytes() for i in first[new].tolist()])
        numbers = self._numbers[np.searchsorted(self._known, distinct)][places]
        starts = self._starts[numbers]
        lengths = self._starts[numbers + 1] - starts
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(edges, bounds)]
