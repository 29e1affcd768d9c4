"""Hashed word features of texts, computed with numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Letters, digits and all bytes of non-ASCII characters form words; these end a sentence.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() or b in b"'" for b in range(256)], np.int8)
# As above, but runs of punctuation are words of their own.
PUNCTUATION_TOO = np.where(WORD_BYTES == 0, np.where(np.arange(256) > 32, 2, 0), 1).astype(np.int8)
END_BYTES = np.isin(np.arange(256), list(b".!?\n"))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


@dataclass
class Words:
    """The words of a block of texts: a hash of each, and the text and sentence that holds it."""

    hashes: np.ndarray
    stems: list[tuple[np.ndarray, np.ndarray]]  # per stem length: places of the longer words, hashes of their stems
    text: np.ndarray
    sentence: np.ndarray
    n_sentences: int
    spans: np.ndarray  # start and end of each sentence in the block's bytes
    data: bytes

    def owner(self) -> np.ndarray:
        """The text of each sentence."""
        out = np.zeros(self.n_sentences, np.int64)
        out[self.sentence] = self.text
        return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def split_words(texts: list[bytes], stem_bytes: tuple[int, ...] = (), kinds: np.ndarray = WORD_BYTES) -> Words:
    """Hash every word of the texts at once, A-Z lower-cased, and the stems of the given lengths.

    ``kinds`` gives the kind of each byte; a run of one kind other than 0 is a
    word. A word's hash is a polynomial of its bytes, taken as the difference of two
    running sums, so no Python code runs per word.
    """
    data = b"".join(t.lower() + b"\n" for t in texts)
    buf = np.frombuffer(data, np.uint8)
    kind = kinds[buf]
    edges = np.flatnonzero(np.diff(kind, prepend=np.int8(0)))
    starts, ends = edges, np.append(edges[1:], len(buf))
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    sums = np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * _powers(len(buf), FACTOR), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    shift = _powers(len(buf), inverse)[starts]
    hashes = mix((sums[ends - 1] - before) * shift)
    stems = []
    for k in stem_bytes:
        longer = np.flatnonzero(ends - starts > k)
        stem = (sums[starts[longer] + k - 1] - before[longer]) * shift[longer]
        stems.append((longer, mix(stem + np.uint64(k))))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    breaks = np.flatnonzero(END_BYTES[buf])
    # Sentences without words do not count.
    sentence = np.searchsorted(breaks, starts)
    used, sentence = np.unique(sentence, return_inverse=True)
    spans = np.stack([np.where(used > 0, breaks[used - 1] + 1, 0), breaks[used] + 1], axis=1)
    return Words(hashes, stems, np.searchsorted(text_ends, starts, side="right"), sentence, len(used), spans, data)


def blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``BLOCK_BYTES`` together, each with the place of its first text."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > BLOCK_BYTES:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield start, texts[start:]
