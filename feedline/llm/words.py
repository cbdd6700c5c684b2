"""Words and word shingles of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space and the control characters 9 to 13
(``WORD`` says the same as a regular expression). All functions take one Arrow string array and work
on its buffers with NumPy, so the cost is a few vector operations per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more entry: the end). Null: empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def portions(batches, column: str = "text", most: int = 1 << 21):
    """Cut Arrow batches so that each holds ``most`` bytes of text, or one row: vector operations need many times that."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_hashes(texts: pa.Array, lower: bool = True, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the words' start per text (one more entry: the end).

    With ``lower``, A-Z count as a-z; with ``first_bytes``, only that many bytes of a word count. A word's hash is
    a sum of its bytes times a coefficient of their place in the word, so equal words have equal hashes and others
    differ but by chance (2**-60).
    """
    data, starts = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < len(data)]
    first[edges] = inside[edges]  # a word ends with its text
    begin = np.flatnonzero(first)
    per_text = np.searchsorted(begin, starts)
    if not len(begin):
        return np.zeros(0, np.uint64), per_text
    place = np.arange(len(data), dtype=np.int64)
    lengths = np.diff(np.append(begin, len(data)))
    place[begin[0]:] -= np.repeat(begin, lengths)
    place[:begin[0]] = 0
    longest = int(place.max()) + 1
    weights = mix64(np.arange(1, longest + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    terms = ((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * weights[place]
    terms[~inside if first_bytes is None else ~inside | (place >= first_bytes)] = 0
    return mix64(np.add.reduceat(terms, begin)), per_text


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of every text, sorted, and their start per text.

    A text with fewer words has its whole word sequence as its one shingle; without words, none.
    """
    words, starts = word_hashes(texts)
    counts = np.diff(starts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    left = starts[1:][text_of] - np.arange(len(words))  # words from here to the text's end
    hashes = words.copy()
    for k in range(1, width):
        follows = left > k
        nxt = np.zeros_like(words)
        nxt[:-k or None] = words[k:]
        hashes = mix64(np.where(follows, hashes * np.uint64(0x9E3779B97F4A7C15) + nxt + np.uint64(k), hashes))
    keep = (left >= width) | ((counts[text_of] < width) & (left == counts[text_of]))
    hashes, text_of = hashes[keep], text_of[keep]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    hashes, text_of = hashes[fresh], text_of[fresh]
    return hashes, np.searchsorted(text_of, np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, starts: np.ndarray, coordinates: int, seed: int = 0) -> np.ndarray:
    """MinHash signatures: per text and coordinate the smallest rehashed shingle, as 32 bits. Texts without shingles: all ones."""
    out = np.full((len(starts) - 1, coordinates), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        keys = mix64(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)
        for k in range(coordinates):
            # Multiply-shift hashing of shingle hashes that are already well mixed.
            value = (hashes * keys[2 * k] + keys[2 * k + 1]) >> np.uint64(32)
            out[full, k] = np.minimum.reduceat(value.astype(np.uint32), starts[full])
    return out
