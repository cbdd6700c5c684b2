"""Token ids of whole texts with a vocabulary file of the tokenizers library.

No pre-token of the supported vocabularies goes on past the start of a run of white space, or from a letter or digit into a
punctuation mark, so a text's ids are the ids of its chunks end to end. A special token's name in a text gives that
token, as the library has it.

Chunks are found on the Arrow buffers of a whole batch, and each distinct chunk is looked up once. Each Python worker keeps the ids
of the chunks it met last. New plain words are joined and encoded together: each is one pre-token, and the tokens at which
words start or end tell their ids apart.
"""

from __future__ import annotations

import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedline.llm.words import text_bytes

PORTION = 1 << 21  # bytes of text to encode at a time
KEPT_CHUNKS = 500_000
LONGEST_KEPT = 100
ENCODED_AT_ONCE = 1000
JOINED = 100  # the library takes longer for a word in a longer text
PLAIN_WORD = "^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"


def _bytes_in(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SPACE = _bytes_in(b"\t\n\v\f\r ")
_ALPHANUMERIC = _bytes_in(bytes(b for b in range(128) if chr(b).isalnum()))


def _chunk_starts(data: np.ndarray, starts: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Where chunks start in the bytes of texts: at each text, each run of white space, and each mark after a letter or digit."""
    space = _SPACE[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (mark[data[1:]] & _ALPHANUMERIC[data[:-1]])
    # The run may have begun with white space outside ASCII, which takes two bytes from C2 on or three from E1 to E3 on.
    after = np.flatnonzero(begins)
    after = after[data[after - 1] >= 0x80]
    lead = data[np.maximum(after - 3, 0)]
    begins[after[(data[after - 2] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))]] = False
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes texts to ids. Holds the chunks of the last two generations."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._new: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        # A cut inside a special token's name would lose the token.
        names = "".join(token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        self._mark = _bytes_in("".join(set(string.punctuation) - set(names)).encode())
        # A word's last token has the vocabulary's suffix; without one, its first token has the white space, written as Ġ or Ċ.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(tokens.values(), default=0) + 1, bool)
        self._edge[[i for token, i in tokens.items()
                    if (token.endswith(self._suffix) if self._suffix else token.startswith(("Ġ", "Ċ")))]] = True

    def _ids(self, chunks: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _chunk_ids(self, chunks: list[bytes]) -> list[bytes]:
        # A few at a time: what the library returns for a chunk takes many times the memory of its ids.
        return [ids for at in range(0, len(chunks), ENCODED_AT_ONCE)
                for ids in self._ids([chunk.decode() for chunk in chunks[at:at + ENCODED_AT_ONCE]])]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of plain words."""
        found = []
        for at in range(0, len(words), JOINED):
            part = words[at:at + JOINED]
            ids, = self._ids([b"".join(part).decode()])
            edges = 4 * np.flatnonzero(self._edge[np.frombuffer(ids, np.uint32)])
            edges = [0, *(edges + 4).tolist()] if self._suffix else [*edges.tolist(), len(ids)]
            if len(edges) == len(part) + 1 and edges[0] == 0 and edges[-1] == len(ids):
                found += [ids[a:b] for a, b in zip(edges, edges[1:])]
            else:  # a vocabulary that cuts words in another way
                found += self._chunk_ids(part)
        return found

    def _known(self, chunks: pa.LargeStringArray) -> list[bytes]:
        """The ids of distinct chunks."""
        keys = chunks.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        known, old, missing = self._new, self._old, []
        found = list(map(known.get, keys))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            ids = old.get(keys[i])
            if ids is None:
                missing.append(i)
            else:
                found[i] = known[keys[i]] = ids
        missing = np.array(missing, np.int64)
        plain = pc.match_substring_regex(chunks.take(pa.array(missing)), PLAIN_WORD).to_numpy(zero_copy_only=False)
        for encode, places in ((self._word_ids, missing[plain].tolist()), (self._chunk_ids, missing[~plain].tolist())):
            for i, ids in zip(places, encode([keys[i] for i in places])):
                found[i] = ids
                if len(keys[i]) <= LONGEST_KEPT:
                    known[keys[i]] = ids
        if len(known) > KEPT_CHUNKS:
            self._old, self._new = known, {}
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more entry: the end). Null has none."""
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        begins = _chunk_starts(data, starts, self._mark)
        edges = np.append(begins, len(data)).astype(np.int64)
        chunks = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        found = self._known(chunks.dictionary)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = chunks.indices.to_numpy()
        counts = lengths[which]
        ends = np.cumsum(counts)
        # From each id's place in the texts to its place among the ids of the distinct chunks.
        shift = (np.cumsum(lengths) - lengths)[which] - (ends - counts)
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(ends[-1]) + np.repeat(shift, counts)]
        return ids, np.append(0, ends)[np.searchsorted(begins, starts)]


_ENCODERS: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """This process's encoder for a vocabulary file's content."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free this process's encoders and their chunks, for steps that follow the encoding."""
    _ENCODERS.clear()


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file (a few MB) in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
