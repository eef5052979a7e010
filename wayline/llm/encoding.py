"""Token ids of whole texts, by a public byte-level vocabulary.

A byte-level tokenizer first cuts a text into small pieces, and a space after
a visible character always begins a new piece.  Texts are therefore cut there,
each different piece of text is encoded once by the ``tokenizers`` library,
and the ids are put together again; the result equals encoding the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from wayline.llm.arrays import Spans, Texts, gather, prefix_sums, span_hashes

END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
_SLOTS = 1 << 21
_KEPT_IDS = 8_000_000
_JOINED_BYTES = 1 << 20


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _after_visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each byte position is surely not white space."""
    one, two = data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    control = (one < 0x21) | (one == 0x7F)
    # U+0085 and U+00A0; U+1680, U+2000 to U+205F and U+3000, with some neighbours.
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | np.isin(two, (0x9A, 0x80, 0x81)) & (one >= 0x80)
    return ~(control | wide)


def _units(texts: Texts) -> Spans:
    """Cut texts before each space that follows a visible character."""
    at = np.flatnonzero(texts.data == 0x20)
    at = at[(at > 0) & _after_visible(texts.data, at)]
    begins = np.zeros(len(texts.data) + 1, bool)
    begins[at] = True
    begins[texts.offsets] = True
    begins[-1] = False
    start = np.flatnonzero(begins)
    return Spans(start, np.r_[start[1:], len(texts.data)][: len(start)], np.searchsorted(start, texts.offsets))


class Encoder:
    """Encodes batches of texts and remembers the ids of the pieces it has met."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        # Each character of a token's name stands for one byte.
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for name, i in vocabulary.items():
            self.id_bytes[i] = len(name)
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known pieces: slot ``hash % size`` holds a piece's hash and where its ids lie."""
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.start, self.length = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode_units(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given pieces, one after another, and how many each has."""
        joined = (texts.data[start] == 0x20) & _after_visible(texts.data, end)
        counts, parts = np.zeros(len(start), np.int64), {}
        alone = np.flatnonzero(~joined)
        for i, x in zip(alone, self.tokenizer.encode_batch_fast([texts.data[start[i] : end[i]].tobytes().decode() for i in alone], add_special_tokens=False)):
            parts[i] = np.array(x.ids, np.uint32)
            counts[i] = len(parts[i])
        together = np.flatnonzero(joined)
        length = (end - start)[together]
        group = np.cumsum(length) // _JOINED_BYTES
        cuts = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else np.zeros(0, np.int64)
        flat = []
        for a, b in zip(cuts, np.r_[cuts[1:], len(together)]):
            blob = gather(texts.data, start[together[a:b]], length[a:b]).tobytes().decode()
            ids = np.array(self.tokenizer.encode_batch_fast([blob], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(length[a:b])) + 1
            counts[together[a:b]] = np.diff(ends, prepend=0)
            flat.append(ids)
        first = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.uint32)
        if flat:
            inside = np.ones(len(out), bool)
            for i, ids in parts.items():
                inside[first[i] : first[i] + len(ids)] = False
            out[inside] = np.concatenate(flat)
        for i, ids in parts.items():
            out[first[i] : first[i] + len(ids)] = ids
        return out, counts

    def encode(self, texts: Texts, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and each text's first one; ``end_id`` follows every text."""
        units = _units(texts)
        keys = span_hashes(prefix_sums(texts.data), units.start, units.end)
        slot = (keys & np.uint64(_SLOTS - 1)).astype(np.int64)
        if len(self.ids) > _KEPT_IDS:
            self._forget()
        start, length = self.start[slot], self.length[slot]
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            _, index, inverse = np.unique(keys[new], return_index=True, return_inverse=True)
            index = new[index]
            ids, counts = self._encode_units(texts, units.start[index], units.end[index])
            begin = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, ids])
            start[new], length[new] = begin[inverse], counts[inverse]
            # Of pieces that meet in a slot the last one stays; all three columns must come from it.
            last = np.unique(slot[index][::-1], return_index=True)[1]
            last = len(index) - 1 - last
            at = slot[index[last]]
            self.keys[at], self.start[at], self.length[at] = keys[index[last]], begin[last], counts[last]
        ids = gather(self.ids, start, length)
        first = np.r_[0, np.cumsum(length, dtype=np.int64)][units.first]
        if end_id is None:
            return ids, first
        return np.insert(ids, first[1:], end_id), first + np.arange(len(first))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process; ``path`` must be readable there."""
    return Encoder(path)
