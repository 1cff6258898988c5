"""Token ids of whole texts, with each distinct piece of them encoded once while it is remembered.

The vocabulary file's pre-tokenizer must drop white space and never join text
across it, so the ids of a text are those of its words, one after the other.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: Pieces a task surely remembers after their last use; it holds twice as many at most.
REMEMBERED = 400_000
#: Latin letters, the ASCII punctuation that ends their word, or any other word as a whole. The pre-tokenizer parts
#: letters from punctuation too, but not the signs for times and division, which lie among the letters.
PIECE = re.compile(
    rb"""[a-z\xc3\x80-\xbf]++(?<!\xc3\x97)(?<!\xc3\xb7)(?=[.,;:!?%$&*|)(\]\["]*+(?!\S))|[.,;:!?%$&*|)(\]\["]++(?!\S)|\S++"""
)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(vocabulary)
        # Letters in composed form need no pattern to part them, only lower case and the byte alphabet.
        self._letters = Tokenizer.from_file(vocabulary)
        self._letters.normalizer = normalizers.Lowercase()
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        # Two generations: the older one goes when the newer one is full.
        self._ids: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        self._stop = self._one(b".")

    def _one(self, piece: bytes) -> bytes:
        return np.array(self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        pieces = [PIECE.findall((t or "").encode().lower()) for t in texts]
        found = [list(map(self._ids.get, p)) for p in pieces]
        new = {piece for p, f in zip(pieces, found, strict=True) for piece, ids in zip(p, f, strict=True) if ids is None}
        if len(self._ids) + len(new) > REMEMBERED:
            self._ids, self._old = {}, self._ids
        ids = self._ids
        ids.update((piece, self._old[piece]) for piece in new & self._old.keys())
        self._learn(list(new - ids.keys()))
        return [b"".join([ids[piece] if i is None else i for piece, i in zip(p, f, strict=True)]) for p, f in zip(pieces, found, strict=True)]

    def _learn(self, new: list[bytes]) -> None:
        """Encode pieces of letters only in one call: the full stop between them has an id that they never have."""
        letters = [piece for piece in new if piece.decode().isalpha()] if len(self._stop) == 4 else []
        text = b" . ".join(letters).decode() + " ."
        if letters and unicodedata.is_normalized("NFC", text):
            ids = np.array(self._letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == np.frombuffer(self._stop, "<u4")[0]) * 4
            data, start = ids.tobytes(), 0
            for piece, end in zip(letters, ends.tolist(), strict=True):
                self._ids[piece] = data[start:end]
                start = end + 4
        self._ids.update((piece, self._one(piece)) for piece in new if piece not in self._ids)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(vocabulary)
