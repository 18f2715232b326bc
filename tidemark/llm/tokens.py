"""Token ids of whole texts by a public word-level BPE vocabulary, at the speed of a word cache.

The ``tokenizers`` library defines the ids. Since this vocabulary drops white
space and never merges across it, a text's ids are those of its words in
order, so each distinct word is encoded once per batch and looked up after
that. Unseen words go in one call to ``tiktoken`` loaded with the same merges,
which is many times faster than encoding running text. Texts with characters
beyond the Latin blocks, control characters or special-token strings take the
defining library itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np

#: Letters and digits of the Unicode blocks up to Latin Extended-B, where this module splits words itself.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
DIGITS = "0-9²³¹¼-¾"
#: The vocabulary's word pieces: English contractions, runs of letters, single digits, runs of other signs.
PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^\s\x01{LETTERS}{DIGITS}]+")
#: White space, printable ASCII and Latin letters, with the typographic quotes and dashes: what the fast way covers.
PLAIN = re.compile("[\t\n\r\x20-\x7e¡-¬®-ɏ–—‘’“”…]*")
#: Words kept between batches; beyond this the cache starts afresh (it holds no results, only saved work).
CACHED_WORDS = 400_000
WORD_END, STOP = "\x00", "\x01"


def byte_of_char() -> dict[str, int]:
    """The usual printable stand-ins of byte-level vocabularies, back to their bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIndex(dict):
    """Numbers words in the order of their first lookup; ``new`` lists those not encoded yet."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes batches of texts with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [x["content"] for x in spec["added_tokens"]]
        vocab, byte = spec["model"]["vocab"], byte_of_char()

        def raw(token: str) -> bytes:
            body, end = (token[:-4], b"\x00") if token.endswith("</w>") else (token, b"")
            return bytes(byte[c] for c in body) + end

        ranks = {bytes([b]): b for b in range(256)}
        ids = [0] * 256
        chars = {b: c for c, b in byte.items()}
        merged = [chars[b] + "</w>" for b in range(256)]
        merged += ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        for token in merged:
            if ranks.setdefault(raw(token), len(ids)) == len(ids):
                ids.append(vocab[token])
        for b in range(256):
            ids[b] = vocab[chars[b]]
        self.ids = np.array(ids, dtype=np.uint32)
        self.bpe = tiktoken.Encoding(
            "words", pat_str=f"[^{WORD_END}{STOP}]+{WORD_END}|{STOP}", mergeable_ranks=ranks, special_tokens={}
        )
        self.forget()

    def forget(self) -> None:
        self.index = WordIndex()
        self.starts, self.lengths, self.pool = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def learn(self) -> None:
        """Encode the words looked up for the first time."""
        text = PIECE.sub(rf"\g<0>{WORD_END}", b"\x01".join(self.index.new).decode()) + STOP
        ranks = np.array(self.bpe.encode_ordinary(text), dtype=np.int64)
        lengths = np.diff(np.flatnonzero(ranks == 1), prepend=-1) - 1
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, self.ids[ranks[ranks != 1]]])
        self.index.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for a null or blank text."""
        out: list[np.ndarray | None] = [None] * len(texts)
        if len(self.index) > CACHED_WORDS:
            self.forget()
        found: dict[int, np.ndarray] = {}
        for i, text in enumerate(texts):
            text = text or ""
            # Some Latin capitals have small forms in other blocks, so both are looked at.
            small = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
            plain = PLAIN.fullmatch(text) and (text.isascii() or PLAIN.fullmatch(small))
            if plain and not any(s in text for s in self.special):
                words = small.encode().split()
                found[i] = np.fromiter(map(self.index.__getitem__, words), dtype=np.int64, count=len(words))
            else:
                out[i] = np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if self.index.new:
            self.learn()
        for i, at in found.items():
            lengths = self.lengths[at]
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
            out[i] = self.pool[places].astype(np.uint32)
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(path)
