"""Token ids of whole texts, encoded by the tokenizers library and remembered by word.

Most words of a corpus repeat, and the supported tokenizers never join text
across the start of a run of white space.  So a text is cut there, each distinct
piece is encoded once per worker, and the ids of a text are the joined ids of its
pieces.  On loading, the encoder compares both ways on sample strings; for a
tokenizer that fails this, whole texts are encoded instead.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np

# Characters with the Unicode property White_Space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PROBES = ("It's a  test,\n\n and   more　 words: café! 12 34x  ", " \n a\tb ", "", "\n\n\n", "don't  'll x's' ¿qué? é ...")
REMEMBERED = 1_200_000  # pieces kept per worker, about 250 MB; the memory is emptied beyond that


def packed(ids: list[int]) -> bytes:
    """``ids`` as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to ids and, on request, to the code-point span of each token.

    A special token's string in a text becomes that token, as the library has it, or
    with ``plain_text`` the ids of ordinary text.
    """

    def __init__(self, path: str, spans: bool = False, plain_text: bool = False) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_text
        self.spans = spans
        self.memory: dict[str, tuple[bytes, bytes] | bytes] = {}
        plain = lambda t: self.tokenizer.encode(t, add_special_tokens=False).ids
        bare = plain(" a\n b") == plain("a") + plain("b")
        # A tokenizer that drops white space needs the words only.
        self.cut = re.compile(f"[^{SPACE}]+" if bare and not spans else f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.mark = re.compile(r"([ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)").fullmatch
        special = [f"a {t} b{t}c\n{t} " for t in map(str, self.tokenizer.get_added_tokens_decoder().values())]
        if any(np.frombuffer(self.ids([t])[0], "<u4").tolist() != plain(t) for t in (*PROBES, *special)):
            self.cut = lambda t: [t] if t else []
            self.memory.clear()

    def _learn(self, pieces: set[str]) -> dict[str, tuple[bytes, bytes] | bytes]:
        """Encode and remember new pieces; a word and the punctuation after it are looked up apart."""
        split = {} if self.spans else {p: m.groups() for p in pieces if (m := self.mark(p))}
        parts = ({p for p in pieces if p not in split} | {x for pair in split.values() for x in pair}).difference(self.memory)
        parts_list, new = list(parts), {}
        if self.spans:
            for piece, e in zip(parts_list, self.tokenizer.encode_batch(parts_list, add_special_tokens=False)):
                new[piece] = (packed(e.ids), np.array(e.offsets, "<u4").tobytes())
        else:
            for piece, e in zip(parts_list, self.tokenizer.encode_batch_fast(parts_list, add_special_tokens=False)):
                new[piece] = packed(e.ids)
            part = lambda p: new[p] if p in new else self.memory[p]
            new |= {piece: part(word) + part(mark) for piece, (word, mark) in split.items()}
        if len(self.memory) + len(new) > REMEMBERED:
            self.memory.clear()
        self.memory.update(new)
        return new

    def _known(self, pieces: set[str]) -> dict[str, tuple[bytes, bytes] | bytes]:
        """The encodings of all ``pieces``, also when the memory is emptied meanwhile."""
        new = pieces.difference(self.memory)
        if not new:
            return self.memory
        # A piece is remembered with at most two parts.
        if len(self.memory) + 3 * len(new) <= REMEMBERED:
            self._learn(new)
            return self.memory
        known = {p: self.memory[p] for p in pieces.difference(new)}
        return known | self._learn(new)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for i in range(0, len(texts), 256):
            cut = [self.cut(t) for t in texts[i:i + 256]]
            known = self._known(set().union(*cut))
            if self.spans:
                out += [b"".join(known[p][0] for p in pieces) for pieces in cut]
            else:
                out += [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        return out

    def token_spans(self, text: str) -> np.ndarray:
        """Start and end of each token of ``text``, in code points, end exclusive."""
        pieces = self.cut(text)
        known = self._known(set(pieces))
        found = [known[p][1] for p in pieces]
        starts = np.cumsum([0, *map(len, pieces)])[:-1]
        counts = np.fromiter((len(x) // 8 for x in found), dtype=np.int64, count=len(found))
        return np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).astype(np.int64) + np.repeat(starts, counts)[:, None]


@lru_cache(maxsize=2)
def encoder(path: str, spans: bool = False, plain_text: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    return TextEncoder(path, spans, plain_text)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
