"""Text to token ids with a ready-made tokenizer file.

Tokenizers of the kinds used here never join characters across the end of a
run of letters, or across the start of a white-space run, so a text may be cut
there and its pieces encoded on their own.  ``WordEncoder`` encodes each
distinct piece once and joins the stored ids, which gives exactly the ids of the
whole text in a fraction of the time.  Where a cut could matter, there is none.
"""

from __future__ import annotations

import json
import os
import re
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tripscope.llm import text as T

END_ID = 1
#: New words that are encoded at once, and the characters of the longest piece that is remembered.
TOGETHER, LONGEST = 100, 100
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: First of the two bytes of U+00C0 to U+024F, which are letters but for two signs.
_LATIN = np.zeros(256, bool)
_LATIN[0xC3:0xCA] = True
_PRINTED = np.zeros(256, bool)
_PRINTED[0x21:0x7F] = True
#: ASCII, but no letter.
_OTHER = ~_LETTER
_OTHER[0x80:] = False


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _pieces(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of texts start, with the end, and whether each ends with a letter and starts with none."""
    before, after = raw[:-1], raw[1:]
    letter = _LETTER[raw]
    letter[1:] |= _LATIN[before] & ~((before == 0xC3) & ((after == 0x97) | (after == 0xB7)))
    cut = np.ones(len(raw) + 1, bool)
    cut[1:-1] = letter[:-1] & _OTHER[after] | _PRINTED[before] & (after == 0x20)
    # special tokens are found before a text is cut
    for k in np.unique(np.searchsorted(at, np.flatnonzero((before == ord("<")) & (after == ord("|"))), "right")).tolist():
        cut[at[k - 1]:at[k]] = False
    cut[at] = True
    starts = np.flatnonzero(cut)
    return starts, _OTHER[raw[starts[:-1]]] & letter[starts[1:] - 1]


class WordEncoder:
    """Encodes texts; remembers at most ``keep`` words, then forgets those that were not met of late."""

    def __init__(self, path: str, keep: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.keep, self.known, self.older = Tokenizer.from_file(path), keep, {}, {}

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of words that start with no letter and end with one: many are encoded at once, and the ids cut where words start."""
        made = []
        for k in range(0, len(words), TOGETHER):
            some = words[k:k + TOGETHER]
            found = self.tokenizer.encode("".join(some), add_special_tokens=False)
            ids, starts = np.array(found.ids, "<u4").tobytes(), np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found))
            cuts = [0, *(4 * np.searchsorted(starts, np.cumsum(list(map(len, some))))).tolist()]
            made += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        return made

    def _ids(self, pieces: list[str], plain: np.ndarray) -> list[bytes]:
        """Ids of distinct pieces; those marked in ``plain`` may follow each other in one text."""
        found = list(map(self.known.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        for k in new:
            found[k] = self.older.get(pieces[k])
        unknown = np.array([k for k in new if found[k] is None], np.int64)
        words, others = unknown[plain[unknown]].tolist(), unknown[~plain[unknown]].tolist()
        for k, ids in zip(words, self._learn([pieces[k] for k in words])):
            found[k] = ids
        for k, one in zip(others, self.tokenizer.encode_batch_fast([pieces[k] for k in others], add_special_tokens=False)):
            found[k] = np.array(one.ids, "<u4").tobytes()
        if len(self.known) + len(new) > self.keep // 2:
            self.known, self.older = {}, self.known
        self.known.update((pieces[k], found[k]) for k in new if len(pieces[k]) <= LONGEST)
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text and the end id, as little-endian unsigned 32-bit integers; null counts as empty."""
        raw, at = T.utf8(texts)
        starts, plain = _pieces(raw, at)
        cut = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(raw)]).dictionary_encode()
        places, pieces = cut.indices.to_numpy(), cut.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist is far slower
        alike = np.zeros(len(pieces), bool)
        alike[places] = plain
        ids = pa.array([*self._ids(pieces, alike), np.array([END_ID], "<u4").tobytes()], pa.large_binary())
        ends = np.searchsorted(starts, at[1:])
        _, offsets, data = ids.take(pa.array(np.insert(places, ends, len(pieces)))).buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.append(0, ends + np.arange(1, len(at)))] // 4
        joined = np.frombuffer(data, "<u4", bounds[-1])
        return [joined[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of one text and the end id."""
        return self.encode(pa.array([text], pa.string()))[0]


#: How byte-level vocabularies cut a text before they merge bytes.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space this long overflows the stack of the fast matcher.
_BLANK = re.compile(r"\s{100000}")


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteEncoder:
    """Encodes texts as plain text, with the merges of a byte-level tokenizer file and a faster library than its own."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        one = byte_characters()
        #: bytes of each token by id
        self.tokens = {k: bytes(map(one.__getitem__, t)) for t, k in vocabulary.items() if all(c in one for c in t)}
        self.fast = tiktoken.Encoding("merges", pat_str=_CUT, mergeable_ranks={t: k for k, t in self.tokens.items()}, special_tokens={})
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if len(text) >= 100_000 and _BLANK.search(text):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
