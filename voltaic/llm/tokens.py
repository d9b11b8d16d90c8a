"""Token ids of whole texts with the ``tokenizers`` library, encoding each distinct word once.

Encoding repeats the same few words over and over.  For tokenizers that lower
their input, drop white space and split it by a pattern (as CLIP's does), the
ids of a text are those of its words in order, so each distinct word goes
through the library's model once and is looked up afterwards.  Texts with
characters beyond Latin-1, unusual spaces or special tokens, and all texts of
other kinds of tokenizers, go through the library whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Words kept between batches, about 200 bytes each; beyond it the memory is emptied and refilled.
CACHE_WORDS = 1_000_000
#: Longest stretch of text, in characters, that the library encodes in one call.
LONGEST = 200_000

#: What sends a text through the library whole.
_BEYOND = "[^\t\n\r -~\u00a1-\u00ff]|<\\|"

_loaded: dict[str, "Encoder"] = {}


def default_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "Encoder":
    """The encoder of a tokenizer file, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins for the 256 bytes, as byte-level BPE vocabularies spell them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder:
    """``encode`` gives the library's ids (``add_special_tokens=False``) for a column of texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.pattern = self._pattern(parts)
        self.split = regex.compile(self.pattern or "").findall
        self.known: dict[str, bytes] = {}
        self.letters = _byte_letters()
        self.beyond = regex.compile(_BEYOND).search

    @staticmethod
    def _pattern(parts: dict) -> str | None:
        """The split pattern, if texts may be encoded piece by piece."""
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
        cleaned = [x["type"] for x in (parts.get("normalizer") or {}).get("normalizers", [])]
        if cleaned != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]:
            return None
        split, byte_level = steps
        plain = split["behavior"] == "Removed" and split["invert"] and not byte_level["add_prefix_space"] and not byte_level["use_regex"]
        return split["pattern"].get("Regex") if plain else None

    def _ids(self, word: str) -> bytes:
        """Ids (32 bits each) of a lower-case word: of its pieces, where the pattern splits it."""
        ids = self.known.get(word)
        if ids is None:
            pieces = self.split(word)
            if pieces == [word]:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                ids = array("I", [x.id for x in self.library.model.tokenize(spelled)]).tobytes()
            else:
                ids = b"".join(map(self._ids, pieces))
            self.known[word] = ids
        return ids

    def _whole(self, text: str) -> np.ndarray:
        parts, first = [], 0
        while first < len(text):
            last = len(text) if len(text) - first <= LONGEST else text.rfind(" ", first + 1, first + LONGEST)
            last = last if last > first else len(text)
            parts.append(np.array(self.library.encode(text[first:last], add_special_tokens=False).ids, np.uint32))
            first = last
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin."""
        lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        coded = lists.flatten().dictionary_encode()
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        rows = [self._ids(word) for word in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        table = np.frombuffer(b"".join(rows), np.uint32)
        begins = np.cumsum(sizes) - sizes
        used = coded.indices.to_numpy(zero_copy_only=False)
        each = sizes[used]
        ends = np.cumsum(each)
        at = np.repeat(begins[used] - (ends - each), each) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))]
        return table[at], bounds

    def count(self, texts: list[str]) -> list[int]:
        """The number of ids of each of a few short texts, without the cost of Arrow columns."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        return [len(self._whole(text)) if self.pattern is None or self.beyond(text) else sum(len(self._ids(word)) for word in text.lower().split()) // 4
                for text in texts]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if self.pattern is None:
            whole = np.ones(len(texts), bool)
        else:
            whole = pc.match_substring_regex(texts, _BEYOND).to_numpy(zero_copy_only=False)
        ids, bounds = self._by_word(texts.filter(pa.array(~whole))) if not whole.all() else (None, None)
        i = 0
        for row, alone in enumerate(whole):
            if alone:
                yield self._whole(texts[row].as_py())
            else:
                yield ids[bounds[i]:bounds[i + 1]]
                i += 1
