"""Token ids of whole texts from a tokenizer file, as the ``tokenizers`` library gives them.

Byte-level BPE vocabularies are read by ``tiktoken``, which encodes the same vocabulary several times
faster.  Where words end with tokens of their own, a mark byte stands for that end.  Texts with
characters that the two libraries may class differently go through ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BESIDE_LETTERS = r"('(?:s|t|re|ve|m|ll|d)|\pN|[^ \pL\pN]+)"
_END = "\x1f"
#: Blanks that only Python counts as such, the mark itself, a letter whose lower case depends on its
#: place, and blocks with letters that only newer versions of Unicode know.
_DISPUTED = re.compile("[\x1c-\x1f\u03a3\u1c80-\u1c8f\ua7c0-\ua7ff\U00010000-\U0001efff]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_by_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, the others follow 255."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding.

    The vocabulary must be a byte-level BPE whose ids follow its merges, either one that keeps white space
    or one in lower case whose words end with ``</w>``.
    """

    def __init__(self, path: str):
        self.path, self.fast, self.library = path, None, None

    def __reduce__(self):
        return TextEncoder, (self.path,)

    def _start(self) -> None:
        if self.fast is not None:
            return
        import tiktoken

        with open(self.path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        letters, ranks = _bytes_by_letter(), {}
        self.marks_ends = content["model"]["end_of_word_suffix"] == "</w>"
        for token, i in content["model"]["vocab"].items():
            if token not in special:
                ends = self.marks_ends and token.endswith("</w>")
                ranks[bytes(map(letters.__getitem__, token[:-4] if ends else token)) + _END.encode() * ends] = i
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.largest = max([*ranks.values(), *special.values()])
        self.begins_with_space = np.zeros(self.largest + 1, bool)
        self.begins_with_space[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self.fast = tiktoken.Encoding("texts", pat_str=f"[^{_END}]+{_END}" if self.marks_ends else _PARTS,
                                      mergeable_ranks=ranks, special_tokens={})

    def _by_library(self, text: str) -> list[int]:
        if self.library is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.library = Tokenizer.from_file(self.path)
            self.library.no_truncation()
            self.library.no_padding()
        return self.library.encode(text, add_special_tokens=False).ids

    def size(self) -> int:
        """One more than the largest id."""
        self._start()
        return self.largest + 1

    def after_space(self) -> np.ndarray:
        """For every id, whether its token begins with a space."""
        self._start()
        return self.begins_with_space

    def _with_ends(self, texts: list[str]) -> list[str]:
        """Lower-cased texts with the mark behind every part and for white space; marks without a part before them count for nothing."""
        plain = [" ".join((t if t.isascii() else unicodedata.normalize("NFC", t)).split()).lower() for t in texts]
        marked = pc.replace_substring_regex(pa.array(plain, pa.large_string()), _BESIDE_LETTERS, rf"{_END}\1{_END}")
        return [t + _END for t in pc.replace_substring(marked, " ", _END).to_pylist()]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first id (one more at the end); a null text is empty."""
        self._start()
        texts = [t or "" for t in texts]
        slow = {i for i, t in enumerate(texts) if self.special.search(t) or self.marks_ends and _DISPUTED.search(t)}
        ready = ["" if i in slow else t for i, t in enumerate(texts)]
        ids = list(map(self.fast.encode_ordinary, self._with_ends(ready) if self.marks_ends else ready))
        for i in slow:
            ids[i] = self._by_library(texts[i])
        bounds = np.cumsum([0, *map(len, ids)])
        return np.fromiter(chain.from_iterable(ids), np.uint32, bounds[-1]), bounds
