"""Byte-level vocabulary files."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies split text before merging: contractions, then
#: letters, numbers or marks with the space before them, then white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is visible, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class ByteVocabulary:
    """The ids that the tokenizers library gives for a byte-level vocabulary whose
    ids follow the order of its merges.

    Plain text takes the faster encoder; text that holds one of the special
    strings, or white space too long for that encoder, goes to the library itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        self.special = [t["content"] for t in stated["added_tokens"]]
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        byte = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes([byte[c] for c in t]): i for t, i in stated["model"]["vocab"].items() if t not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if not any(s in text for s in self.special):
            try:
                return self.plain.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # the pattern ran out of stack
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
