"""Token ids of a part of a text, by the tokenizer's own model but without its slow start.

Normalising and splitting cost a tokenizer far more than looking up a short word.  Latin
letters are the same before and after NFC and lower-case one by one, so for parts made of
them the splitting happens here and the model sees whole words.  All other parts go through
the full tokenizer.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

from meshwork.llm.token_count import BYTE_NAMES, PATTERN
from meshwork.llm.vocabulary import PartMemory

def part_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Function from a space-free part to its ids as little-endian unsigned 32-bit numbers."""

    def whole(part: str) -> bytes:
        return np.array(tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    steps = json.loads(tokenizer.to_str())
    # The short way is only right for a tokenizer that splits as it does.
    kinds = [x.get("type") for x in (steps["normalizer"] or {}).get("normalizers", [])]
    if kinds != ["NFC", "Replace", "Lowercase"] or PATTERN not in str(
        [x.get("pattern") for x in (steps["pre_tokenizer"] or {}).get("pretokenizers", [])]
    ).replace("\\\\", "\\"):
        return whole
    split, model = regex.compile(PATTERN), tokenizer.model

    def word_ids(word: str) -> bytes:
        # Printable ASCII characters are their own byte names.
        named = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
        ids = [t.id for t in model.tokenize(named)]
        return struct.pack(f"<{len(ids)}I", *ids)

    words = PartMemory(word_ids)

    def encode(part: str) -> bytes:
        # Letters up to U+024F have no marks to compose; special tokens' names hold "<|"; and
        # what counts as white space differs for control characters.
        if not part.isascii() and max(part) > "ɏ":
            return whole(part)
        lower = part.lower()
        # Most parts are one word, perhaps with one mark or digit behind it.
        if lower.isalpha():
            return words[lower]
        if "<|" in part or not part.isprintable():
            return whole(part)
        if lower[:-1].isalpha():
            return words[lower[:-1]] + words[lower[-1]]
        return b"".join(map(words.__getitem__, split.findall(lower)))

    return encode
