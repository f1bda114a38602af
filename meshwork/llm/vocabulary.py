"""Work on words once: ids or counts of a text from a memory of its space-separated parts.

Subword tokenizers never join characters across a space, so a text's result is that of its
parts in a row.  Parts repeat, so each task works most of them out only once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

#: Parts remembered before the memory starts anew, and the longest one remembered, in characters.
#: Text without spaces has parts as long as its lines, which hardly ever repeat.
MOST_PARTS, LONGEST_PART = 200_000, 64


class PartMemory(dict):
    """Results by part; a missing part is worked out by ``work``."""

    def __init__(self, work: Callable[[str], Any]):
        super().__init__()
        self.work = work

    def __missing__(self, part: str) -> Any:
        if len(part) > LONGEST_PART:
            return self.work(part)
        if len(self) >= MOST_PARTS:
            self.clear()
        self[part] = result = self.work(part)
        return result


def space_parts(text: str | None) -> list[str]:
    """Parts between spaces and line breaks, some of them empty; other white space stays inside."""
    return (text or "").replace("\n", " ").split(" ")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
