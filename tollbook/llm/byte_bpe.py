"""What byte-level BPE vocabularies share: splitting texts and naming bytes."""

from __future__ import annotations

import base64
import re

import regex

#: Where the vocabularies' training split texts; no merge crosses a piece.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space after a visible character always begins a piece.
CUTS = re.compile(r"(?<=\S) ")


def byte_names() -> dict[str, int]:
    """The character by which JSON vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {chr(b): b for b in printable}
    others = (b for b in range(256) if b not in set(printable))
    return names | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines())}
