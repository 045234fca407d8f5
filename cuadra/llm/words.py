"""Words between ASCII white space, with A-Z in lower case."""

from __future__ import annotations

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ascii_words(text: str) -> list[bytes]:
    """UTF-8 bytes of each word; letters other than A-Z stay as they are."""
    return text.encode("utf-8").translate(_LOWER).split()
