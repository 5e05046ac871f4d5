"""Words of texts as UTF-8 bytes: runs of digits, letters and anything beyond ASCII, only A-Z lower-cased."""

from __future__ import annotations

_LOWER = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def byte_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; a null text has none."""
    return (text or "").encode().lower().translate(_LOWER).split()
