"""Words of whole texts as lower-cased UTF-8 bytes."""

from __future__ import annotations


def _table(kept: bytes) -> bytes:
    """Maps A-Z to a-z and every ASCII character outside ``kept`` to a blank; all other characters stay."""
    lower = bytes(range(256)).lower()
    return bytes(c if c >= 0x80 or c in kept else 0x20 for c in lower)


LETTERS = bytes(range(ord("a"), ord("z") + 1))
_WORDS = _table(LETTERS + b"0123456789")
_TERMS = _table(LETTERS)


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters; none for NULL."""
    return (text or b"").translate(_WORDS).split()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters; none for NULL."""
    return (text or b"").translate(_TERMS).split()
