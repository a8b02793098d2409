"""Words of a text, the same for every search over them."""

from __future__ import annotations

#: Letters in lower case, and a space for each ASCII character that is neither letter nor digit.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters as UTF-8; only A-Z are lower-cased. None for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
