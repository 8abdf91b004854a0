"""Words of letters and digits, for operators that count or look up words."""

from __future__ import annotations

# Digits, letters and all bytes of characters beyond ASCII stay, A-Z in lower case;
# every other byte ends a word.
_KEPT = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, repeats included; a null text has none."""
    return text.translate(_KEPT).split() if text else []
