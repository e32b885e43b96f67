"""Texts as lists of terms: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: For each byte: A-Z lower-cased, other ASCII characters than letters and digits as spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for a null text."""
    return (text or b"").translate(TERM_BYTES).split()


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a string column as UTF-8, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return (value.as_py() for value in column.cast(kind))
