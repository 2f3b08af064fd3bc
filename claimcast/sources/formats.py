"""Reader and writer options for lossless round trips through text formats."""

from __future__ import annotations

from uuid import uuid4

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Spark reads both unquoted empty fields and nullValue as null. With a random sentinel as
# nullValue, quoted empty fields stay empty strings and no real value is parsed as null.
_READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid4().hex}}
_WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
}


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for ``file_format``. CSV follows RFC 4180 with a header."""
    return dict(_READ_OPTIONS.get(file_format, {}))


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options that round-trip losslessly with :func:`read_options`."""
    return dict(_WRITE_OPTIONS.get(file_format, {}))
