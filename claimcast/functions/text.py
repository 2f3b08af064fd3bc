"""Strict parsers for manually entered dates and numbers. Invalid input gives null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, when

# The patterns end in \z because $ would also match before a trailing newline.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_date(text: Column | str) -> Column:
    """Parse an ISO (``2021-04-01``) or US (``4/1/2021``) date, ignoring surrounding spaces."""
    trimmed = trim(text)
    return (
        when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed)
        .when(
            trimmed.rlike(_US_DATE_PATTERN),
            regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
        )
        .try_cast("date")
    )


def parse_number(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and decimal part, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(_NUMBER_PATTERN), trimmed).try_cast("double")
