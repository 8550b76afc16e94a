"""Expressions for parsing and validating the comma-separated fields of a report line."""

# An integer is an optional sign and ASCII digits. Unlike $, \z rejects a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
# Allow only the characters from + to 9, which include comma and minus. Matching a single range is
# several times faster than matching a pattern per field.
UNPADDED_PATTERN = r"^[+-9]+\z"


def is_integer(text: str) -> str:
    """Return a SQL predicate for integer syntax. A cast alone would also accept padding."""
    return f"{text} RLIKE r'{INTEGER_PATTERN}'"


def is_unpadded(line: str) -> str:
    """Return a SQL predicate for the common case: no field is padded, so plain casts are safe."""
    return f"{line} RLIKE r'{UNPADDED_PATTERN}'"


def field_parse_error(text: str) -> str:
    """Return SQL giving the reason the text fails to parse as a BIGINT, or null if it is valid."""
    return f"""CASE WHEN {text} IS NULL THEN 'missing'
                    WHEN {text} = '' THEN 'empty'
                    WHEN NOT {is_integer(text)} THEN 'not_integer'
                    WHEN try_cast({text} AS BIGINT) IS NULL THEN 'overflow' END"""
