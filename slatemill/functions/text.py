"""SQL templates for text: strict number parsing and names derived from paths."""

import hashlib
import re

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"


def strict_integer(field: str) -> str:
    """Return SQL that parses an optional minus and up to 18 ASCII digits, ignoring outer spaces; null if invalid."""
    return rf"IF({field} RLIKE r'^ *{_INTEGER_PATTERN} *\z', CAST(trim({field}) AS BIGINT), NULL)"


def strict_decimal(field: str) -> str:
    """Like :func:`strict_integer`, but allow a fractional part and cast to DOUBLE."""
    return rf"IF({field} RLIKE r'^ *{_INTEGER_PATTERN}(\.[0-9]+)? *\z', CAST(trim({field}) AS DOUBLE), NULL)"


def last_path_segment(path: str) -> str:
    """Return SQL for the text after the last slash, or the whole path if it has none."""
    return f"substring_index({path}, '/', -1)"


def safe_folder_name_sql(value: str) -> str:
    """Return SQL for a filesystem-safe name. Safe values are unchanged; others are hashed with SHA-256."""
    return rf"IF({value} RLIKE r'^{_SAFE_NAME_PATTERN}\z', {value}, concat('~', sha2({value}, 256)))"


def safe_folder_name(text: str) -> str:
    """Return a filesystem-safe name for ``text``. Python equivalent of :func:`safe_folder_name_sql`."""
    return (
        text
        if re.fullmatch(_SAFE_NAME_PATTERN, text)
        else f"~{hashlib.sha256(text.encode()).hexdigest()}"
    )


def normalize_text(text: str) -> str:
    """Return SQL that trims and lowercases text, for matching user input."""
    return f"lower(trim({text}))"
