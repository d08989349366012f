"""Column expressions for splitting delimited lines into fields.

There is no header, quoting, escaping or trimming. Trailing empty fields are dropped; all other
empty fields are kept as values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
_REGEX_METACHARACTERS = r".$|()[{^?*+\\"


def strip_trailing_separators(line: Column, separator: str = TAB) -> Column:
    """Remove trailing separators from the line."""
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    escaped_sep = _escape_separator(separator)
    stripped = F.regexp_replace(line, rf"(?<!{escaped_sep}){escaped_sep}++\z", "")
    # Trailing separators are rare, so only run the regex on lines that have one.
    return F.when(line.endswith(separator), stripped).otherwise(line)


def split(text: Column, separator: str = TAB) -> Column:
    """Split ``text`` on the separator, keeping empty fields."""
    return F.split(text, _escape_separator(separator))


def substring_after_last(text: Column, separator: str = TAB) -> Column:
    """Return the substring after the last separator."""
    return F.substring_index(text, separator, -1)


def substring_before_last(text: Column, separator: str = TAB) -> Column:
    """Return the substring before the last separator. ``text`` must contain the separator."""
    return F.left(
        text,
        F.length(text)
        - F.length(substring_after_last(text, separator))
        - len(separator),
    )


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, the anchor allows no trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def join(*field_arrays: Column) -> Column:
    """Join arrays of fields into one tab-separated line.

    The format has no escaping, so a field that is null or contains a tab or line break fails the
    job instead of misaligning the fields after it.
    """
    fields = F.concat(*field_arrays)
    is_writable = ~F.array_join(fields, "", null_replacement=TAB).rlike(r"[\t\r\n]")
    error_message = F.lit(
        "a field that is null or holds a tab or line break cannot be written as text"
    )
    return F.when(is_writable, F.array_join(fields, TAB)).otherwise(
        F.raise_error(error_message)
    )


def texts(*values: Column | str) -> Column:
    """Cast columns of any type to strings and combine them into an array of fields."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.array(*[column.cast("string") for column in columns])


def _escape_separator(separator: str) -> str:
    """Escape only regex metacharacters, since Java's split has a fast path for plain characters."""
    return "\\" + separator if separator in _REGEX_METACHARACTERS else separator
