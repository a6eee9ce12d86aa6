"""Expressions for parsing raw CSV text when columns must be resolved from each file's own header.

Quotes inside a quoted field are escaped by doubling. A stray quote is treated as literal text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def opens_quoted_field(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    sep_pattern = re.escape(separator)
    field_pattern = rf"(?>{_QUOTED_FIELD_PATTERN}(?={sep_pattern})|[^{sep_pattern}]*+)"
    unclosed = r'"(?:[^"]++|"")*+\z'
    return line.rlike(rf"\A(?:(?!{unclosed}){field_pattern}{sep_pattern})*+{unclosed}")


def closes_quoted_field(line: Column, separator: str) -> Column:
    """Check whether a line that starts inside a quoted field closes that field correctly."""
    return line.rlike(rf'\A(?:[^"]++|"")*+"(?:{re.escape(separator)}|\r?\z)')


def has_unescaped_quote(line: Column) -> Column:
    """Check for an unescaped quote, meaning the line cannot be entirely inside a quoted field."""
    return F.replace(line, F.lit('""')).contains('"')


def has_unbalanced_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning a field may continue on the next line."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def split_fields(line: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    sep_pattern = re.escape(separator)
    field_pattern = F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{sep_pattern}]*+){sep_pattern}")
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), field_pattern
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, sep_pattern)
    )


def unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(is_quoted, unescaped).otherwise(field)


def parse_header(header: Column, separator: str) -> Column:
    """Parse a header into column names, stripping any byte-order mark (BOM)."""
    return F.transform(
        split_fields(F.regexp_replace(header, r"\A\uFEFF", ""), separator), unquote
    )
