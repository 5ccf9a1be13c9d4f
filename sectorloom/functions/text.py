"""Expressions that parse and format CSV fields, names, dates and numbers in price exports."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorloom.functions.scalars import column

MISSING_TEXT = "NA"
PADDING_CHARS = " \t"
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"

# Possessive quantifiers prevent backtracking, so matching stays linear on lines of any length.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DMY_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return ~column(line).rlike(f"[^{PADDING_CHARS}]")


def split_fields(line: Column | str) -> Column:
    """Split a CSV line, keeping quotes and padding. An unclosed quote runs to the end of the line."""
    line = column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(field: Column | str) -> Column:
    """Unquote a CSV field and trim its padding."""
    field = column(field)
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    is_plain = ~field.contains('"') & ~field.contains("\t")
    return F.when(is_plain, F.trim(field)).otherwise(
        F.btrim(unquoted, F.lit(PADDING_CHARS))
    )


def has_unclosed_quote(line: Column | str) -> Column:
    """Return true if the line contains an odd number of double quotes."""
    return column(line).contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def quote_field(text: Column | str) -> Column:
    """Format text as a CSV field, quoting it only when necessary."""
    text = column(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\s|\s\z|\A\z'), quoted).otherwise(text)


def is_missing_text(text: Column | str) -> Column:
    """Return true if the text is a missing-value marker: an empty string or ``NA``."""
    return column(text).isin("", MISSING_TEXT)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and replace each whitespace run with an underscore, keeping punctuation."""
    return F.regexp_replace(F.lower(name), WHITESPACE_PATTERN, "_")


def normalize_header(name: str) -> str:
    """Trim a DataFrame column name and apply the same rules as :func:`normalize_name`."""
    return re.sub(WHITESPACE_PATTERN, "_", name.strip(PADDING_CHARS).lower())


def folder_name(name: Column | str) -> Column:
    """Return a readable, filesystem-safe slug with a hash suffix for uniqueness."""
    slug = F.substring(F.regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 60)
    return F.concat_ws("-", slug, F.substring(F.md5(name), 1, 16))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal. A plain cast would also accept ``12.5d``, ``NaN`` and ``0x1p3``."""
    text = column(text)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_dmy_date(text: Column | str) -> Column:
    """Parse a day/month/year date with a four-digit year, such as ``4/1/2023``."""
    ymd_text = F.regexp_replace(column(text), _DMY_DATE_PATTERN, "$3-$2-$1")
    return F.when(column(text).rlike(_DMY_DATE_PATTERN), ymd_text.try_cast("date"))


def coerce_date(value: Column | str) -> Column:
    """Cast a date or a strictly valid ``yyyy-mm-dd`` string to a date; otherwise return null."""
    text = column(value).cast("string")
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
