"""Free-text price parsing.

Rule: take the text before the first ``/``; keep only characters that are Unicode digits (``str.isdigit()``, which
includes superscripts) and ``.``; read decimal digits of any script as their values; parse the rest as a decimal
number and round it to 2 places the way Python rounds the exact binary double (``2.675`` -> ``2.67``). Anything that
does not parse gives null: no digit, two dots, a lone ``.``, or a superscript digit that is kept but is no decimal.

Everything runs as built-in expressions (regexp_replace, translate, try_cast), so the parse stays inside whole-stage
code generation and never calls Python.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character that marks a kept digit which is not a decimal digit (a superscript, say); it makes the numeric cast
# fail. It is a Unicode noncharacter, and any occurrence of it in the input is deleted before marking.
_NOT_DECIMAL = "\uffff"


@lru_cache(maxsize=1)
def _digit_tables() -> tuple[str, str, str]:
    """(regex class body of all digits, translate source, translate target), built from ``unicodedata``."""
    digits = [chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isdigit()]
    src, dst = [], []
    for ch in digits:
        if "0" <= ch <= "9":
            continue
        src.append(ch)
        dst.append(str(unicodedata.decimal(ch)) if ch.isdecimal() else _NOT_DECIMAL)
    ranges = []
    start = prev = ord(digits[0])
    for ch in digits[1:]:
        cp = ord(ch)
        if cp == prev + 1:
            prev = cp
            continue
        ranges.append((start, prev))
        start = prev = cp
    ranges.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    )
    return body, "".join(src), "".join(dst)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_digits(c) -> Column:
    """The kept characters before the first ``/``, with decimal digits of any script mapped to ASCII.

    One ``translate`` pass (a per-character table lookup) maps every non-ASCII digit: decimal digits to their ASCII
    value, other digits to the marker, and deletes markers already present; a regular expression over a four-item
    ASCII class then drops everything else.
    """
    _, src, dst = _digit_tables()
    head = F.substring_index(_col(c), "/", 1)
    mapped = F.translate(head, src + _NOT_DECIMAL, dst)
    return F.regexp_replace(mapped, f"[^0-9.{_NOT_DECIMAL}]", "")


def _round2(value: Column, text: Column) -> Column:
    """Round half-even on the exact binary value; text with at most two decimals is already exact."""
    decimals = F.length(text) - F.instr(text, ".")
    rounded = F.regexp_replace(F.format_number(value, 2), ",", "").try_cast("double")
    return (
        F.when((F.instr(text, ".") == 0) | (decimals <= 2) | F.isnan(value) | (F.abs(value) == float("inf")), value)
        .otherwise(rounded)
    )


def parse_price(c) -> Column:
    """Parse a free-text price into a double rounded to 2 places, or null."""
    text = price_digits(c)
    value = text.try_cast("double")
    return _round2(value, text)


def price_parses(c) -> Column:
    """True when the price text parses under the product rule (null input gives false)."""
    return price_digits(c).try_cast("double").isNotNull()


def price_unit(c) -> Column:
    """The selling unit written after the first ``/``: stripped and lower-cased; null without ``/``."""
    from tradeloom.functions.text import strip_unicode

    col = _col(c)
    after = F.substring(col, F.instr(col, "/") + 1, 1 << 30)
    return F.when(F.instr(col, "/") > 0, F.lower(strip_unicode(after)))


def duckdb_price_digits(expr: str) -> str:
    """Keep the digit characters and dots (one explicit class of every Unicode digit), then map them to ASCII."""
    body, src, dst = _digit_tables()
    head = f"split_part({expr}, '/', 1)"
    dst_sql = dst.replace(_NOT_DECIMAL, "x")
    return f"translate(regexp_replace({head}, '[^{body}.]', '', 'g'), '{src}', '{dst_sql}')"


def duckdb_parse_price(expr: str) -> str:
    """The same rule as a DuckDB SQL expression, for reference queries."""
    d = f"TRY_CAST({duckdb_price_digits(expr)} AS DOUBLE)"
    return f"TRY_CAST(printf('%.2f', {d}) AS DOUBLE)"


def duckdb_price_parses(expr: str) -> str:
    return f"(TRY_CAST({duckdb_price_digits(expr)} AS DOUBLE) IS NOT NULL)"
