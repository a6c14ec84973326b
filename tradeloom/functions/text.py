"""White-space and slug rules.

Two trimming rules exist in the catalog data:

- ``trim_spaces`` removes U+0020 only, as the product job does; tabs, newlines and no-break spaces stay.
- ``strip_unicode`` removes every character that Python's ``str.strip()`` treats as white space, as the crawl stages
  and the batch slugs do.
"""

from __future__ import annotations

import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def unicode_whitespace() -> str:
    """Every code point for which ``str.isspace()`` is true, built from the Unicode tables."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def strip_unicode(c) -> Column:
    """Strip Unicode white space at both ends (the rule of ``str.strip()``)."""
    return F.btrim(_col(c), F.lit(unicode_whitespace()))


def trim_spaces(c) -> Column:
    """Trim U+0020 spaces at both ends and nothing else."""
    return F.btrim(_col(c), F.lit(" "))


def slugify(c) -> Column:
    """Batch slug: strip, lower-case, then each run outside ``[a-z0-9]`` becomes one ``_``; edge underscores stay."""
    return F.regexp_replace(F.lower(strip_unicode(_col(c).cast("string"))), r"[^a-z0-9]+", "_")


def duckdb_strip_unicode(expr: str) -> str:
    """The same strip as a DuckDB SQL expression, for reference queries."""
    chars = unicode_whitespace().replace("'", "''")
    return f"trim({expr}, '{chars}')"


def duckdb_slugify(expr: str) -> str:
    return f"regexp_replace(lower({duckdb_strip_unicode(expr)}), '[^a-z0-9]+', '_', 'g')"
