"""URL resolution. Spark has no built-in relative-reference resolver, so this is an Arrow-batched Python helper over
``urllib.parse.urljoin``; it runs only on taxonomy rows, never on the listing-sized tables."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def join_url(base, href):
    """Resolve ``href`` against ``base``; a null or empty href gives the base and a malformed one stays as it is."""
    if base is None:
        return None
    if href is None or href == "":
        return base
    try:
        return urljoin(base, href)
    except ValueError:
        return href


@pandas_udf(StringType())
def _resolve(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([join_url(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_url(base, href) -> Column:
    b = F.col(base) if isinstance(base, str) else base
    h = F.col(href) if isinstance(href, str) else href
    return _resolve(b, h)


def leaf_url(fname, base_url: str) -> Column:
    """``fname + '.html'`` resolved against the leaf base URL; null when ``fname`` is missing."""
    f = F.col(fname) if isinstance(fname, str) else fname
    return F.when(f.isNotNull(), resolve_url(F.lit(base_url), F.concat(f, F.lit(".html"))))


from tradeloom._shipping import ship_by_value

ship_by_value(__name__)
