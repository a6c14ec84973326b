"""Upsert of the product table: new rows replace matching keys, other published rows stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.runs import timestamp_literal
from tradeloom.schemas import PRODUCT_KEY


def upsert(published: DataFrame, new: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Merge ``new`` products into ``published`` on the product key (nulls equal, case-sensitive).

    A key in ``new`` takes its leaf list, tag count and ``loaded_at``; a key only in ``published`` keeps its row.
    Deterministic in its inputs, so repeating a merge with the same inputs gives the same table.
    """
    p = published.alias("p")
    n = new.select(*PRODUCT_KEY, "sub_sub_categories", "tags", F.lit(True).alias("_new")).alias("n")
    cond = None
    for k in PRODUCT_KEY:
        c = F.col(f"p.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    joined = p.join(n, cond, "full_outer")
    is_new = F.col("n._new").isNotNull()

    def pick(c):
        return F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"p.{c}")).alias(c)

    return joined.select(
        *[pick(k) for k in PRODUCT_KEY], pick("sub_sub_categories"), pick("tags"),
        F.when(is_new, timestamp_literal(loaded_at)).otherwise(F.col("p.loaded_at")).alias("loaded_at"),
    )
