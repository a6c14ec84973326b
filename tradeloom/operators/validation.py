"""Schema conformance and row checks for raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.functions.price import parse_price

DEFAULT_REQUIRED = ("category", "sub_category", "product", "url")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Fix column order, add missing columns as null, drop extras, and ``try_cast`` to the declared types."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def reject_reason(required=DEFAULT_REQUIRED, price_value: str = "price_value"):
    """``missing_<col>`` for the first null required column, else ``bad_price`` without a parsed price, else null.
    Empty strings and white space count as present."""
    expr = None
    for c in required:
        cond, label = F.col(c).isNull(), F.lit(f"missing_{c}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    bad = F.col(price_value).isNull()
    expr = F.when(bad, F.lit("bad_price")) if expr is None else expr.when(bad, F.lit("bad_price"))
    return expr.otherwise(F.lit(None).cast("string"))


def enforce_schema(df: DataFrame, schema: StructType, required=DEFAULT_REQUIRED) -> DataFrame:
    """Conform rows to a declared schema and label those failing a required-field or price check."""
    return label_listings(df, schema, required)


def label_listings(df: DataFrame, schema: StructType, required=DEFAULT_REQUIRED) -> DataFrame:
    """Conform to ``schema`` and add ``price_value`` and ``reject_reason``; one output row per input row."""
    conformed = conform(df, schema)
    return conformed.withColumn("price_value", parse_price("price")).withColumn(
        "reject_reason", reject_reason(required)
    )
