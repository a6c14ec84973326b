"""Column expressions shared by every job."""

from tradeloom.functions.price import parse_price, price_unit, price_parses
from tradeloom.functions.text import strip_unicode, trim_spaces, slugify
from tradeloom.functions.responses import response_class, is_usable, is_blocked, BLOCK_MARKER

__all__ = [
    "parse_price", "price_unit", "price_parses",
    "strip_unicode", "trim_spaces", "slugify",
    "response_class", "is_usable", "is_blocked", "BLOCK_MARKER",
    
]
