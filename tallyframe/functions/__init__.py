"""Column expressions shared by the operators (all Spark built-ins, no UDF)."""

from tallyframe.functions.numbers import half_up_share, share_decimal, to_decimal
from tallyframe.functions.text import clean_text, list_tokens, normalise_option

__all__ = [
    "clean_text",
    "half_up_share",
    "list_tokens",
    "normalise_option",
    "share_decimal",
    "to_decimal",
]
