"""Column expressions shared by the operators; all run inside the JVM."""

from loanbook.functions.numeric import ratio, round_half_even, r0, r1, r2, r3, r4
from loanbook.functions.amounts import parse_amount, parse_amount_columns
from loanbook.functions.text import collapse_whitespace, trim_unicode

__all__ = [
    "ratio", "round_half_even", "r0", "r1", "r2", "r3", "r4",
    "parse_amount", "parse_amount_columns", "collapse_whitespace", "trim_unicode",
]
