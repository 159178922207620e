"""The money grammar for text exports, as native Spark expressions.

A value is trimmed and must contain an ASCII digit. Then, in order: a
trailing ``Cr``/``Dr`` (any case, optional dot) is dropped and ``Dr``
negates; enclosing parentheses are dropped and negate; one leading
currency marker is dropped when a digit, ``(``, ``.`` or sign follows;
a trailing ``%`` is dropped without dividing; commas, spaces and
underscores are removed. What is left must be a signed plain decimal.
Anything else is NULL. Numeric columns pass through unchanged and
booleans are never amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.text import trim_unicode

# Bank suffixes: credit (Cr) keeps the sign, debit (Dr) negates it.
CR_DR_SUFFIX = r"(?iU)\s*(cr|dr)\.?$"
# Currency markers accepted in front of a number:
# Rs, Rs., INR, NPR, BDT, USD, EUR, GBP, ₹, $, €, £, ₨.
CURRENCY_PREFIX = r"(?iU)^(rs\.?|inr|npr|bdt|usd|eur|gbp|[₹$€£₨])\s*(?=[0-9(.+-])"
# A character that only the full grammar can accept; text without any is read as it stands, less its commas.
NOT_PLAIN = r"[^0-9,.+-]"
# What may remain: optional sign, digits, optional fraction (".5" passes, "5." fails).
PLAIN_DECIMAL = r"^[+-]?[0-9]*(\.[0-9]+)?$"
# The same with at least one digit, which every accepted amount has.
DECIMAL_WITH_DIGIT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def parse_amount_text(c) -> Column:
    """Parse a text column into a double under the money grammar (NULL when rejected).

    Each step rewrites the previous text once with a pattern, so the
    expression stays linear in the number of steps and compiles into one
    small generated function.
    """
    raw = F.col(c) if isinstance(c, str) else c
    text = trim_unicode(raw.cast("string"))
    debit = F.lower(F.regexp_extract(text, CR_DR_SUFFIX, 1)) == F.lit("dr")
    unsuffixed = trim_unicode(F.regexp_replace(text, CR_DR_SUFFIX, ""))
    enclosed = unsuffixed.rlike(r"(?s)^\(.*\)$")
    inner = trim_unicode(F.regexp_replace(unsuffixed, r"(?s)^\((.*)\)$", "$1"))
    bare = trim_unicode(F.regexp_replace(F.regexp_replace(inner, CURRENCY_PREFIX, ""), "%$", ""))
    digits = F.translate(bare, ", _", "")
    number = F.when(digits.rlike(DECIMAL_WITH_DIGIT), digits.try_cast("double"))
    return number * F.when(debit != enclosed, F.lit(-1.0)).otherwise(F.lit(1.0))


def parse_amount(c, data_type: T.DataType | None = None) -> Column:
    """Amount expression for a column of any type.

    Numbers are cast to double, booleans give NULL and everything else goes
    through the text grammar. Pass the column's type when known so numeric
    columns skip the text path.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, T.BooleanType):
        return F.lit(None).cast("double")
    if isinstance(data_type, T.NumericType):
        return col.cast("double")
    return parse_amount_text(col)


def with_amounts(df: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Add parsed amount columns ``{new_name: source_column}`` in staged projections.

    Each grammar step is its own projection over the previous step's column,
    and an expensive column read twice by the next step is not inlined
    into it, so every step runs once per value instead of once per use.
    Plain numbers, most of all amounts, skip the steps: their text is NULL there.
    Numeric sources are cast directly and booleans give NULL.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    text_cols = {new: src for new, src in sources.items()
                 if not isinstance(types[src], (T.NumericType, T.BooleanType))}
    direct = {new: parse_amount(F.col(f"`{src}`"), types[src]) for new, src in sources.items() if new not in text_cols}
    keep = [F.col(f"`{c}`") for c in df.columns]
    tags = {new: f"_amt{i}" for i, new in enumerate(text_cols)}
    texts = {n: F.col(f"`{src}`").cast("string") for n, src in text_cols.items()}
    cur = df.select(*keep, *[F.when(text.rlike(NOT_PLAIN), trim_unicode(text)).alias(f"{tags[n]}_t")
                             for n, text in texts.items()])
    step = {}
    for n in text_cols:
        t = F.col(f"{tags[n]}_t")
        step[f"{tags[n]}_dr"] = F.lower(F.regexp_extract(t, CR_DR_SUFFIX, 1)) == F.lit("dr")
        step[f"{tags[n]}_u"] = trim_unicode(F.regexp_replace(t, CR_DR_SUFFIX, ""))
    cur = cur.withColumns(step)
    step = {}
    for n in text_cols:
        u = F.col(f"{tags[n]}_u")
        step[f"{tags[n]}_e"] = u.rlike(r"(?s)^\(.*\)$")
        step[f"{tags[n]}_in"] = trim_unicode(F.regexp_replace(u, r"(?s)^\((.*)\)$", "$1"))
    cur = cur.withColumns(step)
    step = {}
    for n in text_cols:
        inner = F.col(f"{tags[n]}_in")
        bare = trim_unicode(F.regexp_replace(F.regexp_replace(inner, CURRENCY_PREFIX, ""), "%$", ""))
        step[f"{tags[n]}_d"] = F.coalesce(F.translate(bare, ", _", ""), F.translate(texts[n], ",", ""))
    cur = cur.withColumns(step)
    out = {}
    for n in text_cols:
        d, tag = F.col(f"{tags[n]}_d"), tags[n]
        sign = F.when(F.col(f"{tag}_dr") != F.col(f"{tag}_e"), F.lit(-1.0)).otherwise(F.lit(1.0))
        out[n] = F.when(d.rlike(DECIMAL_WITH_DIGIT), d.try_cast("double")) * sign
    out.update(direct)
    cur = cur.withColumns(out)
    temps = [c for c in cur.columns if c.startswith("_amt")]
    return cur.drop(*temps)


def parse_amount_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the named columns by their parsed amounts, keeping column order."""
    parsed = with_amounts(df, {f"__parsed_{c}": c for c in columns})
    return parsed.select(*[F.col(f"`__parsed_{c}`").alias(c) if c in columns else F.col(f"`{c}`")
                           for c in df.columns])
