"""The money grammar on the documented accepted and rejected inputs."""

import pytest
from pyspark.sql import types as T

from loanbook.functions.amounts import parse_amount, with_amounts

ACCEPTED = [
    # Plain numbers, with and without digit separators.
    ("42", 42.0), ("+6 0 5", 605.0), ("\t31.07\n", 31.07), ("3,07,481.25", 307481.25), (".75", 0.75), ("3_400", 3400.0),
    # Debit, credit and parentheses; a debit in parentheses is negated twice in text but once in value.
    ("(68.40)", -68.4), ("915.3 dr.", -915.3), ("77CR", 77.0), ("(61)Dr", 61.0),
    # One leading currency, and a trailing percent sign.
    ("NPR 18", 18.0), ("bdt12", 12.0), ("€ .5", 0.5), ("₨-19", -19.0), ("gbp 4 Dr", -4.0), ("8.5%", 8.5),
]
REJECTED = [None, "", "\t", "unpaid", "~", "7.", "2e5", "0x1F", "9-9", "+-3", "8..1", "६५", "Rs ₹5", "GBP (8)", "-USD 4", "A4 sheet"]


def test_accepted_and_rejected_text(spark):
    rows = [(v,) for v, _ in ACCEPTED] + [(v,) for v in REJECTED]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(parse_amount("raw")).collect()]
    assert got[: len(ACCEPTED)] == [e for _, e in ACCEPTED]
    assert got[len(ACCEPTED):] == [None] * len(REJECTED)


def test_a_column_of_amounts_is_read_by_the_same_grammar(spark):
    plain = [("1,,2", 12.0), (",", None), ("-1,000.50", -1000.5), ("+7", 7.0), ("1-", None), ("1.2.3", None), (".", None), ("5\n", 5.0)]
    cases = ACCEPTED + plain + [(v, None) for v in REJECTED]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "id int, raw string")
    got = with_amounts(df, {"value": "raw"}).select("value", parse_amount("raw").alias("single")).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(e, e) for _, e in cases]


def test_numbers_pass_and_booleans_are_never_amounts(spark):
    df = spark.createDataFrame([(1, 2.5, True), (None, None, False)], "i long, d double, b boolean")
    out = df.select(parse_amount("i", T.LongType()), parse_amount("d", T.DoubleType()),
                    parse_amount("b", T.BooleanType())).collect()
    assert [tuple(r) for r in out] == [(1.0, 2.5, None), (None, None, None)]


@pytest.mark.parametrize("text", ["(68.40)", "915.3 dr."])
def test_signs_are_applied_once(spark, text):
    assert spark.createDataFrame([(text,)], "raw string").select(parse_amount("raw")).first()[0] < 0
