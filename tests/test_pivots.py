"""Group summaries, crosstabs and TOTAL rows on small tables with known cells."""

import pytest

from loanbook.operators import pivot as pv


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def _repairs(spark):
    """Workshop repairs made up for the test."""
    return spark.createDataFrame([("Bay 1", "tyre", 12.5), ("Bay 2", "tyre", 40.0), ("Bay 1", "glass", 7.5), ("Bay 3", "paint", 90.0),
                                  ("Bay 2", "tyre", 20.0), ("Bay 3", "glass", 10.0)], "bay string, job string, cost double")


def test_group_summary_sum_average_count(spark):
    out = _rows(pv.group_summary(_repairs(spark), "bay", "cost"), "bay")
    assert [out[b]["sum"] for b in ("Bay 1", "Bay 2", "Bay 3", "TOTAL")] == [20.0, 60.0, 100.0, 180.0]
    assert out["TOTAL"]["average"] == 30.0 and out["TOTAL"]["count"] == 6 and out["TOTAL"]["median"] == 16.25
    assert out["TOTAL"]["is_total"] and not out["Bay 1"]["is_total"]


def test_text_money_and_distinct(spark):
    notes = spark.createDataFrame([("p", "€ 7.50"), ("q", "3 Dr"), ("q", "€ 7.50"), ("p", "void")], "desk string, note string")
    total = _rows(pv.group_summary(notes, "desk", "note"), "desk")["TOTAL"]
    assert total["sum"] == 12.0 and total["count"] == 4 and total["count_distinct"] == 3


def test_a_group_named_total_keeps_its_own_row(spark):
    df = spark.createDataFrame([("TOTAL", 1.0), ("TOTAL", 3.0), ("rest", 50.0)], "desk string, cost double")
    found = {(r.desk, r.is_total): (r["sum"], r["median"]) for r in pv.group_summary(df, "desk", "cost").collect()}
    assert found == {("TOTAL", False): (4.0, 2.0), ("rest", False): (50.0, 50.0), ("TOTAL", True): (54.0, 3.0)}
    assert pv.group_summary(df, "desk", "cost").count() == 3


def test_null_groups_and_errors(spark):
    df = spark.createDataFrame([(None, 1.0), ("A", None)], "city string, amount double")
    out = _rows(pv.group_summary(df, "city", "amount"), "city")
    assert out["(blank)"]["sum"] == 1.0 and out["A"]["sum"] == 0.0 and out["A"]["minimum"] is None
    with pytest.raises(ValueError):
        pv.group_summary(df, "nope", "amount")
    with pytest.raises(ValueError):
        pv.group_summary(df.limit(0), "city", "amount")


def test_crosstab_fills_every_pair(spark):
    cells = {(r.bay, r.job, r.is_total): r["sum"] for r in pv.crosstab(_repairs(spark), "bay", "job", "cost").collect()}
    assert cells[("Bay 2", "tyre", False)] == 60.0 and cells[("Bay 2", "paint", False)] == 0.0
    assert cells[("TOTAL", "glass", True)] == 17.5 and len(cells) == 3 * 3 + 3


def test_crosstab_totals_use_rows_not_cells(spark):
    """A branch named TOTAL keeps its row; zeros that fill empty pairs enter no total."""
    df = spark.createDataFrame([("TOTAL", "pen", "4"), ("TOTAL", "pen", "10"), ("east", "pen", "10"), ("east", "ink", "lost"), (None, "ink", None)],
                               "desk string, item string, cost string")
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in
             pv.crosstab(df, "desk", "item", "cost", ["median", "minimum", "count", "count_distinct"]).collect()}
    assert found == {
        ("TOTAL", "pen", False): (7.0, 4.0, 2, 2), ("TOTAL", "ink", False): (0.0, 0.0, 0, 0),
        ("east", "pen", False): (10.0, 10.0, 1, 1), ("east", "ink", False): (0.0, 0.0, 1, 1),
        ("(blank)", "pen", False): (0.0, 0.0, 0, 0), ("(blank)", "ink", False): (0.0, 0.0, 0, 0),
        ("TOTAL", "pen", True): (10.0, 4.0, 3, 2), ("TOTAL", "ink", True): (0.0, 0.0, 1, 1)}


@pytest.mark.parametrize("dims,aggregates", [(("bay", "bay"), ["sum"]), (("bay", "shift"), ["sum"]), (("bay", "job"), ["mode"])])
def test_crosstab_refuses_wrong_columns_and_aggregates(spark, dims, aggregates):
    with pytest.raises(ValueError):
        pv.crosstab(_repairs(spark), *dims, "cost", aggregates)


def test_crosstab_has_no_limit_on_columns(spark):
    df = spark.range(12_000).selectExpr("'one' AS r", "cast(id AS string) AS c", "1.0D AS v")
    assert pv.crosstab(df, "r", "c", "v").agg({"sum": "sum"}).first()[0] == 24_000


def test_with_total_recomputes_ratio(spark):
    df = spark.createDataFrame([("A", 100.0, 2, 50.0), ("B", 50.0, 3, 16.67)],
                               "branch string, disbursed double, loans long, avg_ticket double")
    total = [r for r in pv.with_total(df, "branch", ["disbursed", "loans"],
                                      {"avg_ticket": ("disbursed", "loans", 2)}).collect() if r.is_total][0]
    assert (total.disbursed, total.loans, total.avg_ticket) == (150.0, 5, 30.0)
