"""Survey reports: hand-built edge rows, laws between reports, plans, and SQL checks on stored tables."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import bag, duck, plan_text
from tidemill.functions.numbers import grouped_number, value_status
from tidemill.plans import survey as S


def survey_rows(spark, rows):
    """Rows of (Year, Variable_name, Value, Units, Industry_name, level); the other columns are filled in."""
    full = [
        (y, level, "I1", name, units, "V1", var, "Cat", value, "A1")
        for (y, var, value, units, name, level) in rows
    ]
    return spark.createDataFrame(full, S.SURVEY_SCHEMA)


EDGE = [
    (2020, "A", "1,000", "Dollars", "Mining", "Level 1"),
    (2020, "B", "900", "Dollars", "Mining", "Level 1"),
    (2020, "A", "900", "Dollars", "Mining", "Level 3"),
    (2020, "B", "-1,200", "Dollars", "Printing", "Level 1"),
    (2020, "A", "C", "Dollars", "Printing", "Level 1"),
    (2020, "A", None, "Dollars", "Printing", "Level 1"),
    (2021, "B", "5", "Dollars", "Mining", "Level 1"),
    (2022, "A", "7", "dollars", "Mining", "Level 1"),
]


def test_total_by_variable_edge_rows(spark):
    got = {r["Variable_name"]: r["total"] for r in S.total_by_variable(survey_rows(spark, EDGE)).collect()}
    assert got == {"A": 1900, "B": -295}


def test_top_bottom_by_year_edge_rows(spark):
    rows = S.top_bottom_by_year(survey_rows(spark, EDGE)).collect()
    assert [tuple(r) for r in rows] == [
        (2020, "A", "A", "B", "B", "A", "B"),
        (2021, "B", None, None, "B", None, None),
    ]


def test_dollar_rows_ranked_edge_rows(spark):
    rows = {(r["Year"], r["Variable_name"], r["value"]): (r["top_rank"], r["bot_rank"])
            for r in S.dollar_rows_ranked(survey_rows(spark, EDGE)).collect()}
    assert rows[(2020, "A", 1000)] == (1, 4)
    assert rows[(2020, "A", 900)] == (2, 2)  # tie on 900: A before B both ways
    assert rows[(2020, "B", 900)] == (3, 3)
    assert rows[(2020, "B", -1200)] == (4, 1)
    assert rows[(2021, "B", 5)] == (1, 1)


def test_strict_reports_fail_on_malformed_value(spark):
    bad = survey_rows(spark, EDGE + [(2020, "A", "1.5", "Dollars", "Mining", "Level 1")])
    with pytest.raises(Exception, match="not a grouped integer"):
        S.total_by_variable(bad).collect()
    for partial in (S.total_by_variable(bad).select(S.VARIABLE), S.dollar_rows(bad)):
        with pytest.raises(Exception, match="not a grouped integer"):
            partial.count()
    lenient = {r["Variable_name"]: r["total"] for r in S.total_by_variable(bad, strict=False).collect()}
    assert lenient == {"A": 1900, "B": -295}


def test_equity_scaling_is_exact(spark):
    rows = [(2020, S.EQUITY_VARIABLE, "10,000,000,000", "Dollars (millions)", "Mining", "Level 1"),
            (2020, S.EQUITY_VARIABLE, "1", "Dollars", "MINING", "Level 1"),
            (2020, S.EQUITY_VARIABLE, "2", "Dollars", "construction ", "Level 1")]
    df = survey_rows(spark, rows)
    got = {r[S.NAME]: r["total"] for r in S.equity_by_industry(df).collect()}
    assert got == {"Mining": 10**19, "MINING": 10**9}
    assert S.equity_grand_total(df).first()["total"] == 10**19 + 10**9


def test_equity_strict_fails_on_marker_and_empty_input_gives_null_total(spark):
    df = survey_rows(spark, [(2020, S.EQUITY_VARIABLE, "C", "Dollars", "Mining", "Level 1")])
    with pytest.raises(Exception):
        S.equity_by_industry(df).collect()
    empty = survey_rows(spark, [])
    assert S.equity_by_industry(empty).count() == 0
    assert [tuple(r) for r in S.equity_grand_total(empty).collect()] == [(None,)]


def test_value_status_classes(spark):
    values = ["12,3", " 900\n", "S", "1.5", "", "-", "C", None, "-1,200", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "Value string")
    got = [(r[0], r[1]) for r in df.select(value_status("Value"), grouped_number("Value")).collect()]
    assert got == [
        ("number", 123), ("number", 900), ("malformed", None), ("malformed", None), ("malformed", None),
        ("malformed", None), ("marker", None), ("null", None), ("number", -1200), ("malformed", None),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=20))
def test_grouped_number_round_trip(spark, numbers):
    df = spark.createDataFrame([(f"{n:,}",) for n in numbers], "t string")
    assert [r[0] for r in df.select(grouped_number("t")).collect()] == numbers


def test_report_laws_on_stored_table(spark, sf001):
    survey = S.read_survey(spark, sf001)
    parts = S.equity_by_industry(survey, strict=False).agg(F.sum("total")).first()[0]
    assert parts == S.equity_grand_total(survey, strict=False).first()["total"]
    totals = [
        df.agg(F.sum("total")).first()[0]
        for df in (S.total_by_variable(survey, strict=False), S.total_by_industry_level(survey, strict=False),
                   S.total_by_industry_year(survey, strict=False))
    ]
    assert totals[0] == totals[1] == totals[2]
    ranked = S.dollar_rows_ranked(survey)
    per_year = ranked.groupBy("Year").agg(
        F.count("*").alias("n"), F.count_distinct("top_rank").alias("t"), F.count_distinct("bot_rank").alias("b"),
        F.max("top_rank").alias("mt"), F.max("bot_rank").alias("mb"), F.min("top_rank").alias("lt"),
    ).collect()
    assert all(r["n"] == r["t"] == r["b"] == r["mt"] == r["mb"] and r["lt"] == 1 for r in per_year)


def test_sorted_reports_come_back_sorted(spark, sf001):
    survey = S.read_survey(spark, sf001)
    rows = [(r[0], r[1]) for r in S.total_by_industry_level(survey, strict=False).collect()]
    key = lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or "")
    assert rows == sorted(rows, key=key)
    years = [r["Year"] for r in S.top_bottom_by_year(survey, strict=False).collect()]
    assert years == sorted(years, key=lambda y: (y is None, y or 0))


def test_top_k_plan_limits_before_shuffle_and_filters_reach_scan(spark, sf001):
    df = S.top_bottom_by_year(S.read_survey(spark, sf001), strict=False)
    df.collect()
    text = plan_text(df)
    assert "WindowGroupLimit" in text
    q2 = S.total_by_variable(S.read_survey(spark, sf001), strict=False)
    q2.collect()
    assert "EqualTo(Units,Dollars)" in plan_text(q2)
    assert "PythonUDF" not in plan_text(q2) and "ArrowEvalPython" not in plan_text(q2)


def test_year_over_year_skips_gaps_and_sets_nulls_last(spark):
    rows = [
        (2019, "A", "10", "Dollars", "Mining", "Level 1"),
        (2019, "A", "5", "Dollars", "Mining", "Level 3"),
        (2021, "A", "40", "Dollars", "Mining", "Level 1"),
        (2022, "A", "C", "Dollars", "Mining", "Level 1"),
        (None, "A", "7", "Dollars", "Mining", "Level 1"),
        (2020, "A", "1", "dollars", "Mining", "Level 1"),
        (2020, "B", "-3", "Dollars", "Mining", "Level 1"),
    ]
    got = {(r["Variable_name"], r["Year"]): tuple(r)[3:] for r in S.survey_year_over_year(survey_rows(spark, rows)).collect()}
    assert got == {
        ("A", 2019): (15, None, None, None),
        ("A", 2021): (40, 2019, 15, 25),
        ("A", None): (7, 2021, 40, -33),
        ("B", 2020): (-3, None, None, None),
    }


@pytest.mark.parametrize("name", [
    "EQUITY_BY_INDUSTRY", "EQUITY_GRAND_TOTAL", "TOTAL_BY_VARIABLE", "TOTAL_BY_INDUSTRY_LEVEL",
    "TOTAL_BY_INDUSTRY_YEAR", "DOLLAR_ROWS_RANKED", "TOP_BOTTOM_BY_YEAR", "SURVEY_TOP_INDUSTRIES_BY_YEAR",
    "SURVEY_VALUE_PARSE", "SURVEY_VALUE_AUDIT", "SURVEY_YEAR_OVER_YEAR", "SURVEY_LEVEL_RECONCILE",
])
def test_reports_match_reference_sql(spark, sf001, name):
    job = getattr(S, name.lower() + "_job")
    assert bag(job(spark, sf001).collect()) == bag(duck(sf001).execute(getattr(S, name + "_SQL")).fetchall())


def test_level_reconcile_tells_totals_by_code(spark):
    millions, row = "Dollars (millions)", lambda code, value, var="Sales", level="Level 1", units="Dollars (millions)": (
        2020, level, code, "All industries", units, "V1", var, "Cat", value, "A1")
    rows = [row("99999", "1,000"), row("AA", "400"), row(None, "500"), row("BB", "C"), row("CC", None), row("DD", "9", level="Level 3"),
            row("EE", "9", units=millions.lower()), row("99999", "C", "Costs"), row("AA", "7", "Costs"), row("AA", "x", None)]
    found = S.survey_level_reconcile(spark.createDataFrame(rows, S.SURVEY_SCHEMA))
    assert bag(found.collect()) == bag([(2020, "Sales", 1000, 900, -100, 1), (2020, "Costs", None, 7, None, 0), (2020, None, None, None, None, 0)])


def test_name_variants(spark):
    rows = [(2020, "A", "1", "Dollars", n, "Level 1") for n in ["Mining", "MINING", " mining", "Printing", None]]
    got = [tuple(r) for r in S.survey_name_variants(survey_rows(spark, rows)).collect()]
    assert got == [("mining", [" mining", "MINING", "Mining"], 3)]


def test_report_run_writes_tables_and_strict_fails_before_writing(spark, tmp_out):
    good = survey_rows(spark, [r for r in EDGE if r[2] != "C"] + [(2020, S.EQUITY_VARIABLE, "5", "Dollars", "Mining", "Level 1")])
    counts = {r["report"]: r["n_rows"] for r in S.run_survey_reports(spark, good, "rep_test", f"{tmp_out}/db").collect()}
    assert counts == {"equity_by_industry": 1, "equity_grand_total": 1, "total_by_variable": 3,
                      "total_by_industry_level": 3, "total_by_industry_year": 3, "top_bottom_by_year": 2}
    again = {r["report"]: r["n_rows"] for r in S.run_survey_reports(spark, good, "rep_test", f"{tmp_out}/db").collect()}
    assert again == counts
    bad = survey_rows(spark, EDGE + [(2019, "A", "S", "Dollars", "Mining", "Level 1")])
    with pytest.raises(ValueError):
        S.run_survey_reports(spark, bad, "rep_test_bad", f"{tmp_out}/bad")
    assert not spark.catalog.databaseExists("rep_test_bad")
