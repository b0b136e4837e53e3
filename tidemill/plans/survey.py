"""Reports over the long-format business survey table.

The table has one row per reported figure and keeps its measure as text
(``1,234``, the suppression marker ``C``, or NULL). Each report filters on raw
columns first, so the filters reach the Parquet scan, then parses the measure
once and aggregates with map-side partial sums.

Strict mode (the default of every report) fails the job on a measure that does
not parse among the rows a report keeps; lenient mode counts it as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemill.functions.numbers import (
    MALFORMED,
    MARKER,
    NULL,
    NUMBER,
    grouped_number,
    only_grouped_numbers,
    scale_exact,
    strip_space,
    value_status,
)
from tidemill.operators.relational import (
    bottom_k_per_group,
    equals,
    in_ignore_case,
    largest_k_per_group,
    not_marked,
    pivot_ranks,
    row_index,
    sort_report,
    stack,
    top_k_per_group,
    union_tagged,
)
from tidemill.session import table_path

SURVEY_COLUMNS = [
    "Year",
    "Industry_aggregation_NZSIOC",
    "Industry_code_NZSIOC",
    "Industry_name_NZSIOC",
    "Units",
    "Variable_code",
    "Variable_name",
    "Variable_category",
    "Value",
    "Industry_code_ANZSIC06",
]
SURVEY_SCHEMA = StructType(
    [StructField("Year", IntegerType(), True)]
    + [StructField(c, StringType(), True) for c in SURVEY_COLUMNS[1:]]
)

# Defaults of the equity report: the variable, the three industries (compared
# lower-cased) and the unit factor applied to the total.
EQUITY_VARIABLE = "Total equity and liabilities"
EQUITY_INDUSTRIES = ("mining", "printing", "construction")
BILLION = 1_000_000_000
DOLLARS = "Dollars"
MARKERS = ("C",)
# The all-industries check: amounts in millions, the industry level that adds up to the total, and the total's own code.
MILLIONS, TOP_LEVEL, TOTAL_CODE = "Dollars (millions)", "Level 1", "99999"

NAME, LEVEL, VARIABLE, UNITS, VALUE = (
    "Industry_name_NZSIOC",
    "Industry_aggregation_NZSIOC",
    "Variable_name",
    "Units",
    "Value",
)


def read_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survey table stored as ``enterprise_survey.parquet`` in ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, "enterprise_survey"))


# --- Q1: equity of three industries -------------------------------------------------------


def equity_rows(
    survey: DataFrame,
    variable: str = EQUITY_VARIABLE,
    industries: Sequence[str] = EQUITY_INDUSTRIES,
    strict: bool = True,
) -> DataFrame:
    """Rows of ``variable`` for the industries (lower-cased name match), with the parsed ``value``."""
    rows = equals(**{VARIABLE: variable}) & in_ignore_case(NAME, industries)
    return _with_value(survey, rows, strict)


def _with_value(survey: DataFrame, rows: Column, strict: bool) -> DataFrame:
    """The kept rows with the parsed ``value``; when ``strict``, one that does not parse fails the job."""
    kept = survey.filter(rows)
    if strict:
        kept = kept.filter(only_grouped_numbers(VALUE, rows, label="Value"))
    return kept.withColumn("value", grouped_number(VALUE))


def equity_by_industry(
    survey: DataFrame,
    variable: str = EQUITY_VARIABLE,
    industries: Sequence[str] = EQUITY_INDUSTRIES,
    scale: int = BILLION,
    strict: bool = True,
) -> DataFrame:
    """Q1a: the scaled total per original industry name, so ``Mining`` and ``MINING`` stay apart."""
    rows = equity_rows(survey, variable, industries, strict)
    return rows.groupBy(NAME).agg(
        scale_exact(F.sum(F.col("value").cast("decimal(20,0)")), scale).alias("total")
    )


def equity_grand_total(
    survey: DataFrame,
    variable: str = EQUITY_VARIABLE,
    industries: Sequence[str] = EQUITY_INDUSTRIES,
    scale: int = BILLION,
    strict: bool = True,
) -> DataFrame:
    """Q1b: one scaled total over all kept rows; always one row, NULL when nothing is kept."""
    rows = equity_rows(survey, variable, industries, strict)
    return rows.agg(scale_exact(F.sum(F.col("value").cast("decimal(20,0)")), scale).alias("total"))


# --- Q2-Q4: totals of dollar rows --------------------------------------------------------


def dollar_rows(
    survey: DataFrame,
    units: str = DOLLARS,
    markers: Sequence[str] = MARKERS,
    strict: bool = True,
) -> DataFrame:
    """Rows in ``units`` (exact match) whose Value is neither NULL nor a marker, with parsed ``value``."""
    return _with_value(survey, equals(**{UNITS: units}) & not_marked(VALUE, markers), strict)


def total_by_variable(survey: DataFrame, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Q2: total per variable name across all industries, levels and years."""
    return dollar_rows(survey, units, strict=strict).groupBy(VARIABLE).agg(F.sum("value").alias("total"))


def total_by_industry_level(survey: DataFrame, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Q3: total per industry name and level, sorted by both with NULLs last."""
    totals = (
        dollar_rows(survey, units, strict=strict)
        .groupBy(NAME, LEVEL)
        .agg(F.sum("value").alias("total"))
        .select(F.col(NAME).alias("Industry_Name"), F.col(LEVEL).alias("Industry_Level"), "total")
    )
    return sort_report(totals, "Industry_Name", "Industry_Level")


def total_by_industry_year(survey: DataFrame, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Q4: yearly total per industry name; no order is promised."""
    return (
        dollar_rows(survey, units, strict=strict)
        .groupBy(NAME, "Year")
        .agg(F.sum("value").alias("total"))
        .select(F.col(NAME).alias("Industry_Name"), "Year", "total")
    )


# --- Q5: each year's largest and smallest rows ---------------------------------------------


def _parsed_dollar_rows(survey: DataFrame, units: str, strict: bool) -> DataFrame:
    return dollar_rows(survey, units, strict=strict).filter(F.col("value").isNotNull())


def dollar_rows_ranked(survey: DataFrame, units: str = DOLLARS, strict: bool = False) -> DataFrame:
    """Number each year's parsed dollar rows from the top (value descending) and the bottom.

    Equal values are ordered by Variable_name ascending, NULL last, in both
    directions. ``top_rank`` comes from one global sort numbered per year by
    :func:`row_index`, so no year is ever sorted inside a single task. Because
    ties use the same name order both ways, ``bot_rank`` follows from it:
    ``bot_rank = top_rank + n - 2 * (first top rank of the value) + 2 - (rows with the value)``.
    """
    rows = _parsed_dollar_rows(survey, units, strict).select(VARIABLE, "Year", "value")
    ranked = row_index(
        rows,
        order=[F.col("value").desc(), F.col(VARIABLE).asc_nulls_last()],
        group=["Year"],
        index_col="top_rank",
        size_col="__n",
    ).withColumn("top_rank", F.col("top_rank") + 1)
    per_value = ranked.groupBy("Year", "value").agg(
        F.min("top_rank").alias("__first"), F.count(F.lit(1)).alias("__equal")
    ).withColumnsRenamed({"Year": "__vy", "value": "__vv"})
    joined = ranked.join(per_value, on=[F.col("Year").eqNullSafe(F.col("__vy")), F.col("value") == F.col("__vv")])
    bot = F.col("top_rank") + F.col("__n") - 2 * F.col("__first") + 2 - F.col("__equal")
    return joined.select(
        VARIABLE,
        "Year",
        "value",
        F.col("top_rank").cast("int").alias("top_rank"),
        bot.cast("int").alias("bot_rank"),
    )


def top_bottom_by_year(survey: DataFrame, k: int = 3, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Q5: per year the names of the k largest and k smallest parsed dollar rows, side by side.

    Two branches, each a ``row_number() <= k`` filter, so each map task trims
    every year to k rows before the shuffle; then one conditional-max pivot.
    """
    rows = _parsed_dollar_rows(survey, units, strict).select(VARIABLE, "Year", "value")
    ties = [F.col(VARIABLE).asc_nulls_last()]
    top = largest_k_per_group(rows, ["Year"], "value", k, ties)
    bottom = bottom_k_per_group(rows, ["Year"], "value", k, ties)
    stacked = union_tagged({"top": top, "bottom": bottom}, column="rank_type")
    slots = {}
    for side, prefix in (("top", "top"), ("bottom", "bottom")):
        for i in range(1, k + 1):
            slots[f"{prefix}_{i}"] = (F.col("rank_type") == side) & (F.col("rank") == i)
    return sort_report(pivot_ranks(stacked, ["Year"], VARIABLE, slots), "Year")


def survey_top_industries_by_year(survey: DataFrame, k: int = 3, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Per year, the k industries with the largest yearly dollar total (ties by name, NULL last)."""
    totals = total_by_industry_year(survey, units, strict).filter(F.col("total").isNotNull())
    ranked = top_k_per_group(
        totals, ["Year"], [F.col("total").desc(), F.col("Industry_Name").asc_nulls_last()], k
    )
    return ranked.select("Year", F.col("rank").cast("int").alias("rank"), "Industry_Name", "total")


def survey_year_over_year(survey: DataFrame, units: str = DOLLARS, strict: bool = True) -> DataFrame:
    """Per industry name and variable, each year's dollar total beside the previous year that has rows.

    Rows are first summed to one total per (industry, variable, year), so the
    window over a series holds one row per year, never raw rows. Years are
    ordered ascending with NULL last; the first year of a series has no
    previous year.
    """
    totals = (
        dollar_rows(survey, units, strict=strict)
        .groupBy(NAME, VARIABLE, "Year")
        .agg(F.sum("value").alias("total"))
    )
    series = Window.partitionBy(NAME, VARIABLE).orderBy(F.col("Year").asc_nulls_last())
    prev_total = F.lag("total").over(series)
    return totals.select(
        F.col(NAME).alias("Industry_Name"),
        VARIABLE,
        "Year",
        "total",
        F.lag("Year").over(series).alias("prev_year"),
        prev_total.alias("prev_total"),
        (F.col("total") - prev_total).alias("change"),
    )


# --- Measure audits -----------------------------------------------------------------------------


def survey_value_parse(survey: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Every row with ``value_status`` (null, marker, number, malformed) and ``value_num``."""
    status = value_status(VALUE, markers)
    return survey.withColumn("value_status", status).withColumn(
        "value_num", F.when(F.col("value_status") == NUMBER, grouped_number(VALUE))
    )


def survey_value_audit(survey: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Per exact Units text, the row count and the count of each value class."""
    parsed = survey.select(UNITS, value_status(VALUE, markers).alias("s"))
    return parsed.groupBy(UNITS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("s") == NULL).alias("n_null"),
        F.count_if(F.col("s") == MARKER).alias("n_marker"),
        F.count_if(F.col("s") == MALFORMED).alias("n_malformed"),
        F.count_if(F.col("s") == NUMBER).alias("n_number"),
    )


def survey_level_reconcile(survey: DataFrame, units: str = MILLIONS, level: str = TOP_LEVEL, total_code: str = TOTAL_CODE,
                           markers: Sequence[str] = MARKERS) -> DataFrame:
    """Per year and variable, the reported all-industries amount beside the sum of the top-level industries that make it up.

    Amounts hidden behind a marker are missing from ``parts_sum``; ``n_hidden`` counts them. A sum
    without any number is NULL, and so is the difference then. Industries are told apart by code, never by name.
    """
    kept = survey_value_parse(survey.filter(equals(**{UNITS: units, LEVEL: level})), markers)
    total = F.coalesce(F.col("Industry_code_NZSIOC") == total_code, F.lit(False))
    sums = kept.groupBy("Year", VARIABLE).agg(
        F.sum(F.when(total, F.col("value_num"))).alias("reported"),
        F.sum(F.when(~total, F.col("value_num"))).alias("parts_sum"),
        F.count_if(~total & (F.col("value_status") == MARKER)).alias("n_hidden"),
    )
    return sums.select("Year", VARIABLE, "reported", "parts_sum", (F.col("parts_sum") - F.col("reported")).alias("difference"), "n_hidden")


def survey_name_variants(survey: DataFrame) -> DataFrame:
    """Industry names that differ only in case or surrounding white space, with their spellings."""
    keyed = survey.filter(F.col(NAME).isNotNull()).select(
        F.lower(strip_space(F.col(NAME))).alias("name_key"), F.col(NAME)
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_set(NAME)).alias("spellings"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.size("spellings") >= 2)
    )


# --- The whole report job ------------------------------------------------------------------------

REPORTS = (
    "equity_by_industry",
    "equity_grand_total",
    "total_by_variable",
    "total_by_industry_level",
    "total_by_industry_year",
    "top_bottom_by_year",
)


def count_unparsed(survey: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """One row: measures that would fail a strict report among the rows the reports keep."""
    unparsed = F.col(VALUE).isNotNull() & grouped_number(VALUE).isNull()
    equity = equals(**{VARIABLE: EQUITY_VARIABLE}) & in_ignore_case(NAME, EQUITY_INDUSTRIES)
    dollars = equals(**{UNITS: DOLLARS}) & not_marked(VALUE, markers)
    return survey.agg(F.count_if(unparsed & (equity | dollars)).alias("n_unparsed"))


def survey_reports(survey: DataFrame, strict: bool = True) -> dict[str, DataFrame]:
    """The six reports of the survey job, by table name."""
    return {
        "equity_by_industry": equity_by_industry(survey, strict=strict),
        "equity_grand_total": equity_grand_total(survey, strict=strict),
        "total_by_variable": total_by_variable(survey, strict=strict),
        "total_by_industry_level": total_by_industry_level(survey, strict=strict),
        "total_by_industry_year": total_by_industry_year(survey, strict=strict),
        "top_bottom_by_year": top_bottom_by_year(survey, strict=strict),
    }


def run_survey_reports(
    spark: SparkSession,
    survey: DataFrame,
    namespace: str,
    location: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write the six reports as tables of ``namespace``, replacing an earlier run's tables.

    In strict mode one scan first checks every measure the reports would parse,
    and a bad one fails the run before any table is written. Returns one row
    per table: ``report`` and ``n_rows``.
    """
    if strict:
        n_bad = count_unparsed(survey).first()["n_unparsed"]
        if n_bad:
            raise ValueError(f"{n_bad} survey Value(s) are not grouped integers; nothing was written")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    # Values were checked above, so lenient parsing now gives the same rows.
    for name, df in survey_reports(survey, strict=False).items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"`{namespace}`.`{name}`")
    counts = [
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name in REPORTS
    ]
    return stack(counts)


# --- Entry points over a folder of tables (lenient, as the stored table holds markers) -------------


def equity_by_industry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q1a over the stored survey table, lenient."""
    return equity_by_industry(read_survey(spark, source_dir), strict=False)


def equity_grand_total_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q1b over the stored survey table, lenient."""
    return equity_grand_total(read_survey(spark, source_dir), strict=False)


def total_by_variable_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q2 over the stored survey table, lenient."""
    return total_by_variable(read_survey(spark, source_dir), strict=False)


def total_by_industry_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q3 over the stored survey table, lenient."""
    return total_by_industry_level(read_survey(spark, source_dir), strict=False)


def total_by_industry_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q4 over the stored survey table, lenient."""
    return total_by_industry_year(read_survey(spark, source_dir), strict=False)


def dollar_rows_ranked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both-ends ranking of dollar rows over the stored survey table."""
    return dollar_rows_ranked(read_survey(spark, source_dir), strict=False)


def top_bottom_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Q5 over the stored survey table, lenient."""
    return top_bottom_by_year(read_survey(spark, source_dir), strict=False)


def survey_top_industries_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three industries per year over the stored survey table, lenient."""
    return survey_top_industries_by_year(read_survey(spark, source_dir), strict=False)


def survey_year_over_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year dollar totals per industry and variable over the stored survey table, lenient."""
    return survey_year_over_year(read_survey(spark, source_dir), strict=False)


def survey_value_parse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value classes of every stored survey row."""
    return survey_value_parse(read_survey(spark, source_dir))


def survey_value_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value class counts per unit of the stored survey table."""
    return survey_value_audit(read_survey(spark, source_dir))


def survey_level_reconcile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-industries amounts of the stored survey table against the sum of their parts."""
    return survey_level_reconcile(read_survey(spark, source_dir))


def survey_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industry name variants of the stored survey table."""
    return survey_name_variants(read_survey(spark, source_dir))


def survey_report_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole survey job over the stored table, lenient, into a fresh folder of the shared root."""
    from tidemill.session import scratch_path

    return run_survey_reports(
        spark, read_survey(spark, source_dir), "survey_reports", scratch_path(spark, "survey_reports"), strict=False
    )


# --- Reference SQL (DuckDB dialect, lenient), used by the tests to check the reports -------------

_PARSED_SURVEY = r"""
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS num
    FROM (SELECT *, regexp_replace(replace("Value", ',', ''), '^\s+|\s+$', '', 'g') AS digits
          FROM enterprise_survey)
),
dollar AS (
    SELECT * FROM parsed WHERE "Units" = 'Dollars' AND "Value" <> 'C'
)"""

EQUITY_BY_INDUSTRY_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT "Industry_name_NZSIOC",
       CAST(CAST(SUM(num) AS DECIMAL(38,0)) * 1000000000 AS DECIMAL(38,0)) AS total
FROM parsed
WHERE "Variable_name" = 'Total equity and liabilities'
  AND lower("Industry_name_NZSIOC") IN ('mining', 'printing', 'construction')
GROUP BY 1
"""

EQUITY_GRAND_TOTAL_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT CAST(CAST(SUM(num) AS DECIMAL(38,0)) * 1000000000 AS DECIMAL(38,0)) AS total
FROM parsed
WHERE "Variable_name" = 'Total equity and liabilities'
  AND lower("Industry_name_NZSIOC") IN ('mining', 'printing', 'construction')
"""

TOTAL_BY_VARIABLE_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT "Variable_name", CAST(SUM(num) AS BIGINT) AS total FROM dollar GROUP BY 1
"""

TOTAL_BY_INDUSTRY_LEVEL_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT "Industry_name_NZSIOC" AS "Industry_Name", "Industry_aggregation_NZSIOC" AS "Industry_Level",
       CAST(SUM(num) AS BIGINT) AS total
FROM dollar GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

TOTAL_BY_INDUSTRY_YEAR_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT "Industry_name_NZSIOC" AS "Industry_Name", "Year", CAST(SUM(num) AS BIGINT) AS total
FROM dollar GROUP BY 1, 2
"""

DOLLAR_ROWS_RANKED_SQL = f"""
WITH {_PARSED_SURVEY},
top AS (
    SELECT "Variable_name", "Year", num,
           row_number() OVER (PARTITION BY "Year" ORDER BY num DESC, "Variable_name" ASC NULLS LAST) AS top_rank
    FROM dollar WHERE num IS NOT NULL
)
SELECT "Variable_name", "Year", num AS value,
       CAST(top_rank AS INTEGER) AS top_rank,
       CAST(top_rank + count(*) OVER (PARTITION BY "Year")
            - 2 * min(top_rank) OVER (PARTITION BY "Year", num) + 2
            - count(*) OVER (PARTITION BY "Year", num) AS INTEGER) AS bot_rank
FROM top
"""

TOP_BOTTOM_BY_YEAR_SQL = f"""
WITH {_PARSED_SURVEY},
ranked AS (
    SELECT "Variable_name", "Year",
           row_number() OVER (PARTITION BY "Year" ORDER BY num DESC, "Variable_name" ASC NULLS LAST) AS t,
           row_number() OVER (PARTITION BY "Year" ORDER BY num ASC, "Variable_name" ASC NULLS LAST) AS b
    FROM dollar WHERE num IS NOT NULL
)
SELECT "Year",
       max(CASE WHEN t = 1 THEN "Variable_name" END) AS top_1,
       max(CASE WHEN t = 2 THEN "Variable_name" END) AS top_2,
       max(CASE WHEN t = 3 THEN "Variable_name" END) AS top_3,
       max(CASE WHEN b = 1 THEN "Variable_name" END) AS bottom_1,
       max(CASE WHEN b = 2 THEN "Variable_name" END) AS bottom_2,
       max(CASE WHEN b = 3 THEN "Variable_name" END) AS bottom_3
FROM ranked GROUP BY "Year" ORDER BY "Year" ASC NULLS LAST
"""

SURVEY_TOP_INDUSTRIES_BY_YEAR_SQL = f"""
WITH {_PARSED_SURVEY},
totals AS (
    SELECT "Industry_name_NZSIOC" AS "Industry_Name", "Year", CAST(SUM(num) AS BIGINT) AS total
    FROM dollar GROUP BY 1, 2
),
ranked AS (
    SELECT "Year", CAST(row_number() OVER (PARTITION BY "Year"
                        ORDER BY total DESC, "Industry_Name" ASC NULLS LAST) AS INTEGER) AS rank,
           "Industry_Name", total
    FROM totals WHERE total IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 3
"""

SURVEY_VALUE_PARSE_SQL = f"""
WITH {_PARSED_SURVEY}
SELECT "Year", "Industry_aggregation_NZSIOC", "Industry_code_NZSIOC", "Industry_name_NZSIOC", "Units",
       "Variable_code", "Variable_name", "Variable_category", "Value", "Industry_code_ANZSIC06",
       CASE WHEN "Value" IS NULL THEN 'null' WHEN "Value" = 'C' THEN 'marker'
            WHEN num IS NOT NULL THEN 'number' ELSE 'malformed' END AS value_status,
       CASE WHEN "Value" IS NOT NULL AND "Value" <> 'C' THEN num END AS value_num
FROM parsed
"""

SURVEY_VALUE_AUDIT_SQL = f"""
WITH {_PARSED_SURVEY},
classed AS (
    SELECT "Units", CASE WHEN "Value" IS NULL THEN 'null' WHEN "Value" = 'C' THEN 'marker'
                         WHEN num IS NOT NULL THEN 'number' ELSE 'malformed' END AS s
    FROM parsed
)
SELECT "Units", count(*) AS n_rows,
       count(*) FILTER (WHERE s = 'null') AS n_null,
       count(*) FILTER (WHERE s = 'marker') AS n_marker,
       count(*) FILTER (WHERE s = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE s = 'number') AS n_number
FROM classed GROUP BY 1
"""

SURVEY_LEVEL_RECONCILE_SQL = f"""
WITH kept AS (
    SELECT *, coalesce("Industry_code_NZSIOC" = '99999', false) AS total FROM ({SURVEY_VALUE_PARSE_SQL})
    WHERE "Units" = 'Dollars (millions)' AND "Industry_aggregation_NZSIOC" = 'Level 1'
)
SELECT "Year", "Variable_name", sum(value_num) FILTER (WHERE total) AS reported,
       sum(value_num) FILTER (WHERE NOT total) AS parts_sum, parts_sum - reported AS difference,
       count(*) FILTER (WHERE NOT total AND value_status = 'marker') AS n_hidden
FROM kept GROUP BY 1, 2
"""

SURVEY_YEAR_OVER_YEAR_SQL = f"""
WITH {_PARSED_SURVEY},
t AS (
    SELECT "Industry_name_NZSIOC" AS "Industry_Name", "Variable_name", "Year", CAST(SUM(num) AS BIGINT) AS total
    FROM dollar GROUP BY 1, 2, 3
)
SELECT "Industry_Name", "Variable_name", "Year", total,
       lag("Year") OVER w AS prev_year, lag(total) OVER w AS prev_total, total - lag(total) OVER w AS change
FROM t
WINDOW w AS (PARTITION BY "Industry_Name", "Variable_name" ORDER BY "Year" ASC NULLS LAST)
"""
