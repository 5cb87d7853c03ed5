"""Complete yearly series from the values scattered over bucket objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.versions import latest_per_key
from quarry.plans.bucket import SQL_ELEMENTS, objects
from quarry.sources.json_objects import indicator_elements

#: A decimal number with optional exponent and surrounding spaces.
NUMBER = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"
SERIES = ["indicator", "country_code"]


def known_values(elements: DataFrame) -> DataFrame:
    """(indicator, country_code, year, value): the latest finite value of each year from 1
    to 9999.  The indicator is the part of the object key after its first '/'."""
    number = F.when(F.col("value").rlike(NUMBER), F.trim("value").try_cast("double"))
    typed = elements.withColumns({"indicator": F.get(F.split("object_key", "/"), 1), "value": number})
    usable = typed.where(F.col("country_code").isNotNull() & F.col("year").between(1, 9999) & (F.abs("value") < float("inf")))
    return latest_per_key(usable, [*SERIES, "year"], ["last_modified", "object_key", "pos"], ["value"]).select(*SERIES, "year", "value")


def fill_years(known: DataFrame) -> DataFrame:
    """Add the years missing between known ones, on the straight line between the nearest
    two, and ``interpolated``.  A series has one row a year, so it fits one task."""
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    after = F.lead(F.struct("year", "value")).over(by_year)
    spans = known.select("*", after.alias("next")).withColumn("gap", F.coalesce(F.col("next.year") - F.col("year"), F.lit(1)))
    years = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("step"))
    share = F.col("step") / F.col("gap")
    between = F.col("value") * (1 - share) + F.col("next.value") * share
    known_year = F.col("step") == 0
    return years.select(*SERIES, (F.col("year") + F.col("step")).alias("year"), F.when(known_year, F.col("value")).otherwise(between).alias("value"), (~known_year).alias("interpolated"))


def indicator_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A value for every year of each indicator and country, interpolated where none is known."""
    return fill_years(known_values(indicator_elements(objects(spark, data_dir))))


INDICATOR_YEARLY_SERIES_SQL = f"""
WITH e AS (SELECT *, split_part(object_key, '/', 2) AS indicator, CASE WHEN regexp_matches(value, '{NUMBER}') THEN TRY_CAST(trim(value) AS DOUBLE) END AS number FROM ({SQL_ELEMENTS})),
k AS (SELECT indicator, country_code, year, number AS value FROM e WHERE country_code IS NOT NULL AND year BETWEEN 1 AND 9999 AND isfinite(number)
      QUALIFY row_number() OVER (PARTITION BY indicator, country_code, year ORDER BY last_modified DESC, object_key DESC, pos DESC) = 1),
y AS (SELECT indicator, country_code, unnest(generate_series(min(year), max(year))) AS year FROM k GROUP BY indicator, country_code),
b AS (SELECT y.*, p.year AS y0, p.value AS v0 FROM y ASOF JOIN k p ON y.indicator = p.indicator AND y.country_code = p.country_code AND y.year >= p.year),
a AS (SELECT b.*, n.year AS y1, n.value AS v1 FROM b ASOF JOIN k n ON b.indicator = n.indicator AND b.country_code = n.country_code AND b.year <= n.year)
SELECT indicator, country_code, CAST(year AS INTEGER) AS year, CASE WHEN y0 = y1 THEN v0 ELSE v0 + (v1 - v0) * (year - y0) / (y1 - y0) END AS value, y0 <> y1 AS interpolated FROM a
"""
