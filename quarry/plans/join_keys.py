"""Which columns of several tables share values, to learn how the tables join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import quote
from quarry.plans.crm import SQL_RECORDS, parse_api_pages
from quarry.session import read_table
from quarry.sources.api_pages import RECORD_FIELDS

#: Texts that stand for a missing value.
MISSING = ["", "None"]
#: Longer texts are compared by their SHA-256 digest, so that they are not shuffled whole.
LONGEST_PLAIN = 31


def shared_values(tables: dict[str, DataFrame], missing=MISSING) -> DataFrame:
    """(table_name, column_name, other_table, other_column, distinct_values, shared_values,
    max_matches) for each ordered pair of text columns that share a value.

    Values held by the same columns are counted together before any pair is formed, so the
    work grows with the distinct values and not with the pairs of columns that hold them.
    """
    places = [(name, c) for name, df in tables.items() for c in df.columns]
    number = {place: i for i, place in enumerate(places)}
    cells = reduce(DataFrame.union, [
        df.select(F.inline(F.array(*[F.struct(F.lit(number[name, c]).alias("place"), F.col(quote(c)).alias("value")) for c in df.columns])))
        for name, df in tables.items()])
    plain = F.octet_length("value") <= LONGEST_PLAIN
    key = F.when(plain, F.col("value").cast("binary")).otherwise(F.unhex(F.sha2("value", 256)))
    counted = cells.where(F.col("value").isNotNull() & ~F.col("value").isin(missing)).groupBy(key.alias("key"), "place").agg(F.count(F.lit(1)).alias("rows"))

    holders = counted.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "rows"))).alias("held"))
    alike = (holders.select(F.col("held.place").alias("places"), F.inline("held"))
             .groupBy("places", "place").agg(F.count(F.lit(1)).alias("values"), F.max("rows").alias("rows")))
    pairs = (alike.select(F.explode("places").alias("one"), F.col("place").alias("other"), "values", "rows")
             .groupBy("one", "other").agg(F.sum("values").alias("shared_values"), F.max("rows").alias("max_matches")))
    own = pairs.where("one = other").select("one", F.col("shared_values").alias("distinct_values"))
    names = F.array(*[F.struct(F.lit(name).alias("table"), F.lit(c).alias("column")) for name, c in places])
    one, other = F.get(names, F.col("one")), F.get(names, F.col("other"))
    return pairs.where("one <> other").join(own, "one").select(
        one["table"].alias("table_name"), one["column"].alias("column_name"), other["table"].alias("other_table"), other["column"].alias("other_column"),
        "distinct_values", "shared_values", "max_matches")


def join_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the CRM tables and the staging dump that share values."""
    return shared_values({"crm_archive": read_table(spark, data_dir, "crm_archive"), "crm_pages": parse_api_pages(spark, data_dir).select(*RECORD_FIELDS),
                          "risk_staging": read_table(spark, data_dir, "risk_staging")})


_SQL_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS t, c, v FROM ({source} UNPIVOT (v FOR c IN (COLUMNS(*))))"
    for name, source in (("crm_archive", "FROM crm_archive"), ("risk_staging", "FROM risk_staging"),
                         ("crm_pages", f"FROM (SELECT {', '.join(RECORD_FIELDS)} FROM ({SQL_RECORDS}))")))
JOIN_KEY_CANDIDATES_SQL = f"""
WITH n AS MATERIALIZED (SELECT t, c, v, count(*) AS n FROM ({_SQL_CELLS}) WHERE v NOT IN ('', 'None') GROUP BY ALL),
d AS (SELECT t, c, count(*) AS d FROM n GROUP BY ALL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS other_table, b.c AS other_column, any_value(d.d) AS distinct_values, count(*) AS shared_values, max(b.n) AS max_matches
FROM n a JOIN n b ON a.v = b.v AND (a.t <> b.t OR a.c <> b.c) JOIN d ON d.t = a.t AND d.c = a.c GROUP BY ALL
"""
