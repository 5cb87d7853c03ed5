"""Where personal data lie, to answer privacy requests and to check masking."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import quote
from quarry.plans.crm import SQL_RECORDS, parse_api_pages
from quarry.session import read_table

PERSON_COLUMNS = ["OwnerId", "CreatedById", "LastModifiedById"]
#: Texts that stand for a missing person.
NOBODY = ["", "None"]


def value_inventory(tables: dict[str, DataFrame], columns, id_col: str = "Id", missing=NOBODY) -> DataFrame:
    """(person_id, table_name, column_name, rows, record_ids): each text in ``columns`` of
    the named tables, in how many rows it stands there, and with how many different ids.

    Rows are counted per record first, so a person whom many records name is counted in
    many places at once.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).alias("person_id")) for c in columns]))
    every = reduce(DataFrame.union, [df.select(F.lit(name).alias("table_name"), F.col(quote(id_col)).alias("id"), cells.alias("cell")) for name, df in tables.items()])
    named = every.select("table_name", "id", "cell.*").where(F.col("person_id").isNotNull() & ~F.col("person_id").isin(missing))
    place = ["person_id", "table_name", "column_name"]
    return (named.groupBy(*place, "id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*place).agg(F.sum("n").alias("rows"), F.count("id").alias("record_ids")))


def person_data_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each person's user id occurs in the landed data."""
    tables = {"crm_archive": read_table(spark, data_dir, "crm_archive"), "crm_pages": parse_api_pages(spark, data_dir),
              "risk_staging": read_table(spark, data_dir, "risk_staging")}
    return value_inventory(tables, PERSON_COLUMNS)


PERSON_DATA_INVENTORY_SQL = " UNION ALL ".join(f"""
SELECT {column} AS person_id, '{name}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(DISTINCT Id) AS record_ids
FROM {source} WHERE {column} NOT IN ('', 'None') GROUP BY {column}"""
    for name, source in (("crm_archive", "crm_archive"), ("crm_pages", f"({SQL_RECORDS})"), ("risk_staging", "risk_staging")) for column in PERSON_COLUMNS)
