"""Named views and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name and run
    ``query``; Catalyst plans the SQL exactly as it would the DataFrame calls."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
