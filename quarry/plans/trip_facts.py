"""Valid trips as a fact table with a dimension of trip kinds, ready for reporting."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import plain_number
from quarry.plans.trips import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_VALIDATION_QUARANTINE_SQL, sql_number, trips, validate, vendor_of
from quarry.session import scratch_path
from quarry.sinks.landing import overwrite_parquet

#: Trips that agree in these are of one kind.
KIND = ["vendor", "passenger_count", "RatecodeID", "store_and_fwd_flag", "payment_type"]
KIND_SCHEMA = "kind_key bigint, vendor bigint, " + ", ".join(f"{c} string" for c in KIND[1:])
MEASURES = [c for c in TRIP_COLUMNS if c not in ("VendorID", PICKUP, DROPOFF, *KIND)]
MEASURE_TYPE = "decimal(18,6)"


def valid_trips(df: DataFrame) -> DataFrame:
    """Times, kind and typed measures of each valid trip; rows stored twice are one trip."""
    valid = validate(df).where(F.col("reason").isNull()).drop("reason").distinct()
    return valid.select(PICKUP, DROPOFF, vendor_of().alias("vendor"), *KIND[1:], *[plain_number(c, MEASURE_TYPE).alias(c) for c in MEASURES])


def same_kind(one: DataFrame, other: DataFrame):
    """Equal in all five attributes, NULL equal to NULL."""
    return reduce(and_, [one[c].eqNullSafe(other[c]) for c in KIND])


def read_kinds(spark: SparkSession, path: str) -> DataFrame:
    """The dimension table at ``path``, empty before the first load."""
    try:
        return spark.read.schema(KIND_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], KIND_SCHEMA)


def add_kinds(facts: DataFrame, path: str) -> DataFrame:
    """Append the kinds that the dimension at ``path`` lacks, numbered after its greatest
    key, and return it.  Stored kinds keep their keys.  One load may run at a time.

    Each task numbers its own rows, so keys have gaps.
    """
    spark = facts.sparkSession
    known = read_kinds(spark, path)
    start = known.agg(F.max("kind_key")).first()[0]
    found = facts.select(*KIND).distinct()
    new = found.join(known, same_kind(found, known), "left_anti")
    key = F.monotonically_increasing_id() + F.lit(0 if start is None else start + 1)
    new.select(key.alias("kind_key"), *KIND).write.mode("append").parquet(path)
    return read_kinds(spark, path)


def publish_trips(df: DataFrame, root: str) -> tuple[str, str]:
    """Write the valid trips to ``root/trips``, replacing those of earlier loads, and add
    their new kinds to ``root/kinds``.  A load that failed can simply run again."""
    fact_path, kind_path = f"{root}/trips", f"{root}/kinds"
    facts = valid_trips(df)
    kinds = add_kinds(facts, kind_path)
    overwrite_parquet(facts.join(kinds, same_kind(facts, kinds)).select(PICKUP, DROPOFF, kinds["kind_key"], *[facts[c] for c in MEASURES]), fact_path)
    return fact_path, kind_path


def trip_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the valid trips as fact and dimension table; returns both joined."""
    fact_path, kind_path = publish_trips(trips(spark, data_dir), root or scratch_path(spark, "trip_star_schema"))
    joined = spark.read.parquet(fact_path).join(read_kinds(spark, kind_path), "kind_key")
    return joined.select(PICKUP, DROPOFF, "kind_key", *KIND, *MEASURES)


#: All columns but kind_key, whose numbers are free.
TRIPS_WITHOUT_KEYS_SQL = f"""
SELECT {PICKUP}, {DROPOFF}, CAST(trim(VendorID) AS BIGINT) AS vendor, {', '.join(KIND[1:])}, {', '.join(f"{sql_number(c, 'DECIMAL(18,6)')} AS {c}" for c in MEASURES)}
FROM (SELECT DISTINCT * FROM ({TRIP_VALIDATION_QUARANTINE_SQL}) WHERE reason IS NULL)
"""
