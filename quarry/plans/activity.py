"""Monthly activity exports: one CSV file per athlete with a line per month,
newest first, and a Summary line at the end.  All values arrive as text with
units ('10.50 km', '1,200', '26:05:00 h:m:s', '7:30 /km', '--' for missing).

Jobs here total distance per year, type every month line, summarise per file
and year, and check each file's Summary line against its month lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import EXACT, PLAIN_NUMBER, plain_number
from quarry.functions.text import strip_literal_all, token_at
from quarry.operators.relational import sum_by
from quarry.session import read_table
from quarry.sources.csv_files import read_csv_files, read_csv_text, union_by_name

# English month abbreviations, January first, as they appear in time_period.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
MONTH_LINE = r"^(" + "|".join(MONTHS) + r") ([0-9]{4})$"
SUMMARY = "Summary"


# ---------------------------------------------------------------- yearly totals

def yearly_totals(lines: DataFrame, period: str = "time_period",
                  measure: str = "total_distance", unit: str = " km") -> DataFrame:
    """Exact distance per year, newest year first (as text).

    Every occurrence of ``unit`` is removed from every text cell; the measure is
    then read as a plain number (a thousands comma, '--' or '' is missing); the
    year is the second space-separated token of the period, so lines without
    one (the Summary footer) drop out.  A year whose values are all missing
    totals 0.00.
    """
    cleaned = strip_literal_all(lines.select(period, measure), unit)
    values = cleaned.select(token_at(period, " ", 1).alias("year"),
                            plain_number(measure, EXACT).alias("total_distance"))
    return sum_by(values, "year", "total_distance").orderBy(F.col("year").desc())


def yearly_distance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total distance per year over every export file together, newest year first."""
    return yearly_totals(read_table(spark, data_dir, "activity_exports"))


def yearly_distance_totals_from_csv(spark: SparkSession, folders) -> DataFrame:
    """The same totals read straight from export CSV files.

    ``folders`` is one folder of CSV files, whose header layouts are found
    and read separately, or a list with one folder (or glob) per layout.
    Layouts are aligned by column name, so a file lacking a column cannot
    shift the others.  Column names are the export's headers ('Time Period',
    'Total Distance').
    """
    if isinstance(folders, str):
        lines = read_csv_files(spark, folders)
    else:
        lines = union_by_name(read_csv_text(spark, f) for f in folders)
    return yearly_totals(lines, period="Time Period", measure="Total Distance")


YEARLY_DISTANCE_TOTALS_SQL = r"""
WITH cleaned AS (
  SELECT string_split(replace(time_period, ' km', ''), ' ')[2] AS year,
         CASE WHEN regexp_matches(replace(total_distance, ' km', ''), '^ *[+-]?[0-9]+(\.[0-9]+)? *$')
              THEN TRY_CAST(trim(replace(total_distance, ' km', '')) AS DECIMAL(18,2)) END AS value
  FROM activity_exports)
SELECT year, CAST(coalesce(sum(value), 0) AS DECIMAL(18,2)) AS total_distance
FROM cleaned WHERE year IS NOT NULL
GROUP BY year ORDER BY year DESC
"""


# ---------------------------------------------------------------- typed months

def _measure(c: str, unit: str | None, dtype: str):
    """Remove thousands commas and a trailing unit, then read a plain number."""
    text = F.regexp_replace(F.col(c), ",", "")
    if unit:
        text = F.regexp_replace(text, " " + unit + "$", "")
    return plain_number(text, dtype)


def _clock_seconds(c: str, suffix: str, with_hours: bool):
    """Seconds from 'H:MM:SS <suffix>' (hours unbounded) or 'M:SS <suffix>'."""
    if with_hours:
        pattern = r"^([0-9]+):([0-9]{2}):([0-9]{2}) " + suffix + "$"
        parts = [F.regexp_extract(F.col(c), pattern, i).try_cast("bigint") for i in (1, 2, 3)]
        value = F.try_add(F.try_multiply(parts[0], F.lit(3600)), parts[1] * 60 + parts[2])
    else:
        pattern = r"^([0-9]+):([0-9]{2}) " + suffix + "$"
        parts = [F.regexp_extract(F.col(c), pattern, i).try_cast("bigint") for i in (1, 2)]
        value = F.try_add(F.try_multiply(parts[0], F.lit(60)), parts[1])
    return F.when(F.col(c).rlike(pattern), value)


def typed_months(lines: DataFrame) -> DataFrame:
    """Type every month line of the exports; the Summary line and any line
    whose period is not 'Mon yyyy' drop out.  Units and thousands commas are
    removed and anything unparsable becomes NULL."""
    month_index = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                                   F.regexp_extract("time_period", MONTH_LINE, 1))
    year = F.regexp_extract("time_period", MONTH_LINE, 2).try_cast("int")
    moving = F.coalesce(_clock_seconds("total_activity_time", "h:m:s", True),
                        _clock_seconds("total_activity_time", "m:s", False))
    return (lines.where(F.col("time_period").rlike(MONTH_LINE))
            .select(
                "source_file", "line_no",
                F.make_date(year, month_index.cast("int"), F.lit(1)).alias("month"),
                _measure("activities", None, "int").alias("activities"),
                _measure("total_distance", "km", "decimal(12,2)").alias("total_km"),
                _measure("average_distance", "km", "decimal(12,2)").alias("avg_km"),
                _measure("max_distance", "km", "decimal(12,2)").alias("max_km"),
                moving.alias("moving_seconds"),
                _measure("activity_calories", None, "bigint").alias("calories"),
                _measure("total_ascent", "m", "bigint").alias("ascent_m"),
                _measure("average_speed", "kph", "double").alias("speed_kph"),
                _clock_seconds("average_pace", "/km", False).try_cast("int").alias("pace_seconds"),
                _measure("average_heart_rate", "bpm", "int").alias("heart_rate"),
                _measure("average_run_cadence", "spm", "int").alias("cadence")))


def activity_typed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly activity line parsed into typed measures."""
    return typed_months(read_table(spark, data_dir, "activity_exports"))


def _sql_measure(c: str, unit: str | None, dtype: str) -> str:
    text = f"replace({c}, ',', '')"
    if unit:
        text = f"regexp_replace({text}, ' {unit}$', '')"
    return (f"CASE WHEN regexp_matches({text}, '{PLAIN_NUMBER}') "
            f"THEN TRY_CAST(trim({text}) AS {dtype}) END")


ACTIVITY_TYPED_MONTHS_SQL = f"""
SELECT source_file, line_no,
  make_date(CAST(regexp_extract(time_period, '{MONTH_LINE}', 2) AS INTEGER),
            CAST(list_position(['{"','".join(MONTHS)}'], regexp_extract(time_period, '{MONTH_LINE}', 1)) AS INTEGER), 1) AS month,
  {_sql_measure('activities', None, 'INTEGER')} AS activities,
  {_sql_measure('total_distance', 'km', 'DECIMAL(12,2)')} AS total_km,
  {_sql_measure('average_distance', 'km', 'DECIMAL(12,2)')} AS avg_km,
  {_sql_measure('max_distance', 'km', 'DECIMAL(12,2)')} AS max_km,
  CASE WHEN regexp_matches(total_activity_time, '^([0-9]+):([0-9]{{2}}):([0-9]{{2}}) h:m:s$')
       THEN TRY_CAST(regexp_extract(total_activity_time, '^([0-9]+):', 1) AS BIGINT) * 3600
          + CAST(regexp_extract(total_activity_time, '^[0-9]+:([0-9]{{2}}):', 1) AS BIGINT) * 60
          + CAST(regexp_extract(total_activity_time, ':([0-9]{{2}}) h:m:s$', 1) AS BIGINT)
       WHEN regexp_matches(total_activity_time, '^([0-9]+):([0-9]{{2}}) m:s$')
       THEN TRY_CAST(regexp_extract(total_activity_time, '^([0-9]+):', 1) AS BIGINT) * 60
          + CAST(regexp_extract(total_activity_time, ':([0-9]{{2}}) m:s$', 1) AS BIGINT)
  END AS moving_seconds,
  {_sql_measure('activity_calories', None, 'BIGINT')} AS calories,
  {_sql_measure('total_ascent', 'm', 'BIGINT')} AS ascent_m,
  {_sql_measure('average_speed', 'kph', 'DOUBLE')} AS speed_kph,
  CASE WHEN regexp_matches(average_pace, '^([0-9]+):([0-9]{{2}}) /km$')
       THEN CAST(TRY_CAST(regexp_extract(average_pace, '^([0-9]+):', 1) AS BIGINT) * 60
          + CAST(regexp_extract(average_pace, ':([0-9]{{2}}) /km$', 1) AS BIGINT) AS INTEGER) END AS pace_seconds,
  {_sql_measure('average_heart_rate', 'bpm', 'INTEGER')} AS heart_rate,
  {_sql_measure('average_run_cadence', 'spm', 'INTEGER')} AS cadence
FROM activity_exports
WHERE regexp_matches(time_period, '{MONTH_LINE}')
"""


# ---------------------------------------------------------------- summaries

def yearly_summary(months: DataFrame) -> DataFrame:
    """Per file and calendar year: month lines, activities, exact distance,
    moving time and the longest monthly maximum."""
    return (months.groupBy("source_file", F.year("month").alias("year"))
            .agg(F.count(F.lit(1)).alias("months"),
                 F.coalesce(F.sum("activities"), F.lit(0)).cast("bigint").alias("activities"),
                 F.coalesce(F.sum("total_km"), F.lit(0)).cast("decimal(18,2)").alias("total_km"),
                 F.coalesce(F.sum("moving_seconds"), F.lit(0)).cast("bigint").alias("moving_seconds"),
                 F.max("max_km").alias("max_km")))


def athlete_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and year: months, activities, distance, moving time, longest month."""
    return yearly_summary(activity_typed_months(spark, data_dir))


ATHLETE_YEARLY_SUMMARY_SQL = f"""
SELECT source_file, CAST(year(month) AS INTEGER) AS year, count(*) AS months,
  CAST(coalesce(sum(activities), 0) AS BIGINT) AS activities,
  CAST(coalesce(sum(total_km), 0) AS DECIMAL(18,2)) AS total_km,
  CAST(coalesce(sum(moving_seconds), 0) AS BIGINT) AS moving_seconds,
  max(max_km) AS max_km
FROM ({ACTIVITY_TYPED_MONTHS_SQL}) m
GROUP BY source_file, year(month)
"""


def validate_exports(lines: DataFrame) -> DataFrame:
    """Per file: month lines, the Summary line's distance, the exact sum of the
    month lines' distances, months without a distance, and whether the Summary
    agrees with the sum to within 0.01.  One aggregation, no join."""
    months = typed_months(lines).select("source_file", "total_km", F.lit(True).alias("is_month"))
    summary_text = F.regexp_replace(F.replace(F.col("total_distance"), F.lit(" km"), F.lit("")), ",", "")
    summaries = (lines.where(F.col("time_period") == SUMMARY)
                 .select("source_file",
                         plain_number(summary_text, "decimal(18,2)").alias("summary_km"),
                         F.lit(False).alias("is_month")))
    both = union_by_name([months, summaries])
    per_file = both.groupBy("source_file").agg(
        F.count_if(F.col("is_month")).alias("months"),
        F.max("summary_km").alias("summary_km"),
        F.sum("total_km").cast("decimal(18,2)").alias("sum_km"),
        F.count_if(F.col("is_month") & F.col("total_km").isNull()).alias("missing_months"))
    return per_file.withColumn(
        "matches", F.coalesce(F.abs(F.col("summary_km") - F.col("sum_km")) <= F.lit(0.01), F.lit(False)))


def activity_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file's Summary line against the sum of its month lines."""
    return validate_exports(read_table(spark, data_dir, "activity_exports"))


ACTIVITY_EXPORT_VALIDATION_SQL = f"""
WITH m AS ({ACTIVITY_TYPED_MONTHS_SQL}),
s AS (
  SELECT source_file, max(CASE WHEN regexp_matches(replace(replace(total_distance, ' km', ''), ',', ''), '{PLAIN_NUMBER}')
       THEN TRY_CAST(trim(replace(replace(total_distance, ' km', ''), ',', '')) AS DECIMAL(18,2)) END) AS summary_km
  FROM activity_exports WHERE time_period = 'Summary' GROUP BY source_file),
f AS (SELECT DISTINCT source_file FROM activity_exports WHERE time_period = 'Summary' OR regexp_matches(time_period, '{MONTH_LINE}')),
agg AS (SELECT source_file, count(*) AS months, CAST(sum(total_km) AS DECIMAL(18,2)) AS sum_km,
               count(*) FILTER (WHERE total_km IS NULL) AS missing_months FROM m GROUP BY source_file)
SELECT f.source_file, coalesce(agg.months, 0) AS months, s.summary_km, agg.sum_km,
       coalesce(agg.missing_months, 0) AS missing_months,
       coalesce(abs(s.summary_km - agg.sum_km) <= 0.01, false) AS matches
FROM f LEFT JOIN agg USING (source_file) LEFT JOIN s USING (source_file)
"""


# ---------------------------------------------------------------- layouts

# Export columns in file order, and their types once read.
EXPORT_COLUMNS = ["source_file", "line_no", "time_period", "activities", "total_distance",
                  "average_distance", "max_distance", "total_activity_time", "activity_calories",
                  "total_ascent", "average_speed", "average_pace", "average_heart_rate",
                  "average_run_cadence"]

# CSV options that keep text exactly: no trimming, quoted fields may span
# lines, and NULL is spelled \N so that it differs from an empty string.
CSV_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"',
                    "nullValue": "\\N"}


def stack_layouts(spark: SparkSession, folders) -> DataFrame:
    """Stack export CSV files that use different header layouts.

    Each folder holds files of one layout and is read with its own header;
    the layouts are aligned by column name, so a column absent from a layout
    is NULL there instead of shifting its neighbours.  Columns come back in
    the export's order with line_no as a number.
    """
    parts = [spark.read.options(**CSV_TEXT_OPTIONS).csv(f) for f in folders]
    stacked = union_by_name(parts)
    cols = [F.col(c).cast("bigint").alias(c) if c == "line_no" else
            (F.col(c) if c in stacked.columns else F.lit(None).cast("string").alias(c))
            for c in EXPORT_COLUMNS]
    return stacked.select(cols)


def month_changes(months: DataFrame) -> DataFrame:
    """Per file and month: distance and its change from the file's previous
    month line (NULL for the first).  The window is per export file, which
    holds one line per month, so its partitions stay small."""
    from pyspark.sql import Window
    per_month = months.groupBy("source_file", "month").agg(F.sum("total_km").cast("decimal(18,2)").alias("total_km"))
    w = Window.partitionBy("source_file").orderBy("month")
    prev = F.lag("total_km").over(w)
    return per_month.select("source_file", "month", "total_km", prev.alias("previous_km"),
                            (F.col("total_km") - prev).cast("decimal(18,2)").alias("change_km"))


def monthly_distance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in distance for every athlete's export."""
    return month_changes(activity_typed_months(spark, data_dir))


MONTHLY_DISTANCE_CHANGE_SQL = f"""
WITH m AS (SELECT source_file, month, CAST(sum(total_km) AS DECIMAL(18,2)) AS total_km
           FROM ({ACTIVITY_TYPED_MONTHS_SQL}) GROUP BY ALL)
SELECT source_file, month, total_km, lag(total_km) OVER w AS previous_km,
       CAST(total_km - lag(total_km) OVER w AS DECIMAL(18,2)) AS change_km
FROM m WINDOW w AS (PARTITION BY source_file ORDER BY month)
"""


def trailing_year(months: DataFrame) -> DataFrame:
    """Per export file and calendar month from its first to its last, the distance of that
    month and of the twelve months up to it, and how many of these have a line."""
    number = 12 * F.year("month") + F.month("month")
    sums = months.where("month is not null").groupBy("source_file", "month").agg(F.sum("total_km").alias("km"))
    span = sums.groupBy("source_file").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select("source_file", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = every.join(sums.withColumn("has_line", F.lit(1)), ["source_file", "month"], "left")
    year = Window.partitionBy("source_file").orderBy(number).rangeBetween(-11, 0)

    def exact(km):
        return F.coalesce(km, F.lit(0)).cast("decimal(18,2)")

    return filled.select("source_file", "month", exact(F.col("km")).alias("total_km"), exact(F.sum("km").over(year)).alias("trailing_km"),
                         F.count("has_line").over(year).cast("int").alias("active_months"))


def trailing_year_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete file and month, the distance of the last twelve months."""
    return trailing_year(activity_typed_months(spark, data_dir))


TRAILING_YEAR_DISTANCE_SQL = f"""
WITH t AS MATERIALIZED ({ACTIVITY_TYPED_MONTHS_SQL}),
m AS (SELECT source_file, month, sum(total_km) AS km FROM t GROUP BY source_file, month),
c AS (SELECT source_file, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY source_file)
SELECT c.source_file, c.month, CAST(coalesce(any_value(own.km), 0) AS DECIMAL(18,2)) AS total_km,
       CAST(coalesce(sum(m.km), 0) AS DECIMAL(18,2)) AS trailing_km, CAST(count(m.month) AS INTEGER) AS active_months
FROM c LEFT JOIN m ON m.source_file = c.source_file AND m.month BETWEEN c.month - INTERVAL 11 MONTH AND c.month
LEFT JOIN m own ON own.source_file = c.source_file AND own.month = c.month GROUP BY c.source_file, c.month
"""
