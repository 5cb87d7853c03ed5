"""Wide all-text staging dump of CRM risk records (42 text columns).
Missing values are spelled NULL, 'None' or ''; categories vary in case and
padding.

Jobs cleanse the dump into id, deleted flag, id hash and nine text
attributes, profile the spellings of missing per column, conform columns to
a typed target, publish a register with one row per risk, and learn the risk
category from the record's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stamps import parse_crm_stamp
from quarry.functions.text import empty_to_null, is_blank, null_sentinels, parse_bool, quote, strip_white
from quarry.operators.versions import latest_per_key
from quarry.session import read_table, scratch_path
from quarry.sinks.landing import overwrite_parquet

# Cleansed attributes: source column and output name, in output order.
ATTRIBUTES = [
    ("Risk_Title__c", "risk_title"), ("Action_Plan__c", "action_plan"),
    ("Major_Category__c", "major_category"), ("Minor_Category__c", "minor_category"),
    ("Assessment_Basis__c", "assessment_basis"), ("Business_Line__c", "business_line"),
    ("Risk_Category__c", "risk_category"), ("Comments__c", "comments"),
    ("Consequences__c", "consequences"),
]
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_staging")


def cleanse(df: DataFrame) -> DataFrame:
    """Id, deleted flag, MD5 of the id and the nine attributes.  'None' cells
    become NULL first; '' becomes NULL in the id and attributes but is still
    hashed; only exactly 'True' and 'False' decode.  Only the eleven source
    columns are read."""
    needed = ["Id", "IsDeleted"] + [src for src, _ in ATTRIBUTES]
    clean = null_sentinels(df.select(*needed))
    return clean.select(
        empty_to_null("Id").alias("risk_id"),
        parse_bool("IsDeleted").alias("risk_is_deleted"),
        F.md5(F.col("Id")).alias("md5_id"),
        *[empty_to_null(src).alias(dst) for src, dst in ATTRIBUTES])


def cleanse_risk_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the staging dump into id, flag, hash and nine attributes."""
    return cleanse(staging(spark, data_dir))


def _sql_none(c: str) -> str:
    return f"CASE WHEN {c} = 'None' THEN NULL ELSE {c} END"


CLEANSE_RISK_STAGING_SQL = f"""
SELECT nullif({_sql_none('Id')}, '') AS risk_id,
       CASE WHEN IsDeleted = 'True' THEN true WHEN IsDeleted = 'False' THEN false END AS risk_is_deleted,
       md5({_sql_none('Id')}) AS md5_id,
       {', '.join(f"nullif({_sql_none(src)}, '') AS {dst}" for src, dst in ATTRIBUTES)}
FROM risk_staging
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, SQL NULLs, 'None', '', blank text and filled cells.

    All counts come from one aggregation pass over the table (four
    conditional counts per column, one output row), which is then turned
    into one row per column; the table itself is never unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        c = F.col(quote(name))
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.count_if(c == "None").alias(f"_s{i}"),
                 F.count_if(c == "").alias(f"_e{i}"), F.count_if(is_blank(c)).alias(f"_b{i}")]
    one = df.agg(*aggs)
    per_column = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                                    F.col(f"_s{i}").alias("none_text"), F.col(f"_e{i}").alias("empty_text"),
                                    F.col(f"_b{i}").alias("blank_text"))
                           for i, name in enumerate(df.columns)])
    rows = one.select(F.col("_rows").alias("rows"), F.explode(per_column).alias("p"))
    return rows.select("p.column_name", "rows", "p.null_count", "p.none_text", "p.empty_text", "p.blank_text",
                       (F.col("rows") - F.col("p.null_count") - F.col("p.none_text") - F.col("p.empty_text")
                        - F.col("p.blank_text")).alias("filled"))


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column, how often each spelling of missing occurs."""
    return null_profile(staging(spark, data_dir))


STAGING_NULL_PROFILE_SQL = """
WITH u AS (FROM risk_staging UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
n AS (SELECT count(*) AS rows FROM risk_staging)
SELECT column_name, any_value(n.rows) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v = 'None') AS none_text, count(*) FILTER (WHERE v = '') AS empty_text,
       count(*) FILTER (WHERE regexp_matches(v, '^[ \t\n\r]+$')) AS blank_text,
       any_value(n.rows) - count(*) FILTER (WHERE v IS NULL) - count(*) FILTER (WHERE v = 'None')
         - count(*) FILTER (WHERE v = '') - count(*) FILTER (WHERE regexp_matches(v, '^[ \t\n\r]+$')) AS filled
FROM u, n GROUP BY column_name
"""


def conform(df: DataFrame, **texts: str) -> DataFrame:
    """Rename, order and type staging columns for the typed target; values
    that do not parse become NULL and nothing raises.  ``texts`` adds text
    columns, by their name in the target."""
    source = ["Id", "OwnerId", "IsDeleted", "CreatedDate", "LastModifiedDate", "LastActivityDate",
              "Major_Category__c", "Risk_Category__c", *texts.values()]
    clean = null_sentinels(df.select(*source))
    clean = clean.select(*[empty_to_null(c).alias(c) for c in source])
    deleted = F.lower("IsDeleted")
    activity = F.when(F.col("LastActivityDate").rlike(DATE_TEXT),
                      F.try_to_date(F.col("LastActivityDate"), "yyyy-MM-dd"))
    return clean.select(
        F.col("Id").alias("risk_id"), F.col("OwnerId").alias("owner_id"),
        F.when(deleted == "true", True).when(deleted == "false", False).alias("is_deleted"),
        parse_crm_stamp("CreatedDate").alias("created_at"),
        parse_crm_stamp("LastModifiedDate").alias("last_modified_at"),
        activity.alias("last_activity_date"),
        F.col("Major_Category__c").alias("major_category"), F.col("Risk_Category__c").alias("risk_category"),
        *[F.col(c).alias(name) for name, c in texts.items()])


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging columns renamed, ordered and typed for the target table."""
    return conform(staging(spark, data_dir))


def _sql_clean(c: str) -> str:
    return f"nullif({_sql_none(c)}, '')"


def _sql_stamp(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}\\+0000$') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z') END)")


CONFORM_TO_TARGET_SQL = f"""
SELECT {_sql_clean('Id')} AS risk_id, {_sql_clean('OwnerId')} AS owner_id,
       CASE lower({_sql_clean('IsDeleted')}) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
       {_sql_stamp(_sql_clean('CreatedDate'))} AS created_at,
       {_sql_stamp(_sql_clean('LastModifiedDate'))} AS last_modified_at,
       CASE WHEN regexp_matches({_sql_clean('LastActivityDate')}, '{DATE_TEXT}')
            THEN CAST(try_strptime({_sql_clean('LastActivityDate')}, '%Y-%m-%d') AS DATE) END AS last_activity_date,
       {_sql_clean('Major_Category__c')} AS major_category, {_sql_clean('Risk_Category__c')} AS risk_category
FROM risk_staging
"""


# ---------------------------------------------------------------- register

def register_rows(df: DataFrame) -> DataFrame:
    """One typed row per risk: the one modified last, then created last, then with the
    greatest other columns.  Categories are trimmed and lower-cased; rows without an id
    are left out."""
    typed = conform(df, risk_title="Risk_Title__c").where(F.col("risk_id").isNotNull())
    typed = typed.withColumns({c: F.lower(empty_to_null(strip_white(c))) for c in ("major_category", "risk_category")})
    order = ["last_modified_at", "created_at"]
    rest = [c for c in typed.columns if c not in ("risk_id", *order)]
    return latest_per_key(typed, ["risk_id"], order, rest).select(typed.columns)


def publish_register(df: DataFrame, root: str) -> tuple[str, str]:
    """Write the register to ``root/register`` and the staging rows without an id, unchanged,
    to ``root/quarantine``, replacing both."""
    register, quarantine = f"{root}/register", f"{root}/quarantine"
    overwrite_parquet(register_rows(df), register)
    overwrite_parquet(df.where(F.col("Id").isNull() | F.col("Id").isin("", "None")), quarantine)
    return register, quarantine


def risk_register(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the staging dump as a typed register with one current row per risk."""
    register, _ = publish_register(staging(spark, data_dir), root or scratch_path(spark, "risk_register"))
    return spark.read.parquet(register)


def _sql_category(c: str) -> str:
    return f"nullif(lower(regexp_replace({_sql_clean(c)}, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')), '')"


RISK_REGISTER_SQL = f"""
WITH t AS (
  SELECT * REPLACE ({_sql_category('major_category')} AS major_category, {_sql_category('risk_category')} AS risk_category)
  FROM ({CONFORM_TO_TARGET_SQL.replace('FROM risk_staging', f", {_sql_clean('Risk_Title__c')} AS risk_title FROM risk_staging")}))
SELECT * FROM t WHERE risk_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY risk_id ORDER BY last_modified_at DESC NULLS LAST, created_at DESC NULLS LAST,
  owner_id DESC NULLS LAST, is_deleted DESC NULLS LAST, last_activity_date DESC NULLS LAST, major_category DESC NULLS LAST,
  risk_category DESC NULLS LAST, risk_title DESC NULLS LAST) = 1
"""


# ---------------------------------------------------------------- classifier

def category_rows(df: DataFrame) -> DataFrame:
    """Records with a known category (trimmed, lower-cased) and their text:
    title, comments and consequences with missing spellings removed."""
    clean = cleanse(df)
    label = F.lower(F.trim("risk_category"))
    text = F.concat_ws(" ", "risk_title", "comments", "consequences")
    return (clean.select("risk_id", label.alias("category"), text.alias("text"))
            .where(F.col("category").isNotNull() & (F.col("category") != "") & (F.col("category") != "none")))


def train_category_model(rows: DataFrame, seed: int = 7, test_fraction: float = 0.2):
    """Fit a text classifier on a seeded split by record id, so copies of a record stay
    together; returns (model, train, test).  Tokens are hashed into term counts and a multinomial naive Bayes
    model is fitted in one distributed aggregation pass, so training cost
    grows linearly with the rows and needs no iterations."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    held = F.pmod(F.xxhash64("risk_id", F.lit(seed)), F.lit(1000)) < int(1000 * test_fraction)
    train, test = rows.where(~held), rows.where(held)
    if train.isEmpty():
        raise ValueError("no staging rows with a category to learn from")
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)])
    return pipeline.fit(train), train, test


def risk_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the risk category from title, comments and consequences; returns
    every labelled record with its predicted category and whether it was held
    out from training."""
    rows = category_rows(staging(spark, data_dir))
    model, train, test = train_category_model(rows)
    scored = model.transform(train.withColumn("held_out", F.lit(False))
                             .unionByName(test.withColumn("held_out", F.lit(True))))
    return scored.select("risk_id", "category", "predicted_category",
                         (F.col("category") == F.col("predicted_category")).alias("correct"), "held_out")
