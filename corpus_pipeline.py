"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir), where docs has the columns of the table
``documents`` and data_dir holds the other tables a stage reads.  Its result is written
to a folder of its own and read back as the next stage's docs, so a failed run repeats
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, packing, quality, secrets, simhash
from quarry.session import materialize, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects.  Null texts count as
    empty; each row, repeated or not, is judged alike.  Without labels all stay."""
    scored = quality.score_documents(docs, quality.training_labels(spark, data_dir))
    return scored.where(quality.is_kept()).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, once.  Documents
    without an id can't stand for a group and stay."""
    named = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(named.select("doc_id", "text"))
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("component_id"))
    dropped = materialize(repeated.where("component_id < doc_id or n > 1"), "near_duplicates")
    kept = named.join(dropped, "doc_id", "left_anti")
    once = named.join(dropped.where("component_id = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(once).unionByName(docs.where("doc_id is null")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, copied or edited.  Each is judged by its
    own text, whether it has an id, or shares one, or not."""
    own = F.xxhash64(docs["text"])
    leaks = decontamination.contaminated(docs.select(own.alias("leak"), "text"), read_table(spark, data_dir, "benchmark"), id_col="leak")
    leaks = leaks.select("leak").distinct()
    return docs.join(leaks, own == leaks["leak"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, repeated or null texts too."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens.  A null or empty text takes the
    place of its end token, and each repeated row has a place of its own."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
