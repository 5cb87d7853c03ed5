"""Filter web captures by the URL lists that were in force when they were fetched.

A list changes over time: dated entries put a domain on it or take it off.  They become
intervals in which a domain is listed, and every capture is judged by the intervals of its
host and the host's parent domains at its own fetch time.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals and captures meet by domain and stretch of time, so that a domain with a long
#: history doesn't compare each capture with all of it.
STRETCH_DAYS = 64


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, domain, valid_from, valid_to) from entries (list_name, domain,
    effective_at, listed).  An entry holds until the next one of its list and domain;
    valid_to is null for those still in force.  Of entries of the same time, one that
    lists the domain wins.  Entries without a domain or time are left out."""
    keys = ["list_name", "domain"]
    rows = entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), F.col("effective_at").cast("timestamp").alias("valid_from"), F.coalesce("listed", F.lit(False)).alias("listed"))
    rows = rows.where("domain != '' and valid_from is not null").groupBy(*keys, "valid_from").agg(F.max("listed").alias("listed"))
    later = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return rows.withColumn("valid_to", later).where("listed").drop("listed")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, or null."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\\\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", fetched_col: str = "fetched_at") -> DataFrame:
    """``captures`` with is_listed, and list_name, listed_domain and listed_since of the most
    specific entry in force (ties go to the first list name).

    Captures without a host or fetch time are not listed.  The verdict depends on host and
    time alone, so it is made once for each distinct pair.  New columns replace others of
    their names.
    """
    new = ("is_listed", "list_name", "listed_domain", "listed_since")
    rows = captures.select(*[F.col(f"`{c}`") for c in captures.columns if c not in new], host_of(F.col(f"`{url_col}`")).alias("_host"), F.col(f"`{fetched_col}`").cast("timestamp").alias("_at"))
    visits = rows.where("_host is not null and _at is not null").select(F.col("_host").alias("host"), F.col("_at").alias("at")).distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    stretch = lambda time: F.floor(F.unix_seconds(time) / (86400 * STRETCH_DAYS))
    asked = visits.select("host", "at", F.explode(parents).alias("domain"), stretch(F.col("at")).alias("stretch"))
    newest = F.lit(visits.agg(F.max(stretch(F.col("at")))).first()[0]).cast("long")
    first, last = stretch(F.col("valid_from")), F.least(stretch(F.col("valid_to")), newest)
    spans = validity_intervals(entries).where(first <= newest).withColumn("stretch", F.explode(F.sequence(first, last)))
    in_force = (F.col("valid_from") <= F.col("at")) & (F.isnull("valid_to") | (F.col("at") < F.col("valid_to")))
    hits = asked.join(spans, ["domain", "stretch"]).where(in_force)
    best = hits.groupBy("host", "at").agg(F.min(F.struct((-F.length("domain")).alias("less"), "list_name", "domain", "valid_from")).alias("best"))
    joined = rows.join(best, (rows["_host"] == best["host"]) & (rows["_at"] == best["at"]), "left")
    return joined.select(*[F.col(f"`{c}`") for c in captures.columns if c not in new], F.isnotnull("best").alias("is_listed"), F.col("best.list_name").alias("list_name"),
                         F.col("best.domain").alias("listed_domain"), F.col("best.valid_from").alias("listed_since"))
