"""Find licence notices in texts.

Texts are normalised (lower case, no punctuation) and cut into sentences.  As notices
are often wrapped, or stand among lines without a full stop, each line of a sentence and
each run of adjacent lines is compared with the licence templates, by the Dice
coefficient over word bigrams.  A template can only match runs of about its own size, and only those
that share one of its rarer bigrams; no other pair is scored.

Everything is built from SQL expressions.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

MIN_DICE = 0.8
#: Words of a sentence that are searched together for notices over several lines.
STRETCH = 512

#: Wordings of the notices by which common licences are applied, by SPDX name.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]


def sentences(text: Column) -> Column:
    """The normalised sentences of a text, with their line breaks.  An empty line ends
    a sentence, too."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.!?\n]+", " ")
    return F.split(plain, r"[.!?]+[ \n]+|\n ?\n[ \n]*")


def bigrams(words: Column) -> Column:
    """The distinct pairs of adjacent words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def words_of(sentence: Column) -> Column:
    return F.filter(F.split(sentence, r"[ .!?\n]+"), lambda word: word != "")


def once(value: Column) -> Column:
    """The value as a row of its own, so that later steps read it and don't compute it
    again for each element they look at."""
    return F.explode(F.array(value))


def lines_of(sentence: Column) -> Column:
    """The lines of a sentence that hold words."""
    return F.filter(F.split(sentence, "\n"), lambda line: line.rlike("[^ .!?]"))


def runs_of_lines(sentences: DataFrame, templates: DataFrame, tells, most: int, min_dice: float) -> DataFrame:
    """``sentences`` (id, at, whole, sentence) with each run of two or more adjacent lines,
    up to ``most`` words, that may be a notice: first and end line, pairs, license, notice.

    A run that begins or ends with a line without a word pair of the notice scores less
    than the same run without it.  So only lines with such pairs begin and end runs.  Long
    sentences are looked at in stretches of words that overlap by more than a run.
    """
    words = F.flatten(F.transform(lines_of(F.col("sentence")), lambda line, i: F.transform(words_of(line), lambda word: F.struct(word.alias("word"), i.alias("line")))))
    rows = sentences.where(F.contains("sentence", F.lit("\n"))).select("id", "at", "whole", once(words).alias("words"))
    stretches = F.transform(F.sequence(F.lit(0), F.floor(F.size("words") / STRETCH).cast("int")), lambda i: F.struct(
        (i == 0).alias("begins"), (F.size("words") <= (i + 1) * STRETCH + most + 2).alias("ends"), F.slice("words", i * STRETCH + 1, STRETCH + most + 2).alias("words")))
    rows = rows.select("id", "at", "whole", F.explode(stretches).alias("x")).select("id", "at", "whole", "x.*")
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("first"), b["line"].alias("last")))
    # Lines that a stretch cuts off are whole in the stretch beside it.
    low, high = F.get("words.line", F.lit(0)) + F.when(F.col("begins"), 0).otherwise(1), F.element_at("words.line", -1) - F.when(F.col("ends"), 0).otherwise(1)
    rows = rows.where(F.size("words") > 1).select("id", "at", "whole", low.alias("low"), high.alias("high"), once(pairs).alias("places"))
    telling = F.array_distinct(F.filter("places.pair", tells))
    named = rows.withColumn("pair", F.explode(telling)).join(F.broadcast(templates), "pair").dropDuplicates(["id", "at", "whole", "low", "high", "license", "notice"])
    hits = F.filter("places", lambda x: F.array_contains("notice", x["pair"]) & (x["first"] >= F.col("low")) & (x["last"] <= F.col("high")))
    named = named.select("*", once(hits).alias("hits")).select("*", once(F.array_distinct("hits.last")).alias("ends"))
    longest = F.size("notice") * (2 - min_dice) / min_dice + 1
    runs = F.flatten(F.transform(F.array_distinct("hits.first"), lambda first: F.transform(
        F.filter("ends", lambda last: (last > first) & (last - first <= longest)), lambda last: F.struct(first.alias("first"), (last + 1).alias("end")))))
    named = named.select("id", "at", "whole", "license", "notice", "places", F.explode(runs).alias("run"))
    begins, follows = (F.array_position("places.first", F.col(c)).cast("int") for c in ("run.first", "run.end"))
    stretch = F.slice("places", begins, F.when(follows > 0, follows).otherwise(F.size("places") + 1) - begins)
    inside = F.filter(stretch, lambda x: x["last"] < F.col("run.end"))
    named = named.select("id", "at", "whole", "run.*", "license", "notice", once(F.transform(inside, lambda x: x["pair"])).alias("pairs"))
    return named.where(F.size("pairs") < most).withColumn("pairs", F.array_distinct("pairs"))


def apart(matches: Column) -> Column:
    """The matches that overlap no earlier one that is kept."""
    return F.aggregate(matches, F.filter(matches, lambda _: F.lit(False)), lambda kept, match: F.when(
        F.exists(kept, lambda other: (other["first"] < match["end"]) & (match["first"] < other["end"])), kept).otherwise(F.concat(kept, F.array(match))))


def together(matches: DataFrame) -> DataFrame:
    """The distinct matches of each sentence in groups that don't overlap each other.

    A run of lines that holds a line with a better match of its own can't be kept by
    :func:`apart`, so it is left out.  That breaks up long lists of short notices.
    """
    sentence = ["id", "at", "whole"]
    single = F.when(F.col("match.end") == F.col("match.first") + 1, F.col("match"))
    lines = matches.withColumn("line", F.explode(F.sequence("match.first", F.col("match.end") - 1)))
    lines = lines.withColumn("better", F.min(single).over(Window.partitionBy(*sentence, "line")) < F.col("match"))
    left = lines.groupBy(*sentence, "match").agg(F.max("better").alias("better")).where("better is null or not better")
    in_order = Window.partitionBy(*sentence).orderBy("match.first", "match.end", "match").rowsBetween(Window.unboundedPreceding, -1)
    left = left.withColumn("new", (F.col("match.first") >= F.max("match.end").over(in_order)).cast("int"))
    left = left.withColumn("part", F.coalesce(F.sum("new").over(in_order), F.lit(0)) + F.coalesce("new", F.lit(0)))
    return left.groupBy(*sentence, "part").agg(F.sort_array(F.collect_list("match")).alias("matches"))


def license_notices(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """(``id_col``, license, score, n_notices) for each licence that a document names: the
    best Dice coefficient and the number of its notices.  Where matches overlap, the one
    with the highest score counts (then the longest, then the first name).

    ``templates`` holds license and notice (one sentence of two words or more) and is a
    short list, read once to the driver.  Null and empty texts name no licence.  Rows that
    repeat an id add up their sentences.
    """
    known = templates.where("license is not null and notice is not null").distinct().withColumn("sentence", F.explode(sentences(F.col("notice"))))
    known = known.select("license", bigrams(words_of(F.col("sentence"))).alias("notice")).where(F.size("notice") > 0).distinct().collect()
    common = Counter(pair for row in known for pair in row["notice"])
    rows = []
    for row in known:
        size = len(row["notice"])
        rarest = sorted(row["notice"], key=lambda pair: (common[pair], pair))[:size - ceil(min_dice * size / (2 - min_dice) - 1e-9) + 1]
        rows += [(row["license"], row["notice"], pair) for pair in rarest]
    spark, schema = docs.sparkSession, "license string, notice array<string>, pair string"
    telling = sorted({pair for *_, pair in rows})
    most = 1 + int(max((len(row["notice"]) for row in known), default=0) * (2 - min_dice) / min_dice + 1e-9)
    tells = lambda pair: pair.isin(telling)
    named = spark.createDataFrame(rows, schema)
    found = docs.select(F.col(f"`{id_col}`").alias("id"), F.posexplode(sentences(F.col(f"`{text_col}`"))).alias("at", "sentence"))
    found = found.withColumn("pairs", bigrams(words_of(F.col("sentence")))).where(F.exists("pairs", tells)).select("id", "at", F.xxhash64("sentence").alias("whole"), "sentence")
    found = materialize(found, "licenses")
    lines = found.select("id", "at", "whole", F.posexplode(lines_of(F.col("sentence"))).alias("first", "line"))
    lines = lines.select("id", "at", "whole", "first", (F.col("first") + 1).alias("end"), once(bigrams(words_of(F.col("line")))).alias("pairs"))
    lines = lines.withColumn("pair", F.explode(F.filter("pairs", tells))).join(F.broadcast(named), "pair")
    columns = ["id", "at", "whole", "first", "end", "license", "notice", "pairs"]
    tried = lines.select(columns).union(runs_of_lines(found, named, tells, most, min_dice).select(columns))
    size, other = F.size("pairs"), F.size("notice")
    scored = tried.withColumn("score", 2 * F.size(F.array_intersect("pairs", "notice")) / (size + other)).where(F.col("score") >= min_dice - 1e-9)
    match = F.struct((-F.col("score")).alias("less"), (-size).alias("shorter"), "license", "first", "end")
    best = together(scored.select("id", "at", "whole", match.alias("match"))).select("id", F.explode(apart(F.col("matches"))).alias("best"))
    return best.groupBy("id", "best.license").agg((-F.min("best.less")).alias("score"), F.count(F.lit(1)).alias("n_notices")).select(
        F.col("id").alias(id_col), "license", "score", "n_notices")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return license_notices(read_table(spark, data_dir, "documents"), spark.createDataFrame(NOTICES, "license string, notice string"))
