"""Learned jobs on made-up rows with a known signal: held-out accuracy."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.plans import staging


def test_category_classifier_learns_signal(spark):
    # made-up staging rows: each category has its own vocabulary plus noise
    rng = random.Random(3)
    vocab = {"safety": ["helmet", "fall", "injury"], "financial": ["loss", "budget", "fraud"],
             "strategic": ["market", "growth", "merger"]}
    noise = ["alpha", "beta", "gamma", "delta"]
    cols = [c for c, _ in staging.ATTRIBUTES]
    rows = []
    for i in range(600):
        cat = rng.choice(list(vocab))
        title = " ".join(rng.choice(vocab[cat]) for _ in range(3)) + " " + rng.choice(noise)
        values = {c: None for c in cols}
        values.update({"Risk_Title__c": title, "Comments__c": rng.choice(noise),
                       "Risk_Category__c": rng.choice([cat, cat.title(), " " + cat])})
        rows.append(tuple([f"id{i}", "False"] + [values[c] for c in cols]))
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in ["Id", "IsDeleted"] + cols))
    model, train, test = staging.train_category_model(staging.category_rows(df))
    acc = model.transform(test).select(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]
    assert acc > 0.9
