"""Each stage of the corpus pipeline, and the whole, on made-up documents with odd rows."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, label string, component_id long"
KEY = "AKIA" + "ABCD1234EFGH5678"  # made up
ITEM = "which planet of the solar system has the greatest number of known moons today"
STAGES = dict(pipeline.STAGES)


def prose(seed, words=30):
    return " ".join(f"word{(seed * 37 + i * i * 11) % 4001}" for i in range(words))


def row(doc_id, text):
    return doc_id, text, "en", "web", 7, "kept", "clash", -1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(1000, 1200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def run(spark, stage, folder, rows):
    docs = spark.createDataFrame([row(*x) for x in rows], SCHEMA)
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert all((r.lang, r.source, r._text, r.label, r.component_id) == ("en", "web", "kept", "clash", -1) for r in kept)
    return sorted(((r.doc_id, r.text) for r in kept), key=str)


def test_quality_drops_bad_documents(spark, folder):
    labelled = [(i, prose(i) + (" fine" if i % 2 == 0 else " junk junk")) for i in range(1000, 1200)]
    others = [(1, prose(1) + " fine"), (2, prose(2) + " junk junk"), (None, prose(3) + " junk junk"), (None, prose(4) + " fine"), (4, None), (5, "")]
    kept = run(spark, "quality classifier", folder, labelled + others * 2)
    texts = [text for _, text in kept if text]
    assert not any("junk" in text for text in texts) and len(texts) == 104
    assert len([x for x in kept if x[0] in (4, 5)]) in (0, 2, 4)  # copies share their fate


def test_one_of_near_duplicates_stays(spark, folder):
    a, b = prose(5, 300), prose(6, 300)
    rows = [(3, a), (2, a), (9, b), (9, b), (None, a), (7, None), (8, ""), (None, None)]
    assert run(spark, "near duplicates", folder, rows) == sorted([(2, a), (9, b), (None, a), (7, None), (None, None)], key=str)


def test_leaks_go_whatever_their_id(spark, folder):
    leak = f"{prose(7)} {ITEM} {prose(8)}"
    clean = [(2, prose(9)), (2, prose(10)), (None, prose(11)), (None, None), (5, ""), (5, "")]
    assert run(spark, "benchmark decontamination", folder, [(1, leak), (None, leak), (2, leak), *clean]) == sorted(clean, key=str)


def test_secrets_go_and_documents_stay(spark, folder):
    rows = [(1, f"key {KEY} é"), (1, f"key {KEY} é"), (None, KEY), (3, None), (4, ""), (5, "clean")]
    assert run(spark, "secret scans", folder, rows) == sorted(((i, text and text.replace(KEY, "[SECRET]")) for i, text in rows), key=str)


def test_every_row_is_packed(spark, folder):
    docs = spark.createDataFrame([row(*x) for x in [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "")]], SCHEMA)
    rows = STAGES["best-fit packing"](spark, docs, folder).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 3), (1, 3), (2, 1), (3, 1)]
    assert sorted((r.offset, r.offset + r.length) for r in rows)[-1][1] == 10 and len({r.sequence_id for r in rows}) == 1


@pytest.mark.parametrize("rows", [[], [(1, f"{ITEM} and {KEY}"), (2, f"{prose(12)} {KEY}"), (None, None), (2, "é")]])
def test_whole_run(spark, folder, tmp_path, rows):
    spark.createDataFrame([row(*x) for x in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(str(r.doc_id) for r in pipeline.run(spark, str(tmp_path)).collect()) == (["2", "None"] if rows else [])
