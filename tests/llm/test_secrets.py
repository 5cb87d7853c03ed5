"""Secret scans against Python's regex on made-up texts and made-up credentials."""

import base64
import hashlib
import random
import re
import time

from quarry.llm import secrets

RNG = random.Random(4)
KINDS = {"assign": (re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
         "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
KEY = "AKIA" + "".join(RNG.choices("ABCDEFGHIJ0123456789", k=16))
DIGEST = hashlib.sha1(b"made up").hexdigest()
BLOB = base64.b64encode(RNG.randbytes(36)).decode()

TEXTS = [f"my token = \"{DIGEST}\" ok", "Token:secret:abcdefg password=ab passwd = 'longer1'", f"é😀 {KEY} {KEY}{KEY} AKIA{'X' * 10}", None, "", "clean words only",
         f"{DIGEST}{DIGEST} x{DIGEST}", "API_KEY:'a.b=c/d' apikey = \"zzzzzz\" ſecret=abcdefgh TOKEN\n=abcdefg", f"see {BLOB} there", "deadbeef" * 5000,
         "AnOrdinaryIdentifierInCamelCase and a-very-long-ordinary-slug-of-words Donaudampfschifffahrtsgesellschaft", "token=abcdef " * 3000, f"token={BLOB} {BLOB}"]


def base_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(KINDS.items())
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_pattern_finds_match_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "clash"), (None, KEY, "")], "doc_id long, text string, found string")
    rows = secrets.scan(docs).select("doc_id", secrets.spans_text(secrets.F.col("base")).alias("base"), secrets.spans_text(secrets.F.col("found")).alias("all")).collect()
    want = sorted([(i, base_spans(t)) for i, t in enumerate(TEXTS)] + [(0, base_spans(TEXTS[0]))]) + [(None, base_spans(KEY))]
    assert sorted(((r.doc_id, r.base) for r in rows), key=lambda x: (x[0] is None, x[0])) == want
    spans = {r.doc_id: r.all for r in rows}
    assert spans[8] == f"random:4:{4 + len(BLOB)}"
    assert spans[12].endswith(f"random:{7 + len(BLOB)}:{7 + 2 * len(BLOB)}") and spans[10] == ""


def test_random_tokens_are_told_from_ordinary_ones(spark):
    words = [w for w in (secrets.__doc__ + KINDS["assign"][0].pattern).split() if w.isalpha()]
    plain = ["".join(w.title() for w in RNG.choices(words, k=6)) + str(RNG.randrange(9)) for _ in range(300)] + ["-".join(RNG.choices(words, k=6)) + "-2024" for _ in range(300)]
    plain = [x for x in plain if len(x) >= 20] + ["a1" * 20, "abcdefghijklmnopqrstuvwxyz0123456789", "0" * 30 + "a"]
    secret = [base64.urlsafe_b64encode(RNG.randbytes(33)).decode() for _ in range(200)]
    found = {r.value for r in secrets.random_tokens(spark.createDataFrame([(x,) for x in plain + secret * 2], "value string")).collect()}
    assert len(found & set(secret)) >= 180 and len(found & set(plain)) <= 3


def test_each_encoding_is_found_among_ordinary_tokens(spark):
    """Made-up tokens of each kind, among names of joined words, paths, slugs and numbers."""
    words = [w for w in secrets.__doc__.split() if w.isalpha()]
    ways = [lambda w: "".join(map(str.title, w)) + "2", lambda w: "_".join(w).upper() + "_1", lambda w: "/".join(w) + "/2024", lambda w: "".join(w).upper() + "7", lambda w: "-".join(w) + "-10"]
    plain = {x for i in range(5000) if len(x := ways[i % 5](RNG.choices(words, k=5))) >= 20} | {f"{i:024d}A" for i in range(500)}
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    kinds = {"HEX": ("0123456789ABCDEF", 40), "base32": (secrets.BASE32, 32), "mixed": (letters, 40), "short": (letters, 24)}
    made = {kind: {"".join(RNG.choices(signs, k=n)) for _ in range(200)} for kind, (signs, n) in kinds.items()}
    for kind, tokens in made.items():  # each kind alone, as others must not help it
        found = {r.value for r in secrets.random_tokens(spark.createDataFrame([(x,) for x in plain | tokens], "value string")).collect()}
        assert len(found & tokens) >= 180 and len(found & plain) <= 1, (kind, len(found & tokens), len(found & plain))


def test_very_many_finds_in_one_text(spark):
    text = f"{KEY} é token=abcdef " * 20_000
    started = time.monotonic()
    row = secrets.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(secrets.spans_text(secrets.F.col("base")).alias("base")).first()
    assert row.base == base_spans(text) and time.monotonic() - started < 20


def test_redaction_keeps_other_columns(spark):
    docs = spark.createDataFrame([(f"x {KEY}", "a", "b", "c", "d")], "text string, _text string, whole string, kept string, found string")
    assert tuple(secrets.redact(docs).first()) == ("x [SECRET]", "a", "b", "c", "d")


def test_redaction(spark):
    texts = [f"a token={DIGEST} b {KEY}é", "clean é", None, KEY]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secrets.redact(docs).orderBy("doc_id").collect()] == ["a [SECRET] b [SECRET]é", "clean é", None, "[SECRET]"]


def test_empty_table(spark):
    assert secrets.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_each_document_counts_its_finds(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = secrets.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    for row, base in zip(rows, map(base_spans, TEXTS)):
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [base.count(f"{kind}:") for kind in KINDS]
        assert row.n_random == row.spans.count("random:")
