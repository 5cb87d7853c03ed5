"""Find secrets in texts: by their form, and by how random they look.

Assignments of credentials, cloud access keys and long hexadecimal strings are found
by pattern.  Any other long token is tried for randomness.  Its encoding (hex, base32
or base64) gives an alphabet, over which three tests are made: chi-squared for even
use of the symbols, runs above and below the middle, and serial correlation.  A token
counts as a secret if none of them speaks against random symbols, and if ordinary
writing gives such a token so seldom that the share of false finds among tokens of about
its length stays under a limit (Benjamini-Hochberg).

Everything is built from SQL expressions.  Positions count code points, ends excluded.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, read_table

#: Kinds in their order at one position: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = "0123456789abcdef"
#: Chance that a random token is turned down by its tests.
REJECT = 0.01
#: Greatest share of false finds among the tokens found random.
FALSE_SHARE = 0.001
#: Lengths from which tokens are judged among themselves.
LENGTH_BANDS = (20, 28, 40, 64)
#: How often each letter stands in English prose, in per cent.
LETTERS = {"a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.77, "l": 4.0, "m": 2.4,
           "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.095, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 0.98, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.074}
#: What follows what in ordinary names, paths and slugs: lower case, upper case, digit or
#: other sign; in per cent.
FOLLOWS = {"ll": 80, "lu": 10, "ld": 4, "ls": 6, "ul": 45, "uu": 45, "ud": 5, "us": 5, "dl": 8, "du": 8, "dd": 75, "ds": 9, "sl": 45, "su": 25, "sd": 25, "ss": 5}
#: Steps in which the tail chances are counted, per power of ten.
STEPS = 20
REPLACEMENT = "[SECRET]"
#: Matches whose places are added up together.
STRETCH = 256


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, group: int = 0, least: int = 0, with_value: bool = False) -> Column:
    """Leftmost matches that don't overlap, as an array of (start, end[, value]); those
    whose ``group`` has fewer than ``least`` characters are dropped."""
    fields = "start:bigint,end:bigint" + ",value:string" * with_value
    none = F.array().cast(f"array<struct<{fields}>>")
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap"), F.length(match).alias("n")))
    if group:
        parts = F.zip_with(parts, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                           lambda part, value: F.struct(part["match"].alias("match"), part["gap"].alias("gap"), F.length(value).alias("n")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), *[part["match"].alias("value")] * with_value)
        return F.struct(end.alias("at"), F.when(part["n"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    # An array that grows is copied each time, so spans are gathered in stretches, which
    # are then moved to where the ones before them end.
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    stretches = let(parts, lambda parts: F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / STRETCH).cast("int")), lambda i: F.aggregate(
        F.slice(parts, i * STRETCH + 1, F.lit(STRETCH)), start, step)))

    def join(stretches: Column) -> Column:
        ends = F.aggregate(stretches, F.array(F.lit(0).cast("long")), lambda ends, x: F.concat(ends, F.array(F.element_at(ends, -1) + x["at"])))
        return F.flatten(F.zip_with(stretches, F.slice(ends, F.lit(1), F.size(stretches)), lambda x, before: F.transform(x["found"], lambda span: F.struct(
            (span["start"] + before).alias("start"), (span["end"] + before).alias("end"), *[span["value"].alias("value")] * with_value))))

    return F.when(text.rlike(pattern), let(stretches, join)).otherwise(none)


def _normal(z: Column) -> Column:
    """The normal distribution's lower tail, closely enough to rank and to test by."""
    return 1 / (1 + F.exp(-F.greatest(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0)), F.lit(-600.0))))


def _ordinary(plain: Column) -> Column:
    """How much likelier a token is as ordinary writing than as random symbols of its
    alphabet (column ``k``), once for each of the three alphabets it might have had.

    By Markov's inequality, ordinary writing gives a ratio this small at most this often.
    Tokens all in capitals are read as if in lower case.
    """
    plain = F.when(plain.rlike("[a-z]"), plain).otherwise(F.lower(plain))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, "[a-z]", "l"), "[A-Z]", "u"), "[0-9]", "d"), "[^lud]", "s")
    sign = {c: share / 100 for c, share in LETTERS.items()} | dict.fromkeys("0123456789", 1 / 10) | dict.fromkeys("+/", 1 / 2)

    def logs(shares: dict[str, float]) -> Column:
        return F.create_map(*[F.lit(x) for key, share in shares.items() for x in (key, log10(share))])

    add = (F.lit(0.0), lambda total, x: total + x)
    signs = F.aggregate(F.transform(F.split(F.lower(plain), ""), lambda c: F.element_at(logs(sign), c)), *add)
    pairs = F.transform(F.sequence(F.lit(1), F.length(plain) - 1), lambda i: F.substring(kinds, i, 2))
    order = F.aggregate(F.transform(pairs, lambda pair: F.element_at(logs({pair: share / 100 for pair, share in FOLLOWS.items()}), pair)), *add)
    return F.pow(F.lit(10.0), F.least(F.lit(0.0), log10(3) + signs + order + F.length(plain) * F.log10("k")))


def _tests(tokens: DataFrame) -> DataFrame:
    """Adds ``random`` (no test speaks against random symbols) and ``ordinary`` (a bound on
    the chance that ordinary writing looks as much like random symbols)."""
    plain = F.translate(F.regexp_replace("value", "=+$", ""), "-_", "+/")
    lower = F.lower(plain)
    is_hex = lower.rlike("^[0-9a-f]+$") & ((plain == lower) | (plain == F.upper(plain)))
    alphabet = F.when(is_hex, HEX).when(plain.rlike("^[A-Z2-7]+$"), BASE32).otherwise(BASE64)
    rows = (tokens.withColumn("s", F.when(is_hex, lower).otherwise(plain)).withColumn("alphabet", alphabet)
            .withColumn("n", F.length("s").cast("double")).withColumn("k", F.length("alphabet")))
    counts = F.transform(F.split("alphabet", ""), lambda symbol: F.length("s") - F.length(F.replace(F.col("s"), symbol, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, count: total + count.cast("double") * count)
    freedom = F.col("k") - 1
    rows = rows.withColumn("chi", F.col("k") * squares / F.col("n") - F.col("n"))
    cube = (F.pow(F.col("chi") / freedom, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))

    halves = F.when(F.col("k") == 16, F.translate("s", HEX, "0" * 8 + "1" * 8)).when(F.col("k") == 32, F.translate("s", BASE32, "0" * 16 + "1" * 16)).otherwise(F.translate("s", BASE64, "0" * 32 + "1" * 32))
    rows = rows.withColumn("halves", halves)
    high = F.length(F.replace(F.col("halves"), F.lit("0"), F.lit(""))).cast("double")
    product = 2 * high * (F.col("n") - high)
    expected = product / F.col("n") + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (F.col("n") - 1), F.lit(1e-9)))
    runs = (F.length(F.regexp_replace("halves", "0+|1+", "r")) - expected) / spread

    code = F.transform(F.split("s", ""), lambda symbol: F.instr(F.col("alphabet"), symbol) - F.col("k") / 2 - 0.5)
    rows = rows.withColumn("even", _normal(-cube)).withColumn("steady", 2 * _normal(-F.abs(runs))).withColumn("code", code)
    follow = F.zip_with("code", F.slice("code", F.lit(2), F.size("code")), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    add = (F.lit(0.0), lambda total, x: total + x)
    serial = F.sqrt("n") * F.aggregate(follow, *add) / F.aggregate(F.transform("code", lambda x: x * x), *add)
    least = F.least("even", "steady", 2 * _normal(-F.abs(serial)))
    has_both = F.col("s").rlike("[0-9]") & F.col("s").rlike("[A-Za-z]")
    return rows.withColumn("random", has_both & (3 * least >= REJECT)).withColumn("ordinary", _ordinary(plain))


def _band(length: Column) -> Column:
    return sum(((length >= n).cast("int") for n in LENGTH_BANDS[1:]), F.lit(0))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``base`` and ``found``: arrays of (start, rank,
    end, kind) in order of start and then kind.  ``base`` has the pattern finds, ``found``
    also the random tokens outside them.  A null text counts as empty; repeated rows are
    kept.  The two columns replace others of their names."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    carried = [c for c in docs.columns if c not in (text_col, "base", "found")]

    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.sort_array(F.concat(*[ranked(find_spans(text, *how), rank, kind) for rank, (kind, how) in enumerate(PATTERNS.items())]))
    kept = F.struct(*[F.col(f"`{c}`") for c in carried]) if carried else F.lit(0)
    rows = docs.select(kept.alias("row"), base.alias("base"), find_spans(text, TOKEN, with_value=True).alias("tokens"))
    rows = materialize(rows, "secrets")
    plain = rows.where(F.size("tokens") == 0).select("row", "base", F.col("base").alias("found"))
    tried = materialize(rows.where(F.size("tokens") > 0).withColumn("key", F.expr("uuid()")), "secrets")
    each = materialize(outside(tried), "secrets")
    secret = random_tokens(each.select("value"))
    spans = (each.join(secret, "value").groupBy("key")
             .agg(F.collect_list(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit(RANDOM).alias("kind"))).alias("more")))
    more = F.coalesce("more", F.array().cast(dict(plain.dtypes)["base"]))
    tried = tried.join(spans, "key", "left").select("row", "base", F.sort_array(F.concat("base", more)).alias("found"))
    return plain.union(tried).select(*[F.col(f"row.`{c}`").alias(c) for c in carried], "base", "found")


def outside(rows: DataFrame) -> DataFrame:
    """(key, start, end, value) of the ``tokens`` that overlap nothing in ``base``."""
    spans = F.concat(F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(None).cast("string").alias("value"))), "tokens")
    each = rows.select("key", F.explode(spans).alias("x")).select("key", "x.*")
    known = F.isnull("value")
    forth, back = (Window.partitionBy("key").orderBy(order) for order in (F.asc("start"), F.desc("start")))
    each = each.withColumn("before", F.max(F.when(known, F.col("end"))).over(forth)).withColumn("after", F.min(F.when(known, F.col("start"))).over(back))
    return each.where(~known & F.coalesce(F.col("before") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("after") >= F.col("end"), F.lit(True))).drop("before", "after")


def random_tokens(values: DataFrame) -> DataFrame:
    """The distinct ones of ``value`` that are secrets by the tests.

    Chances are counted in steps per length band, a table of bounded size; the limit
    of a band is the greatest chance p for which p times the tokens tried is at most
    ``FALSE_SHARE`` of the tokens with a chance up to p."""
    tried = materialize(_tests(values.where("value is not null").distinct()).select("value", "random", "ordinary", _band(F.col("n")).alias("band")), "random_tokens")
    tried = tried.withColumn("step", F.least(F.floor(-F.log10(F.greatest("ordinary", F.lit(1e-300))) * STEPS), F.lit(40 * STEPS)))
    counts = tried.groupBy("band", "step").agg(F.count_if("random").alias("random"), F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("band").orderBy(F.desc("step"))
    limits = (counts.withColumn("found", F.sum("random").over(upto)).withColumn("all", F.sum("n").over(Window.partitionBy("band")))
              .where(F.pow(F.lit(10.0), -F.col("step") / STEPS) * F.col("all") <= FALSE_SHARE * F.col("found"))
              .groupBy("band").agg(F.min("step").alias("limit")))
    return tried.join(F.broadcast(limits), "band").where("random and step >= limit").select("value")


def redact(docs: DataFrame, text_col: str = "text", replacement: str = REPLACEMENT) -> DataFrame:
    """``docs`` with each secret in its text replaced; texts without any stay as they are."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), F.col(f"`{text_col}`").cast("string").alias("text"))
    marked = scan(whole.withColumn("kept", F.col("text")), "text")
    text = F.col("kept")

    def step(state: Column, span: Column) -> Column:
        gap = F.array(F.struct(state["at"].alias("start"), span["start"].alias("end")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], F.concat(state["gaps"], gap)).otherwise(state["gaps"]).alias("gaps"))

    def cut(gaps: Column) -> Column:
        """The gaps' text, each with the replacement after it, from the stretch they lie in."""
        first = gaps[0]["start"]
        stretch = F.substring(text, first + 1, F.element_at(gaps, -1)["end"] - first)
        return let(stretch, lambda stretch: F.array_join(F.transform(gaps, lambda x: F.concat(
            F.substring(stretch, x["start"] - first + 1, x["end"] - x["start"]), F.lit(replacement))), ""))

    def join(state: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(state["gaps"]) - 1) / STRETCH).cast("int")), lambda i: F.slice(state["gaps"], i * STRETCH + 1, F.lit(STRETCH)))
        return F.concat(F.array_join(F.transform(stretches, cut), ""), F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("gaps"))
    clean = F.when(F.size("found") > 0, let(F.aggregate("found", start, step), join)).otherwise(text)
    return marked.select(*[clean.alias(c) if c == text_col else F.col(f"whole.`{c}`").alias(c) for c in docs.columns])


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: finds of each kind, a digest of the pattern finds and all spans."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("found")).alias("spans"), count(RANDOM))
