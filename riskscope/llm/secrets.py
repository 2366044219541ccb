"""Credentials in free text, by pattern and by tests of randomness.

Three patterns report what looks like a credential by its form.  Other long
runs of key characters are put to a battery of randomness tests: an encoding is
inferred from the characters, and under the hypothesis that the run is random
in that encoding, symbol counts (chi-squared), runs above and below the middle
of the alphabet, and serial correlation each give a p-value.  Benjamini and
Hochberg's procedure over all runs of the table, with longer runs weighing
more, dismisses those that aren't random; the rest is reported.

Everything is built from SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.session import cut_lineage

#: Patterns by kind, in the order in which spans with equal starts are listed,
#: with the group whose length counts and the characters it needs.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    "random": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
#: Share of truly random runs accepted among the dismissed ones.
DISMISSAL_RATE = 0.05

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Vowels come first, so that the tests of neighbours see how words alternate.
_LETTERS = "aeiouybcdfghjklmnpqrstvwxz"
#: Encodings from the narrowest to the widest, as pattern and alphabet.
ENCODINGS = [("[0-9]+", _DIGITS), ("[a-z]+", _LETTERS), ("[A-Z]+", _LETTERS.upper()), ("[A-Za-z]+", "".join(a + a.upper() for a in _LETTERS)),
             ("[0-9a-f]+", _DIGITS + _LOWER[:6]), ("[0-9A-F]+", _DIGITS + _UPPER[:6]),
             ("[A-Z2-7=]+", _UPPER + "234567"), ("[0-9a-z]+", _DIGITS + _LOWER),
             ("[0-9A-Z]+", _DIGITS + _UPPER), ("[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
             ("[0-9A-Za-z+/=]+", _UPPER + _LOWER + _DIGITS + "+/"), (".+", _UPPER + _LOWER + _DIGITS + "-_")]


def _matches(kind: str, text: Column) -> Column:
    """All matches of a kind, each with the characters between it and the match before."""
    pattern, group, _ = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern), F.length)
    return F.transform(
        F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"), F.length(m["found"]).alias("length"),
                           F.length(m["value"]).alias("counted"),
                           (m["found"] if kind == "random" else F.lit(None).cast("string")).alias("run")))


def _surprise(z: Column) -> Column:
    """-ln of the two-sided normal tail beyond z, by an exponential approximation."""
    return 0.717 * F.abs(z) + 0.416 * z * z


def _non_randomness(run: Column) -> Column:
    """-ln p that a run of characters is random in its inferred encoding; null if it is no encoding."""
    body = F.rtrim(run, F.lit("="))
    alphabet = F.coalesce(*[F.when(run.rlike(f"^{p}$"), F.lit(a)) for p, a in ENCODINGS])
    symbols = F.transform(F.sequence(F.lit(1), F.length(body)),
                          lambda i: F.greatest(F.instr(alphabet, F.substr(body, i, F.lit(1))) - 1, F.lit(0)).cast("double"))
    n, m = F.length(body), F.length(alphabet)

    def tests(x: Column) -> Column:
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda total, s: total + F.pow(F.size(F.filter(x, lambda y: y == s)), 2))
        counts = (squares * m / n - n - (m - 1)) / F.sqrt(2.0 * (m - 1) * (n - 1) / n)
        steps = F.zip_with(F.slice(x, F.lit(1), n - 1), F.slice(x, F.lit(2), n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = (m - 1) / 2
        # Runs above and below the middle; in letters, runs of vowels and of consonants.
        low = F.when(F.lower(alphabet).startswith("aeiouy"), 6).when(F.lower(alphabet).startswith("aaee"), 12).otherwise(m / 2)
        change = 2 * low / m * (1 - low / m)
        changes = F.size(F.filter(steps, lambda s: (s["a"] >= low) != (s["b"] >= low)))
        runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change) + (n - 2) * (change - 2 * change * change))
        products = F.aggregate(steps, F.lit(0.0), lambda total, s: total + (s["a"] - middle) * (s["b"] - middle))
        serial = products / ((m * m - 1) / 12) / F.sqrt(n - 1.0)
        return F.greatest(F.greatest(*map(_surprise, (counts, runs, serial))) - math.log(3), F.lit(0.0))

    return F.when(n >= PATTERNS["random"][2], F.element_at(F.transform(F.array(symbols), tests), 1))


def _dismiss_from(runs: DataFrame) -> float:
    """The -ln p from which runs are dismissed as not random: a weighted step-up over all runs."""
    bins = runs.groupBy(F.floor(F.col("surprise") * 10).alias("bin")).agg(
        F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    above = Window.orderBy(F.desc("bin"))  # one row for each tenth of a unit
    found = bins.select((F.col("bin") / 10).alias("from"), F.sum("rows").over(above).alias("dismissed"),
                        F.sum("weight").over(Window.partitionBy()).alias("all")) \
        .where(F.exp(-F.col("from")) * F.col("all") <= DISMISSAL_RATE * F.col("dismissed")) \
        .agg(F.min("from")).first()[0]
    return math.inf if found is None else found


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with the spans of all secrets found in it.

    Adds ``spans``, an array of kind, start and end (code points, end
    exclusive) ordered by start and kind; a column of that name is replaced.
    Pattern spans never depend on other documents.  A null or empty text has no
    spans, and repeated rows each keep their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [c for c in docs.columns if c not in (text_col, "spans")]
    # Read once: what follows needs the matches of each row, not its text.
    found = cut_lineage(docs.select(F.monotonically_increasing_id().alias("id"), F.struct(F.lit(0), *kept).alias("row"),
                                    F.concat(*[_matches(kind, text) for kind in PATTERNS]).alias("matches")))

    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    along = Window.partitionBy("id", "kind").orderBy("position")
    needed = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(p[2])) for kind, p in PATTERNS.items()])
    spans = found.select("id", F.posexplode("matches").alias("position", "m")).select("id", "position", "m.*") \
        .where(F.col("length").isNotNull()) \
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(along)) \
        .withColumn("start", F.col("end") - F.col("length")).where(F.col("counted") >= needed) \
        .withColumn("order", order)

    # A run that a pattern has reported already isn't tested.
    by_start = Window.partitionBy("id").orderBy("start", "order")
    known = F.col("kind") != "random"
    before = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    fresh = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("end"), F.lit(True))
    spans = cut_lineage(spans.withColumn("fresh", fresh).where(known | F.col("fresh")).select(
        "id", "kind", "order", "start", "end", (F.col("length") / 32).alias("weight"),
        F.when(~known, _non_randomness(F.col("run")) + F.log(F.col("length") / 32)).alias("surprise"))
        .where(known | F.col("surprise").isNotNull()))

    cut = _dismiss_from(spans.where(~known))
    listed = spans.where(known | (F.col("surprise") < cut)).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("found"))
    return found.select("id", "row").join(listed, "id", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.transform(F.coalesce("found", F.array()), lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans as text."""
    spans = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return spans.select("doc_id", *[of(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(F.encode(listed(base), "UTF-8"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
