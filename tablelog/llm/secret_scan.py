"""Secret scans: credential patterns, and long strings that look random.

Patterns find assignments of passwords and keys, access key ids and hexadecimal
digests.  Other long runs of letters and digits go through a battery of
randomness tests: a chi-squared test that the alphabet of the inferred encoding
is used evenly, a runs test about its middle, and a test of serial correlation.
The null hypothesis is that a string is random.  Strings that the battery
rejects are ordinary text; the rest count as secrets.  The false-discovery rate
over all strings of the corpus bounds the share of random strings among the
rejected, and longer strings, which carry more evidence, get a larger share of it.
No string is rejected whose own probability is above that rate, so that a random
string is as rarely missed at any length and among any others.

Null texts count as empty.  Offsets are code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelog.llm.tables import read_table

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Whole runs only, so that a run is scanned once.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Symbols of each encoding in order of value; the first that holds a string is taken.
# Letters of one case alone count as base64: random digits would be among them.
ENCODINGS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^(?=.*[2-7])[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^(?=.*[0-9])[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
}
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

FALSE_DISCOVERIES = 0.01
STEPS_PER_DECADE = 20
SPAN = "struct<start:int,rank:int,end:int,found:string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def located(text: Column, pattern: str, rank: int, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has ``least`` characters, as spans."""

    def walk(parts: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.char_length(F.get(parts["gaps"], i))
            found = F.get(parts["found"], i)
            end = start + F.char_length(found)
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), found.alias("found")
            )
            long_enough = F.char_length(F.get(parts["groups"], i)) >= least
            spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        places = F.sequence(F.lit(0), F.size(parts["found"]) - 1)
        return F.aggregate(places, none, step, lambda state: state["spans"])

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("groups"),
        F.split(text, pattern, -1).alias("gaps"),
    )
    return F.when(text.rlike(pattern), let(parts, walk)).otherwise(F.array().cast(f"array<{SPAN}>"))


def normal_tail(z: Column) -> Column:
    """Probability above ``z`` of a standard normal variable (to 1e-7)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    poly = t * (
        0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))
    )
    tail = poly * F.exp(-x * x) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(found: Column) -> Column:
    """Probability that a random string of this length and encoding looks less random."""
    alphabet = F.lit(BASE64)
    for pattern, symbols in reversed(ENCODINGS.items()):
        alphabet = F.when(found.rlike(pattern), F.lit(symbols)).otherwise(alphabet)

    def test(s: Column) -> Column:
        k = F.char_length(s["alphabet"]).cast("double")
        n = F.char_length(s["text"]).cast("double")
        values = F.transform(F.split(s["text"], ""), lambda c: F.instr(s["alphabet"], c).cast("double"))
        squares = F.aggregate(
            F.split(s["alphabet"], ""),
            F.lit(0.0),
            lambda total, c: total
            + F.pow((n - F.char_length(F.replace(s["text"], c, F.lit("")))).cast("double"), F.lit(2.0)),
        )
        # Chi-squared statistic, standardised by its exact mean and variance.
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

        def order(v: Column) -> Column:
            total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, b: a + b)
            high = total(F.transform(v, lambda x: F.when(x > k / 2, 1.0).otherwise(0.0)))
            pairs = F.arrays_zip(
                F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b")
            )
            changes = total(
                F.transform(pairs, lambda p: F.when((p["a"] > k / 2) != (p["b"] > k / 2), 1.0).otherwise(0.0))
            )
            mean = 2 * high * (n - high) / n + 1
            spread = F.sqrt((mean - 1) * (mean - 2) / (n - 1))
            runs = F.when(spread > 0, 2 * normal_tail(F.abs((changes + 1 - mean) / spread))).otherwise(
                F.pow(F.lit(2.0), 1 - n)
            )
            middle = (k + 1) / 2
            var = (k * k - 1) / 12
            together = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
            serial = 2 * normal_tail(F.abs(together / (var * F.sqrt(n - 1))))
            return F.least(runs, serial)

        return F.least(F.lit(1.0), 3 * F.least(normal_tail(uneven), let(values, order)))

    return let(F.struct(F.translate(found, "-_", "+/").alias("text"), alphabet.alias("alphabet")), test)


def evidence(found: Column) -> Column:
    """Decades of evidence against randomness, on a grid; longer strings need less.

    A string that may well be random by itself has none, whatever its length.
    """
    share = F.char_length(found) / 32.0

    def steps(chance: Column) -> Column:
        weighted = F.floor(-F.log10(F.greatest(chance / share, F.lit(1e-40))) * STEPS_PER_DECADE)
        return F.when(chance <= FALSE_DISCOVERIES, weighted).otherwise(0).cast("int")

    return let(randomness(found), steps)


def rejection_step(docs: DataFrame) -> int:
    """Least evidence at which strings of this corpus are rejected as not random.

    Benjamini and Hochberg's rule over counts on the grid of evidence, which
    has a fixed number of steps at any corpus size.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LONG), F.lit(0))).alias("found"))
    steps = long.groupBy(evidence(F.col("found")).alias("step")).agg(
        F.count("*").alias("n"), F.sum(F.char_length("found") / 32.0).alias("shares")
    )
    down = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Shares are scaled to a mean of at most 1 by counting their total.
    total = F.greatest(F.sum("n").over(every), F.sum("shares").over(every))
    passed = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE) * total <= FALSE_DISCOVERIES * F.sum("n").over(down)
    found = steps.select("step", passed.alias("passed")).filter("passed").agg(F.min("step")).first()[0]
    return 2**31 - 1 if found is None else found


def secret_spans(text: Column, step: int) -> Column:
    """All spans of a text by start, then kind; random ones only outside the others."""
    text = F.coalesce(text, F.lit(""))
    base = F.array_sort(
        F.concat(
            located(text, ASSIGN, 0, group=2, least=6), located(text, ACCESS, 1), located(text, HEX, 2)
        )
    )

    def add(known: Column) -> Column:
        free = F.filter(
            located(text, LONG, 3),
            lambda s: ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            & (evidence(s["found"]) < step),
        )
        return F.array_sort(F.concat(known, free))

    return let(base, add)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def redact(docs: DataFrame) -> DataFrame:
    """Documents with each secret replaced by its kind in brackets.

    The column n_chars follows where there is one.  Null texts stay null.
    """
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    spans = secret_spans(F.col("text"), rejection_step(docs))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        # A span that begins inside the one before only extends it.
        piece = F.when(s["start"] >= state["at"], F.concat(gap, F.get(kinds, s["rank"]))).otherwise("")
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], piece).alias("out")
        )

    def clean(found: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        rest = lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))
        return F.when(F.size(found) == 0, F.col("text")).otherwise(F.aggregate(found, none, step, rest))

    redacted = docs.withColumn("text", let(spans, clean))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id and its spans."""
    return docs.select("doc_id", secret_spans(F.col("text"), rejection_step(docs)).alias("found"))


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and where they are."""
    found = scan_secrets(read_table(spark, base_dir, "documents"))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
