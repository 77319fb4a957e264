"""Secrets in text, found by known shapes and by the entropy of unknown strings.

Three patterns find assignments to password-like names, access keys and long
hexadecimal strings. Any other long string of key characters is a candidate: a
window slides over it, and the Shannon entropy of the window is kept up to date
from the counts of the character that enters and the one that leaves. A string
is reported if its entropy reaches the threshold of its character class and it is
not on the allow-list of harmless shapes.

Everything is built from SQL functions. Spark has none that gives the positions
of all matches, so matches are set off by a separator, the text is split there,
and positions follow from the lengths of the pieces.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Separator of matches, and what stands for it where a text holds it itself.
MARK, STAND_IN = "\x01", "\x02"


class Kind(NamedTuple):
    """A pattern in two groups; a match counts if the second is long enough."""
    name: str
    head: str
    value: str
    least: int


BASE_KINDS = (
    Kind("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", r"[A-Za-z0-9+/_.=-]+", 6),
    Kind("access", "", r"AKIA[A-Z0-9]{16,}", 20),
    Kind("hex", "", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
)
WINDOW = 20
CANDIDATE = Kind("entropy", "", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", WINDOW)


class CharacterClass(NamedTuple):
    """Candidates of ``pattern`` count from this many bits per character on."""
    pattern: str
    bits: float


#: The first class that fits a candidate applies.
CLASSES = (CharacterClass("^[0-9A-Fa-f]+$", 3.0), CharacterClass("^[0-9A-Za-z]+$", 3.7), CharacterClass("", 3.9))
#: Strings without this are harmless: words, numbers, and paths and dates made of them.
MIXED = "[A-Za-z][0-9]|[0-9][A-Za-z]"
#: So are UUIDs.
ALLOWED = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Characters from + to z get numbers from 0 on; a bigint holds the counts of twelve, five bits each.
FIRST, CODES, PACKED, BITS = ord("+"), ord("z") - ord("+") + 1, 12, 5
#: Fixed-point scale, so that sums of logarithms neither drift nor depend on their order.
ONE = 1 << 32

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Leftmost matches of a kind that do not overlap, as an array of SPAN."""
    marked = F.regexp_replace(text, f"({kind.head})({kind.value})", f"{MARK}$1{MARK}$2{MARK}")
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, piece: Column) -> Column:
        """Pieces come in threes: text between matches, first group, second group."""
        end = state["at"] + F.length(piece)
        span = F.struct(state["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), piece.alias("value"))
        found = F.when((state["turn"] == 2) & (F.length(piece) >= kind.least),
                       F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(((state["turn"] + 1) % 3).alias("turn"), end.alias("at"),
                        F.when(state["turn"] == 0, end).otherwise(state["start"]).alias("start"),
                        found.alias("spans"))

    first = F.struct(F.lit(0).alias("turn"), F.lit(0).alias("at"), F.lit(0).alias("start"), none.alias("spans"))
    return F.aggregate(F.split(marked, MARK), first, step, lambda state: state["spans"])


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits, of any ``window`` candidate characters in a row.

    Zero for a value shorter than the window, which has at most 31 characters. With
    counts c that sum to n, the entropy is log2(n) - sum(c * log2(c)) / n. The counts
    and the sum are kept from one window to the next, and only those of the character
    that enters and the one that leaves are changed.
    """
    terms = F.array(*(F.lit(round(c * log2(c) * ONE) if c else 0).cast("bigint") for c in range(window + 2)))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
    before = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
    steps = F.slice(F.arrays_zip(codes.alias("enters"), before.alias("leaves")), 1, F.length(value))
    place = lambda code: F.floor(code / PACKED).cast("int")
    one = lambda code: F.call_function("shiftleft", F.lit(1).cast("bigint"), (code % PACKED) * BITS)
    count = lambda counts, code: F.call_function(
        "shiftright", F.get(counts, place(code)), (code % PACKED) * BITS).bitwiseAND(F.lit(2**BITS - 1)).cast("int")

    def step(state: Column, at: Column) -> Column:
        enters, leaves, counts = at["enters"], at["leaves"], state["counts"]
        more, less = count(counts, enters), count(counts, leaves)
        gone = F.when(leaves.isNull(), 0).otherwise(F.get(terms, less - 1) - F.get(terms, less))
        same = F.coalesce(enters == leaves, F.lit(False))
        total = F.when(same, state["sum"]).otherwise(
            state["sum"] + F.get(terms, more + 1) - F.get(terms, more) + gone)
        updated = F.when(same, counts).otherwise(F.transform(counts, lambda packed, i: (
            packed + F.when(i == place(enters), one(enters)).otherwise(0)
            - F.when(i == place(leaves), one(leaves)).otherwise(0))))
        seen = state["seen"] + 1
        return F.struct(updated.alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    none = F.array_repeat(F.lit(0).cast("bigint"), -(-CODES // PACKED))
    first = F.struct(none.alias("counts"), F.lit(0).cast("bigint").alias("sum"), F.lit(0).alias("seen"),
                     F.lit(round(window * log2(window) * ONE)).cast("bigint").alias("least"))
    return F.aggregate(steps, first, step, lambda state: log2(window) - state["least"] / ONE / window)


def is_random(value: Column) -> Column:
    """Whether a candidate looks like a key: enough entropy and not allowed."""
    needed = F.coalesce(*(F.when(value.rlike(c.pattern), F.lit(c.bits)) for c in CLASSES))
    return F.when(~value.rlike(MIXED) | value.rlike(ALLOWED), False).otherwise(window_entropy(value) >= needed)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``base`` and ``added``, arrays of spans.

    A span has kind, start, end (code points, end exclusive) and value, in order
    of start and kind. ``added`` holds random-looking strings that overlap no
    base span. Null and empty texts have no spans; repeated rows are each
    scanned; an empty table gives an empty result.
    """
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(STAND_IN))
    base = F.concat(*(_spans(F.col("text"), kind, rank) for rank, kind in enumerate(BASE_KINDS)))
    candidates = _spans(F.col("text"), CANDIDATE, len(BASE_KINDS))
    apart = lambda span: ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.array_sort(base).alias("base"), candidates.alias("candidates"))
            .select("doc_id", "base", F.filter("candidates", lambda s: apart(s) & is_random(s["value"])).alias("added")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind.name) for kind in BASE_KINDS),
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
