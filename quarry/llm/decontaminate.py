"""Benchmark passages in documents, also where numbers and names were changed.

Texts are brought into a canonical form: numbers, names and units become typed
placeholders, the other words are lower-cased. Every window of words of the
benchmark's canonical form is looked up by hash among those of the documents.
Where windows fit, the words behind the placeholders are compared. A
re-parameterised question has other values, but uses each of them consistently:
what stands for one value of the benchmark item is the same wherever it recurs.
Where it is not, only the changed windows with that value are left out.

Only SQL functions are used. Documents are never joined with each other, and a
document's windows leave it only if they occur in the benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.joins import checked
from quarry.session import stage
from quarry.sources.tables import read_table

WINDOW_WORDS = 8
#: Ordinary words that a window needs in order to say anything.
LEAST_LITERALS = 4
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Consecutive words of an item that make a leak whatever their share of it.
LEAST_RUN = 13
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "sec", "min", "h", "hours", "minutes", "seconds",
         "days", "weeks", "months", "years", "meters", "metres", "kilometers", "miles", "feet", "inches", "grams",
         "kilograms", "pounds", "liters", "litres", "degrees", "percent", "dollars", "euros", "cents")


def words_of(text: Column) -> Column:
    """Runs of letters and digits, with full stops where they stand within one.

    A full stop, question mark, exclamation mark or line end before a word stays
    with it as ``.``, so that a capital at the start of a sentence is no name.
    """
    marked = F.regexp_replace(F.concat(F.lit(". "), F.coalesce(text, F.lit(""))), r"[.!?\n]+[^\p{L}\p{N}]+", " .")
    plain = F.regexp_replace(marked, r"[^\p{L}\p{N}.]+|[.](?![\p{L}\p{N}])", " ")
    return F.filter(F.split(plain, " +"), lambda w: w != "")


def canonical(words: Column) -> Column:
    """Each word's placeholder or lower-cased form."""
    return F.transform(words, lambda w, i: F.when(w.rlike(r"^[.]?\p{N}"), NUMBER)
                       .when(w.rlike(r"^\p{Lu}\p{Ll}"), NAME)
                       .when((i > 0) & F.lower(w).isin(*UNITS)
                             & F.get(words, i - 1).rlike(r"^[.]?\p{N}"), UNIT)
                       .otherwise(F.ltrim(F.lower(w), F.lit("."))))


def _windows(forms: Column, lengths: list[int]) -> Column:
    """Hashes of the windows that start at each form, for one length after the other; the last ones are shorter."""
    places = F.sequence(F.lit(0), F.greatest(F.size(forms) - 1, F.lit(0)))
    return F.when(F.size(forms) > 0, F.concat(*(
        F.transform(places, lambda i: F.xxhash64(F.slice(forms, i + 1, length))) for length in lengths)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(hash, item_id, place, length, exact, windows, values) of all windows with enough ordinary words.

    An item shorter than a window is one window of its own ``length``. Of an item
    without enough ordinary words in any window, all windows are taken as ``exact``:
    they only count with the item's own values.
    ``windows`` is their number in the item and ``values`` the words behind the
    window's placeholders, null for ordinary words.
    """
    forms = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct().select(
        "item_id", "words", canonical(F.col("words")).alias("forms"))
    placed = forms.select("item_id", "words", "forms", F.posexplode(
        _windows(F.col("forms"), [WINDOW_WORDS])).alias("place", "hash")).where(
        F.col("place") <= F.greatest(F.size("forms") - WINDOW_WORDS, F.lit(0)))
    here = F.slice("forms", F.col("place") + 1, WINDOW_WORDS)
    exact = F.size(F.filter(here, lambda f: ~f.startswith("<"))) < LEAST_LITERALS
    marked = placed.withColumn("exact", exact).withColumn(
        "all_exact", F.min("exact").over(Window.partitionBy("item_id")))
    kept = marked.where("NOT exact OR all_exact").select(
        "hash", "item_id", "place", F.size(here).alias("length"), "exact",
        _values(F.col("words"), F.col("forms"), F.col("place")).alias("values"))
    return kept.withColumn("windows", F.count("*").over(Window.partitionBy("item_id")))


def _values(words: Column, forms: Column, place: Column) -> Column:
    return F.zip_with(F.slice(words, place + 1, WINDOW_WORDS), F.slice(forms, place + 1, WINDOW_WORDS),
                      lambda w, f: F.when(f.startswith("<"), F.ltrim(F.lower(w), F.lit("."))))


def _unchanged() -> Column:
    """Whether a window's values are all those of the item, as they are if it has none."""
    changed = F.exists(F.arrays_zip("asked", "found"), lambda pair: F.coalesce(pair["asked"] != pair["found"], F.lit(False)))
    return ~F.coalesce(changed, F.lit(False))


def _longest_run(places: Column) -> Column:
    """Most consecutive words that windows at these ascending places cover."""
    none = F.struct(F.lit(0).alias("start"), F.lit(-WINDOW_WORDS - 1).alias("last"), F.lit(0).alias("words"))

    def extend(run: Column, place: Column) -> Column:
        start = F.when(place - run["last"] <= WINDOW_WORDS, run["start"]).otherwise(place)
        return F.struct(start.alias("start"), place.alias("last"),
                        F.greatest(run["words"], place - start + WINDOW_WORDS).alias("words"))

    return F.aggregate(places, none, extend, lambda run: run["words"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, changed_values) of each benchmark item in a document.

    ``share`` is the part of the item's windows that the document holds with
    consistent values, however often it repeats them. It is LEAST_SHARE or more,
    or the document holds LEAST_RUN consecutive words of the item.
    ``changed_values`` is the number of the item's values that differ. Null and
    empty texts hold nothing. An item of few words is found wherever a text holds
    just these words. Rows without a doc_id cannot be
    named and are left out; repeated rows count once. Without documents or items
    the result is empty.
    """
    windows = stage(benchmark_windows(benchmark), "benchmark-windows")
    hashes = stage(windows.groupBy("hash").agg(F.max(F.exists("values", lambda v: v.isNotNull())).alias("typed")),
                   "benchmark-hashes")
    lengths = [row.length for row in windows.select("length").distinct().collect()] or [WINDOW_WORDS]
    forms = docs.where("doc_id IS NOT NULL").select("doc_id", canonical(words_of(F.col("text"))).alias("forms"))
    sized = forms.select("doc_id", "forms", F.size("forms").alias("size"))  # not to copy the forms to each window
    hits = stage(sized.select("doc_id", "size", F.posexplode(_windows(F.col("forms"), lengths)).alias("at", "hash"))
                 .join(checked(hashes), "hash").select("doc_id", (F.col("at") % F.col("size")).alias("at"), "hash", "typed")
                 .distinct(), "benchmark-hits")
    matched = hits.join(checked(windows), "hash").withColumn("shift", F.col("at") - F.col("place"))
    passage = ["doc_id", "item_id", "shift"]

    typed = matched.where("typed")
    holders = checked(stage(typed.select("doc_id").distinct(), "typed-documents"))
    texts = (docs.join(holders, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
             .select("doc_id", "words", canonical(F.col("words")).alias("forms")))
    compared = stage(texts.join(typed, "doc_id").select(
        *passage, "place", "windows", "exact", F.col("values").alias("asked"),
        _values(F.col("words"), F.col("forms"), F.col("at")).alias("found")), "typed-windows")
    pairs = (compared.select(*passage, F.explode(F.arrays_zip("asked", "found")).alias("pair"))
             .where("pair.asked IS NOT NULL AND pair.found IS NOT NULL"))
    slots = pairs.groupBy(*passage, "pair.asked").agg(F.min("pair.found").alias("low"), F.max("pair.found").alias("high"))
    values = slots.groupBy(*passage).agg(
        F.collect_set(F.when(F.col("low") != F.col("high"), F.col("asked"))).alias("broken"),
        F.sum(((F.col("low") != F.col("asked")) | (F.col("high") != F.col("asked"))).cast("int")).alias("changed"))
    plain = matched.where("NOT typed").select(*passage, "place", "windows", "exact")
    consistent = ~F.coalesce(F.arrays_overlap("asked", "broken"), F.lit(False))
    held = (compared.unionByName(plain, allowMissingColumns=True).join(values, passage, "left")
            .where((consistent & ~F.col("exact")) | _unchanged())
            .groupBy(*passage).agg(F.sort_array(F.collect_set("place")).alias("places"),
                                   F.first("windows").alias("windows"), F.first("changed").alias("changed"))
            .withColumn("run", _longest_run(F.col("places"))).withColumn("place", F.explode("places")))
    share = F.countDistinct("place") / F.first("windows")
    return (held.groupBy("doc_id", "item_id").agg(
        share.alias("share"), F.coalesce(F.min("changed"), F.lit(0)).alias("changed_values"), F.max("run").alias("run"))
        .where((F.col("share") >= LEAST_SHARE) | (F.col("run") >= LEAST_RUN)).drop("run"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
