"""Quality rules: repetition counts, and how far a text's histograms are from those of its language.

Two histograms describe a text: its characters by class, and its words by the
most common function words with one bin for all others.  The reference of a
language is their mean over the documents that pass the basic rules, taken anew
over the half nearest to it, so that odd documents do not shape it.  A text is
rejected when the Jensen-Shannon distance to its language's reference is too
large; a text too short to have a steady histogram is not judged by it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import stored
from weatherloom.session import work_root

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: The six most frequent function words of English, German, French and Spanish that differ between them.
COMMON_WORDS = "the of and to in is der die und den das ist de la le et des les que el en y los se".split()


@dataclass(frozen=True)
class Limits:
    """``shortest`` words and ``repeated`` percent of words in repeated windows are the basic rules.

    The histograms count from ``class_chars`` characters and ``common_words`` words of any kind on.  Distances lie
    between 0 (the same) and 1 (nothing in common).  99 of 100 sound documents of 100 to 200 words stay within 0.15 by
    classes and 0.18 by words, longer ones closer; a text without any function word is at about 0.28 by words.
    """

    shortest: int = 10
    repeated: int = 20
    class_chars: int = 200
    class_distance: float = 0.18
    common_words: int = 100
    word_distance: float = 0.2


def _words(spaced: Column) -> Column:
    """The words of a trimmed text whose only white space is the space character."""
    words = F.split(spaced, " ")
    return F.when(F.contains(spaced, F.lit("  ")) | (spaced == ""), F.filter(words, lambda w: w != "")).otherwise(words)


def _window_hashes(words: Column) -> Column:
    """A hash for every window of five words."""
    last = F.size(words) - WINDOW
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(last >= 0, windows).otherwise(F.array().cast("array<bigint>"))


def _covered(placed: Column) -> Column:
    """How many words the windows cover that share their hash with another; ``placed`` has (hash, position) in order."""
    nothing = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(-1).alias("i")))
    trio = F.arrays_zip(placed.alias("own"), F.concat(nothing, placed).alias("before"), F.slice(placed, 2, F.size(placed)).alias("after"))
    twice = F.filter(trio, lambda t: (t["own"]["h"] == t["before"]["h"]) | (t["own"]["h"] == t["after"]["h"]))
    starts = F.sort_array(F.transform(twice, lambda t: t["own"]["i"]))
    state = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    total = F.aggregate(starts, state, lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")))
    return total["n"]


def _occurrences(word: str) -> Column:
    """How often ``word`` stands in ``_common``, where each word has a space of its own on both sides."""
    return ((F.length("_common") - F.length(F.replace("_common", F.lit(f" {word} "), F.lit("")))) / (len(word) + 2)).cast("int")


def measures(documents: DataFrame, *extra: str) -> DataFrame:
    """Counts of each whole text: one row for each row of ``documents(text, lang)``, with the ``extra`` columns.

    Null texts count as empty.  ``classes`` and ``common`` are the histograms, as counts.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda c, gap: F.replace(c, F.lit(gap), F.lit(" ")), SPACE[1:], text)
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    common = F.filter(F.split(F.lower("_spaced"), " "), lambda w: w.isin(COMMON_WORDS))
    counted = documents.select(*extra, "lang", text.alias("_text"), F.trim(spaced).alias("_spaced")).select(
        "*", _words(F.col("_spaced")).alias("_words")
    ).select(
        *extra,
        "lang",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length("_text").alias("_chars"),
        F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[0-9]")).alias("_digits"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("_upper"),
        F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s]")).alias("_marks"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
        _window_hashes(F.col("_words")).alias("_windows"),
        F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")).alias("_common"),
    )
    # Only texts that repeat a window need their windows sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    spaces = F.col("_chars") - F.col("word_chars")
    plain = F.col("word_chars") - F.col("_upper") - F.col("_digits") - F.col("_marks")
    classes = (plain, F.col("_upper"), F.col("_digits"), spaces, F.col("_marks") - F.col("n_symbols"), F.col("n_symbols"))
    return counted.withColumn("_placed", placed).select(
        *extra,
        "lang",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_placed").isNull(), 0).otherwise(_covered(F.col("_placed"))).cast("long").alias("n_repeat_words"),
        F.array(*[F.greatest(c, F.lit(0)).cast("int") for c in classes]).alias("classes"),
        F.array(*[_occurrences(w) for w in COMMON_WORDS]).alias("common"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda s, n: s + n)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, the square root of the divergence) of two histograms of shares; null if either is."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    both = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    divergence = F.aggregate(both, F.lit(0.0), lambda s, x: s + x)
    return F.when(divergence > 0, F.sqrt(divergence)).when(divergence <= 0, 0.0)


def judge(documents: DataFrame, limits: Limits = Limits(), *, key: str = "doc_id") -> DataFrame:
    """One row for each row of ``documents(key, text, lang)`` with its counts, distances and verdict ``kept``.

    ``base_failed`` marks texts that are too short or repeat themselves.  Distances are null where a histogram is too
    small to judge, or where no document of the language passes the basic rules; such texts are kept.  Documents
    without a language are compared with each other.
    """
    work_root(documents.sparkSession)
    failed = (F.col("n_words") < limits.shortest) | (100 * F.col("n_repeat_words") > limits.repeated * F.col("n_words"))
    found = measures(documents, key).withColumn("base_failed", failed)
    chars, common = (F.aggregate(c, F.lit(0), lambda s, n: s + n) for c in ("classes", "common"))
    by_word = F.concat("common", F.array(F.col("n_words").cast("int") - common))
    found = found.select(
        key,
        F.coalesce("lang", F.lit("")).alias("_lang"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(chars >= limits.class_chars, _shares(F.col("classes"))).alias("_classes"),
        F.when(F.col("n_words") >= limits.common_words, _shares(by_word)).alias("_common"),
    ).checkpoint()  # texts are read and measured once

    sizes = {"_classes": 6, "_common": len(COMMON_WORDS) + 1}

    def mean(column: str, among: Column) -> Column:
        share = [F.avg(F.when(among, F.get(column, F.lit(k)))) for k in range(sizes[column])]
        return F.when(F.count(F.when(among, F.col(column))) > 0, F.array(*share)).alias(f"{column}_mean")

    def compared_with(reference: DataFrame, rows: DataFrame) -> DataFrame:
        far = {name: distance(F.col(c), F.col(f"{c}_mean")) for name, c in (("class_distance", "_classes"), ("word_distance", "_common"))}
        return rows.join(stored(reference), "_lang", "left").withColumns(far).drop("_classes_mean", "_common_mean")

    sound = found.where(~F.col("base_failed"))
    near = compared_with(sound.groupBy("_lang").agg(*[mean(c, F.lit(True)) for c in sizes]), sound)
    middle = near.groupBy("_lang").agg(*[F.percentile_approx(c, 0.5).alias(f"_{c}") for c in ("class_distance", "word_distance")])
    near = near.join(stored(middle), "_lang").groupBy("_lang")
    reference = near.agg(
        mean("_classes", F.col("class_distance") <= F.col("_class_distance")), mean("_common", F.col("word_distance") <= F.col("_word_distance"))
    )
    compared = compared_with(reference, found)
    far = reduce(
        Column.__or__,
        [F.coalesce(F.col(c) > limit, F.lit(False)) for c, limit in (("class_distance", limits.class_distance), ("word_distance", limits.word_distance))],
    )
    return compared.withColumn("kept", ~F.col("base_failed") & ~far).drop("_lang", "_classes", "_common")
