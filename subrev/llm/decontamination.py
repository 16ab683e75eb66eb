"""Benchmark decontamination by question templates.

Numbers, names and units are replaced by typed placeholders, so a question that
was copied with other values still reads the same. Windows of template words are
hashed and joined between benchmark and documents; a hit counts only if the
values behind the placeholders were exchanged consistently: the same value on one
side always stands for the same value on the other.

A window has at least ``WIDTH`` words, and goes on until ``LITERAL_WORDS`` of them
are words of their own and not placeholders. Where it ends follows from its words
alone, so any shared passage of that size holds a window that both sides have,
wherever it stands. An item of fewer words is one window of its own length, looked
for with other values only if it has enough own words.

Names are known by their capital letter, so a copy in other case has another
template. The lower-cased words themselves are therefore compared as well, in
windows of ``WIDTH`` words. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subrev.operators.lookup import fits_broadcast

WIDTH = 8
# Fewer words of its own, besides placeholders, say too little, so a window goes on until it has these.
LITERAL_WORDS = 5

NUMBER, NAME, UNIT = "\ue001", "\ue002", "\ue003"  # private-use characters

# Units of measure and money that may follow a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "oz", "ml", "l", "s", "min", "h", "hours",
         "minutes", "seconds", "days", "weeks", "months", "years", "meters", "kilometers", "miles", "grams",
         "kilograms", "pounds", "liters", "dollars", "euros", "cents", "percent")


def _plain(text: Column) -> Column:
    """Lower-case words separated by white space, without punctuation."""
    return F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\s{NUMBER}{NAME}{UNIT}]+", ""))


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def template_words(text: Column) -> Column:
    """Words of a text with placeholders for numbers, names and units.

    A name is a capitalised word that does not begin a sentence. The result has a
    word for each word of ``literal_words``.
    """
    marked = F.regexp_replace(text, r"(?<=[^.!?:\s]\s)\p{Lu}[\p{L}'’-]+", NAME)
    marked = F.regexp_replace(marked, r"\p{N}+(?:[.,]\p{N}+)*", NUMBER)
    marked = F.regexp_replace(marked, rf"(?<={NUMBER}\s?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", UNIT)
    return _words(_plain(marked))


def literal_words(text: Column) -> Column:
    """The words as written, aligned with ``template_words``."""
    return _words(_plain(text))


def _own_words(words: Column) -> Column:
    """Positions from 1 of the words that are no placeholders."""
    return F.filter(F.sequence(F.lit(1), F.size(words)),
                    lambda i: ~F.get(words, i - 1).isin(NUMBER, NAME, UNIT, NUMBER + UNIT))


def _template_windows(words: Column, written: Column, own: Column, width: Column) -> Column:
    """(position from 1, hash, words as written) of the windows that hold no smaller one with the same end.

    ``own`` holds the positions of ``_own_words``. Each of them stands for the starts
    from the word after the one before it; of starts with the same end the last is
    enough. So there are few windows per word, and none in plain columns of numbers.
    Windows without placeholders are left to ``_plain_windows``.
    """
    def beginning(at: Column, k: Column) -> Column:
        enough = F.get(own, k + (LITERAL_WORDS - 1))
        first = F.greatest(F.coalesce(F.get(own, k - 1), F.lit(0)) + 1, F.least(at, enough - width + 1))
        plain = F.coalesce(F.get(own, k + width - 1) == at + width - 1, F.lit(False))
        last = F.least(at - plain.cast("int"), F.size(words) - width + 1)
        # Most words stand among others without a placeholder near; they are passed over before anything else is worked out.
        near = ~(plain & (F.coalesce(F.get(own, k - 1), F.lit(0)) == at - 1))
        return F.when(near & enough.isNotNull() & (first <= last), F.transform(F.sequence(first, last), lambda start: F.struct(
            start.alias("position"), F.greatest(width, enough - start + 1).alias("length"))))

    spans = F.flatten(F.array_compact(F.transform(own, beginning)))
    return F.transform(spans, lambda s: F.struct(
        s["position"].alias("position"), F.xxhash64(F.slice(words, s["position"], s["length"])).alias("window"),
        F.slice(written, s["position"], s["length"]).alias("words")))


def _plain_windows(hashes: Column, width: int) -> Column:
    """(position from 1, hash, NULL) of all windows of ``width`` words, whose own hashes are given; equal hashes mean equal words."""
    last = F.size(hashes) - width + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda start: F.struct(
        start.alias("position"), F.xxhash64(*(F.get(hashes, start + (k - 1)) for k in range(width))).alias("window"),
        F.lit(None).cast("array<string>").alias("words"))))


def _same_exchange(ours: Column, theirs: Column) -> Column:
    """True when values correspond one to one."""
    pairs = F.size(F.array_distinct(F.arrays_zip(ours.alias("a"), theirs.alias("b"))))
    return (pairs == F.size(F.array_distinct(ours))) & (pairs == F.size(F.array_distinct(theirs)))


def _together(*windows: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*windows)))


def _read(texts: DataFrame) -> DataFrame:
    """Adds words as written with their hashes, template words and the positions of own words."""
    read = texts.select("*", literal_words(F.col("body")).alias("w"), template_words(F.col("body")).alias("t"))
    return read.drop("body").select("*", F.transform("w", lambda word: F.xxhash64(word)).alias("h"), _own_words(F.col("t")).alias("own"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of document and benchmark item that share a passage.

    Returns ``doc_id``, ``item_id``, ``windows`` (places in the item where a matching
    window begins) and ``exact`` (whether some window has the very same values). NULL
    or empty texts take no part; repeated rows count once. An item of one word is found
    wherever that word stands. If either table is empty, so is the result.

    Windows with placeholders carry their words along, so each text is read once and
    never shuffled while the benchmark is small enough to be copied to all tasks.
    """
    items = _read(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("body"))).where(
        "w[0] <> ''").withColumn("width", F.least(F.size("w"), F.lit(WIDTH)))
    short = [r.width for r in items.select("width").where(F.col("width") < WIDTH).distinct().collect()]
    w, h, t, own, width = F.col("w"), F.col("h"), F.col("t"), F.col("own"), F.col("width")
    widths = [WIDTH, *short]
    index = (
        items.select("item_id", F.explode(_together(
            _template_windows(t, w, own, width), *(F.when(width == n, _plain_windows(h, n)) for n in widths))).alias("x"))
        .groupBy("item_id", "x.window", F.col("x.words").alias("item_words")).agg(F.min("x.position").alias("place"))
    )
    index = F.broadcast(index) if fits_broadcast(index) else index
    read = _read(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body")))
    windows = read.select("doc_id", F.explode(_together(*(found for n in widths for found in (
        _template_windows(t, w, own, F.lit(n)), _plain_windows(h, n))))).alias("x")).select("doc_id", "x.window", "x.words")
    plain = F.col("words").isNull()
    shared = windows.join(index, "window").where(plain | _same_exchange(F.col("words"), F.col("item_words")))
    return shared.groupBy("doc_id", "item_id").agg(
        F.count_distinct("place").alias("windows"), F.max(plain | (F.col("words") == F.col("item_words"))).alias("exact"))
