"""Lines that an earlier line already says, give or take one word.

Two lines are within one edit when inserting, removing or replacing one word makes them
equal. All such pairs are found by deletion neighbourhoods: a line's variants are the
line itself and the line without each of its words, and lines within one edit have a
variant in common. One edit leaves the first or the last half of a line as it was, so
only lines that share a half with another one are expanded into variants. Variants are
compared by a hash that is quick to make but blind to the order of some words. The words
themselves decide in the end, and where they refute the earliest candidate, the line is
compared again by hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sifting import sift


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Keep the earliest of all lines within one edit of each other, by ``doc_id`` and place in the text.

    A line goes when any earlier line, kept or not, is equal or within one edit. Words are
    what stands between spaces. Lines of fewer than ``min_words`` words (three at least) go only
    when an earlier one is equal, since one word is much of what they say. Blank lines stay.
    Documents that lose all that they say go; all others keep their columns, with the rest of
    the lines in ``text``. A text that is NULL or empty stays. Rows that repeat a ``doc_id``
    count as one document: what is said first in one of them stays in all. An empty table
    stays empty.
    """
    lines = _lines(docs)
    long = lines.withColumn("words", F.octet_length("said") - F.octet_length(F.replace("said", F.lit(" "), F.lit(""))) + 1).filter(F.col("words") >= max(min_words, 3))
    dropped = _exact_repeats(lines).union(_near_repeats(docs, long)).distinct()
    by_doc = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_dropped"))
    joined = docs.join(by_doc.hint("shuffle_hash"), docs["doc_id"] == F.col("_id"), "left")

    kept = lambda said: F.array_except(F.sequence(F.lit(0), F.size(said) - 1), "_dropped")
    rest = _let(F.split(docs["text"].cast("string"), "\n"), lambda said: F.array_join(F.transform(kept(said), lambda k: F.get(said, k)), "\n"))
    text = F.when(F.col("_dropped").isNull(), docs["text"]).otherwise(rest)
    result = joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns), F.col("_dropped").isNull().alias("_whole"))
    return result.filter(F.col("_whole") | _says_something(F.col("text"))).drop("_whole")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is computed once even where ``then`` uses it for each element of an array."""
    return F.transform(F.array(value), then)[0]


def _says_something(text: Column) -> Column:
    return text.rlike(r"\S")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, number and text of each line that isn't blank."""
    return _split(docs).filter(F.col("doc_id").isNotNull() & _says_something(F.col("said")))


def _split(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"], F.posexplode(F.split(docs["text"].cast("string"), "\n")).alias("line", "said"))


def _place() -> Column:
    return F.struct("doc_id", "line")


def _exact_repeats(lines: DataFrame) -> DataFrame:
    """Places of lines that are equal to an earlier one."""
    prints = lines.select("doc_id", "line", F.xxhash64("said").alias("print"))
    firsts = prints.groupBy("print").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last")).filter("first != last")
    return prints.join(firsts, "print").filter(_place() != F.col("first")).select("doc_id", "line")


def _near_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Places of lines that have an earlier line within one edit; of equal lines only the first."""
    halves = lines.select("doc_id", "line", F.xxhash64("said").alias("print"), F.explode(_halves()).alias("half"))
    shared = halves.groupBy("half").agg(F.min("print").alias("a"), F.max("print").alias("b")).filter("a != b").select("half").checkpoint()
    places = sift(halves, shared, "half").join(shared, "half").groupBy("print").agg(F.min(_place()).alias("first")).select("first.*")
    texts = _texts(docs, places.checkpoint()).checkpoint()
    variants = _met(texts.select("doc_id", "line", F.inline(_variants(F.split("said", " "))))).checkpoint()
    judged = _judged(_partners(variants), texts).checkpoint()
    repeats, misled = judged.filter("near").drop("near"), judged.filter("not near").drop("near")
    if misled.isEmpty():
        return repeats
    ordered = _in_order(variants, misled, texts)
    return repeats.union(_judged(_partners(ordered), texts).filter("near").drop("near"))


def _met(variants: DataFrame) -> DataFrame:
    """``variants`` without nearly all of those that only one line has."""
    lines = variants.groupBy("variant").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("doc_id", "line") for f in (F.min, F.max)))
    return sift(variants, lines.filter("min_doc_id != max_doc_id or min_line != max_line"), "variant")


def _judged(partners: DataFrame, texts: DataFrame) -> DataFrame:
    """Say for each line whether it is within one edit of its partner, as ``near``."""
    earlier = texts.select(_place().alias("partner"), F.col("said").alias("before"))
    both = partners.join(texts, ["doc_id", "line"]).join(earlier, "partner")
    return both.select("doc_id", "line", _within_one_edit(F.split("said", " "), F.split("before", " ")).alias("near"))


def _in_order(variants: DataFrame, misled: DataFrame, texts: DataFrame) -> DataFrame:
    """The variants that ``misled`` lines share with others, with a hash that depends on the order of all words."""
    marked = variants.join(misled.withColumn("misled", F.lit(True)), ["doc_id", "line"], "left")
    shared = marked.groupBy("variant").agg(F.max("misled").alias("misled"), (F.min(_place()) != F.max(_place())).alias("shared"))
    rest = variants.join(shared.filter("misled and shared"), "variant", "left_semi").join(texts, ["doc_id", "line"])
    left = F.filter(F.split("said", " "), lambda _, k: k != F.col("gap"))
    return rest.select("doc_id", "line", F.xxhash64(left).alias("variant"), "gap")


def _halves() -> Column:
    """Hashes of a line's beginning and end, so that lines within one edit have one in common.

    Both are as long as the largest power of two that fits twice into the shorter of two
    lines, and a line may be the shorter or the longer one.
    """
    size = lambda words: F.pow(F.lit(2), F.floor(F.log2((words - 1) / 2))).cast("int")
    part = lambda n: F.xxhash64(n, F.call_function("substring_index", F.col("said"), F.lit(" "), n))
    shorter, longer = size(F.col("words")), size(F.col("words") + 1)
    ends = [part(shorter), part(-shorter)]
    return F.when(shorter == longer, F.array(*ends)).otherwise(F.array(*ends, part(longer), part(-longer)))


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at ``places``, with their text in ``said``. Other lines aren't moved."""
    found = sift(_split(docs), places, "doc_id", "line").join(places, ["doc_id", "line"])
    return found.groupBy("doc_id", "line").agg(F.min("said").alias("said"))


def _partners(variants: DataFrame) -> DataFrame:
    """For each line the earliest one before it that has a variant in common with it, as ``partner``.

    Lines of equal length are within one edit when they are equal without the word at one
    gap; lines of different length, when one is equal to the other without a word.
    """
    by_gap = variants.groupBy("variant", "gap").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
    whole = F.col("gap") < 0
    shared = by_gap.groupBy("variant").agg(
        F.min(F.when(whole, F.col("first"))).alias("whole"),
        F.min(F.when(~whole, F.col("first"))).alias("cut"),
        F.map_from_entries(F.collect_list(F.struct("gap", "first"))).alias("by_gap"),
        (F.min("first") != F.max("last")).alias("shared"),
    )
    partner = F.when(whole, F.col("cut")).otherwise(F.least(F.coalesce("whole", F.try_element_at("by_gap", "gap")), F.try_element_at("by_gap", "gap")))
    found = variants.join(shared.filter("shared"), "variant").withColumn("partner", partner).filter(F.col("partner") < _place())
    return found.groupBy("doc_id", "line").agg(F.min("partner").alias("partner"))


def _variants(words: Column) -> Column:
    """Hash ``variant`` of the line (``gap`` -1) and of the line without each of its words (``gap`` is the word's number).

    The hash of a sequence is the sum of its neighbours' hashes, so taking a word out changes three terms.
    """
    pair = lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 24)
    ends = F.array(F.lit(0).cast("bigint"))

    def of(hashes: Column) -> Column:
        at = lambda k: F.get(hashes, k)
        last = F.size(hashes) - 1
        total = F.aggregate(F.sequence(F.lit(1), last), F.lit(0).cast("bigint"), lambda s, k: s + pair(at(k - 1), at(k)))
        without = lambda k: pair(at(k - 1), at(k + 1)) - pair(at(k - 1), at(k)) - pair(at(k), at(k + 1))
        entry = lambda value, gap: F.struct(value.alias("variant"), gap.alias("gap"))
        cuts = lambda whole: F.transform(F.sequence(F.lit(1), last - 1), lambda k: entry(whole + without(k), k - 1))
        return _let(total, lambda whole: F.array_append(cuts(whole), entry(whole, F.lit(-1))))

    return _let(F.concat(ends, F.transform(words, lambda w: F.xxhash64(w)), ends), of)


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether all words but one, or all, are part of a common beginning or a common end."""
    alike = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False) - 1
    start, end = alike(a, b), alike(F.reverse(a), F.reverse(b))
    return (start < 0) | (start + end >= F.greatest(F.size(a), F.size(b)) - 1)
