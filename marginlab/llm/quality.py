"""Quality rules: how far a document's characters and common words are from what its language usually shows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlab.sources.sinks import stage

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Common words that a language's reference has, and the most languages with a reference of their own.
COMMON_WORDS, MAX_LANGUAGES = 16, 100
#: Largest Jensen-Shannon distances of a kept document, and the words a text needs for them to mean anything.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE, MIN_WORDS = 0.28, 0.42, 50
_SPACES = r"[\x20\x09-\x0D]+"
_OTHERS = "*"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words that lie in a run of ``size`` words found twice or more in the array, counted once each."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    runs = F.transform(F.array(hashes), lambda own: F.transform(
        F.sequence(F.lit(1), F.size(own) - (size - 1)), lambda at: F.xxhash64(F.slice(own, at, size))))[0]

    def covered(own: Column) -> Column:
        ordered = F.sort_array(F.transform(own, lambda value, at: F.struct(value.alias("run"), at.alias("at"))))
        starts = F.transform(F.array(ordered), lambda x: F.transform(x, lambda run, k: F.when(
            F.coalesce(F.get(x, k - 1)["run"] == run["run"], F.lit(False))
            | F.coalesce(F.get(x, k + 1)["run"] == run["run"], F.lit(False)), run["at"])))[0]
        return F.aggregate(
            F.sort_array(F.array_compact(starts)), F.struct(F.lit(-size).alias("last"), F.lit(0).alias("total")),
            lambda sofar, at: F.struct(at.alias("last"), (sofar["total"] + F.least(F.lit(size), at - sofar["last"])).alias("total")),
            lambda sofar: sofar["total"])

    # Most texts repeat no run, which a hash set tells without sorting.
    found = F.transform(F.array(runs), lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), covered(own)).otherwise(0))[0]
    return F.when(F.size(words) >= size, found).otherwise(0).cast("long")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares, from 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)))


def _class_counts(text: Column, word_chars: Column) -> list[Column]:
    """Characters by class: upper-case letters, digits, other signs, white space, and all the rest."""
    upper, digits, signs = (F.regexp_count(text, F.lit(x)) for x in (r"\p{Lu}", r"\p{N}", r"[^\p{L}\p{M}\p{N}\s]"))
    return [upper, digits, signs, F.length(text) - word_chars, word_chars - upper - digits - signs]


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Base measures and character classes of every row; see :func:`quality_verdicts`."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"), F.col(lang_col).cast("string").alias("lang"),
                       _words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = sum((F.octet_length("text") - F.octet_length(F.replace("text", F.lit(x), F.lit(""))) for x in SYMBOLS), F.lit(0))
    rows = rows.select(
        "row", "text", "lang", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("classes", F.array(*_class_counts(F.col("text"), F.col("word_chars"))))


def _reference(lang: Column, known: DataFrame) -> Column:
    """The language if it is one of the few in ``known``, else the shared reference."""
    return F.when(lang.isin([row.lang for row in known.select("lang").collect()]), lang).otherwise(_OTHERS)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per language the shares of character classes and of its COMMON_WORDS most frequent words, over all documents.

    Languages beyond the MAX_LANGUAGES - 1 with most text, and rows without one,
    share the reference ``*``, so the result is small enough to broadcast.  It is stored, as it is read more than once.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(text.alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(_OTHERS)).alias("lang"))
    chars = F.length(F.regexp_replace("text", _SPACES, ""))
    sums = rows.select("lang", F.array(*_class_counts(F.col("text"), chars)).alias("n")).groupBy("lang").agg(
        F.array(*(F.sum(F.col("n")[k]) for k in range(5))).alias("n"))
    sums = stage(docs.sparkSession, sums, "languages")
    total = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)
    large = sums.where((F.col("lang") != _OTHERS) & (total > 0)).orderBy(total.desc(), "lang").limit(MAX_LANGUAGES - 1)
    own = _reference(F.col("lang"), large)
    sums = sums.select(own.alias("lang"), "n").groupBy("lang").agg(F.array(*(F.sum(F.col("n")[k]) for k in range(5))).alias("n"))
    rows = rows.withColumn("lang", own)
    classes = sums.where(total > 0).select("lang", F.transform("n", lambda x: x / total).alias("class_shares"))
    counts = rows.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("all"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias("top")).join(sizes, "lang")
    common = top.select("lang", F.col("top.word").alias("common"),
                        F.transform("top.count", lambda x: x / F.col("all")).alias("common_shares"))
    return stage(docs.sparkSession, classes.join(common, "lang"), "references")


def quality_verdicts(docs: DataFrame, references: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` as struct ``row``, with their measures, both distances and ``kept``.

    Null texts have no words.  Texts under 20 words and those with over 30 % of
    their words in repeated runs fail at once.  Others are kept if both
    histograms are close to the reference of their language; texts under
    MIN_WORDS words and rows without a reference are kept.
    """
    measured = measure(docs, text_col, lang_col)
    known = F.broadcast(references.select(F.col("lang").alias("reference"), "class_shares", "common", "common_shares"))
    wanted = _reference(F.col("lang"), references)
    joined = measured.join(known, wanted == F.col("reference"), "left")
    all_chars = F.greatest(F.length("text"), F.lit(1))
    found = F.transform("common", lambda word: (F.col("n_words") - F.size(F.array_remove("words", word))) / F.greatest("n_words", F.lit(1)))

    def rest(shares: Column) -> Column:
        return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))))

    joined = joined.withColumn("found", F.when(~F.col("base_failed"), found))
    joined = joined.withColumn("class_distance", jensen_shannon(F.transform("classes", lambda x: x / all_chars), F.col("class_shares")))
    joined = joined.withColumn("word_distance", jensen_shannon(rest(F.col("found")), rest(F.col("common_shares"))))
    far = (F.col("n_words") >= MIN_WORDS) & (
        (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE))
    return joined.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet")).select("doc_id", "text", "lang")
    found = quality_verdicts(docs, language_references(docs))
    return found.select("row.doc_id", *found.columns[1:])
