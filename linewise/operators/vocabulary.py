"""What words say about files and about each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.text import word_count, word_count_by_file
from linewise.sources.text import text_dedupe


def file_keywords(text_lines: DataFrame, k: int = 10) -> DataFrame:
    """(source_file, rank, word, n, score): the ``k`` words that set each file
    apart, by score = n * ln(files with words / files with the word).

    Redelivered lines count once.  Each task keeps its ``k`` best words of a
    file before they are shuffled, so a long file costs no more than a short one.
    """
    counts = word_count_by_file(text_dedupe(text_lines))
    files = counts.select("source_file").distinct().agg(F.count("*").alias("all_files"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    scored = counts.join(spread, "word").crossJoin(F.broadcast(files)).select(
        "source_file", "word", "n", F.round(F.col("n") * F.ln(F.col("all_files") / F.col("files")), 6).alias("score"))
    best = Window.partitionBy("source_file").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("source_file", F.col("rank").cast("int").alias("rank"), "word", "n", "score")


_OUTER = r"\A[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+\z"


def plain_words(text_lines: DataFrame) -> DataFrame:
    """(word, n): lower-case words of letters and marks, without the symbols around them."""
    words = word_count(text_lines).select(F.lower(F.regexp_replace("word", _OUTER, "")).alias("word"), "n")
    return words.where(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z")).groupBy("word").agg(F.sum("n").alias("n"))


def _shortened(word: Column) -> Column:
    """The word itself (at 0, nothing gone) and without each of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))).alias("rest"),
        i.alias("at"), F.substring(word, i, F.lit(1)).alias("gone")))
    return F.concat(F.array(F.struct(F.xxhash64(word).alias("rest"), F.lit(0).alias("at"), F.lit("").alias("gone"))), without)


def misspelled_words(text_lines: DataFrame, ratio: int = 100) -> DataFrame:
    """(word, n, correction, correction_n): words one edit away from one that
    is at least ``ratio`` times as frequent, with the most frequent such word.

    An edit inserts, deletes or replaces a character or swaps two neighbours.
    Two words one edit apart are equal once at most one character is taken
    out of each, so they meet by an equi-join on what is left.  Where the
    characters came from tells an edit from two: the same place, or
    neighbouring places and the same character.  Only words with at least
    ``ratio`` occurrences can correct others.
    """
    words = plain_words(text_lines)
    cut = lambda df: df.select("word", "n", F.inline(_shortened(F.col("word"))))
    frequent = cut(words.where(F.col("n") >= ratio)).select(
        F.col("word").alias("correction"), F.col("n").alias("correction_n"), "rest", F.col("at").alias("at2"), F.col("gone").alias("gone2"))
    apart = ((F.col("at") == F.col("at2")) | (F.col("at") == 0) | (F.col("at2") == 0)
             | (F.abs(F.col("at") - F.col("at2")) == 1) & (F.col("gone") == F.col("gone2")))
    # Hashes may agree by chance; the words then differ by more than two replacements.
    near = F.levenshtein("word", "correction", 2).between(1, 2)
    pairs = cut(words).join(frequent, "rest").where((F.col("correction_n") >= ratio * F.col("n")) & apart & near)
    best = pairs.groupBy("word", "n").agg(F.min(F.struct((-F.col("correction_n")).alias("n"), "correction")).alias("best"))
    return best.select("word", "n", "best.correction", (-F.col("best.n")).alias("correction_n"))
