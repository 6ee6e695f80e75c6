"""Word, letter and pattern statistics over landed text lines.

Inputs are DataFrames shaped like ``text_lines`` (``line`` plus, where a job
needs them, ``line_no``, ``source_file`` and ``line_id``).  Tokens are the
maximal runs of characters other than space, tab, LF, CR and form feed, taken
after dropping a U+FEFF that starts a file's first line; tokens compare by
exact code points.  Every job keeps redelivered copies: they are stored rows.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.strings import (
    ascii_lower,
    contains_ascii_folded,
    drop_leading_bom,
    drop_trailing_cr,
    is_blank,
    tokenize,
)
from linewise.operators.aggregates import count_by_key, merge_bucket, ranked_top
from linewise.sources.staging import computed_once
from linewise.sources.text import with_text

DEFAULT_NEEDLE = "cool"
ASCII_LETTERS = string.ascii_letters


def tokens(text_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token (column ``word``), with the ``keep`` columns."""
    text = with_text(text_lines)
    return text.select(*keep, F.explode(tokenize(F.col("text"))).alias("word"))


def tokenize_rows(df: DataFrame, col: str = "line", *keep: str) -> DataFrame:
    """One row per token of ``col`` (column ``word``), keeping ``keep``."""
    return df.select(*keep, F.explode(tokenize(F.col(col))).alias("word"))


def explode_chars(df: DataFrame, col: str = "line", *keep: str) -> DataFrame:
    """One row per character (column ``ch``) other than space and LF."""
    chars = df.select(*keep, F.explode(F.split(F.col(col), "", -1)).alias("ch"))
    return chars.where(~F.col("ch").isin("", " ", "\n"))


def filter_ascii_letters(df: DataFrame, col: str = "ch") -> DataFrame:
    """Rows whose value is one ASCII letter a-z or A-Z (``é`` is not)."""
    value = F.col(col)
    # Longer values can sort between two letters, but have more than one byte.
    return df.where((value.between("a", "z") | value.between("A", "Z")) & (F.octet_length(value) == 1))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose value holds the needle literally, ASCII case folded."""
    return df.where(contains_ascii_folded(F.col(col), needle))


def word_count(text_lines: DataFrame) -> DataFrame:
    """(word, n): occurrences of every token; case and punctuation kept.

    Plans as scan, generate, partial count, exchange, final count: each map
    task ships one row per distinct word it saw.
    """
    return count_by_key(tokens(text_lines), "word")


def word_count_by_file(text_lines: DataFrame) -> DataFrame:
    """(source_file, word, n): token counts per source file."""
    return count_by_key(tokens(text_lines, "source_file"), "source_file", "word")


def top_words(text_lines: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, n): the k most frequent tokens, ties by word."""
    return ranked_top(word_count(text_lines), k, [F.desc("n"), F.asc("word")])


def word_length_histogram(text_lines: DataFrame) -> DataFrame:
    """(length, words, tokens): per token length in code points, the number
    of distinct words and of token occurrences of that length."""
    counts = word_count(text_lines).withColumn("length", F.length("word"))
    return counts.groupBy("length").agg(F.count("*").alias("words"), F.sum("n").alias("tokens"))


def word_document_frequency(text_lines: DataFrame) -> DataFrame:
    """(word, files): number of distinct source files containing each token.

    The inner distinct runs as a partial aggregation keyed by file and word,
    so a word common to every file still ships at most one row per file and
    map task.
    """
    pairs = tokens(text_lines, "source_file").distinct()
    return pairs.groupBy("word").agg(F.count("*").alias("files"))


def word_bigram_count(text_lines: DataFrame) -> DataFrame:
    """(first, second, n): adjacent token pairs within a line."""
    text = computed_once(with_text(text_lines).select("text"), {"words": tokenize(F.col("text"))})
    words, size = F.col("words"), F.size("words")
    # arrays_zip (code-generated, unlike a lambda) pairs each token with
    # its successor.
    pairs = F.when(
        size >= 2,
        F.arrays_zip(F.slice(words, 1, size - 1).alias("first"), F.slice(words, 2, size - 1).alias("second")),
    )
    exploded = text.select(F.explode(pairs).alias("pair")).select("pair.first", "pair.second")
    return count_by_key(exploded, "first", "second")


def _letters_only(text: Column) -> Column:
    """The text with every character other than an ASCII letter removed."""
    return F.regexp_replace(text, "[^A-Za-z]+", "")


def letters(text_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per ASCII letter occurrence (column ``letter``).

    Non-letters are removed in one regex pass before the explode, so only
    letters become rows.
    """
    only = _letters_only(F.col("line"))
    chars = text_lines.select(*keep, F.explode(F.split(only, "", -1)).alias("letter"))
    return chars.where(F.col("letter") != "")


def letter_count(text_lines: DataFrame) -> DataFrame:
    """(letter, n) for each ASCII letter that occurs; a and A differ."""
    return count_by_key(letters(text_lines), "letter")


def letter_count_by_file(text_lines: DataFrame) -> DataFrame:
    """(source_file, letter, n): per-file letter profiles."""
    return count_by_key(letters(text_lines, "source_file"), "source_file", "letter")


def letter_ranking(text_lines: DataFrame) -> DataFrame:
    """(rank, letter, n): letter counts from most to least frequent, ties by
    letter in code-point order (capitals first).  At most 52 rows, so the
    global window runs on an already tiny input."""
    counts = letter_count(text_lines)
    order = Window.orderBy(F.desc("n"), F.asc("letter"))
    return counts.select(F.row_number().over(order).cast("int").alias("rank"), "letter", "n")


def matching_tokens(text_lines: DataFrame, needle: str, *keep: str) -> DataFrame:
    """Tokens containing the needle literally after ASCII case folding.

    A token is part of its line, so lines without the needle are left out
    before any is tokenized."""
    words = tokens(text_lines.where(contains_ascii_folded(F.col("line"), needle)), *keep)
    return words.where(contains_ascii_folded(F.col("word"), needle))


def find_pattern(text_lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """(word): distinct tokens containing the needle, ignoring ASCII case only;
    original spellings are kept apart.  The filter runs before the partial
    distinct, so only matching tokens are shuffled."""
    return matching_tokens(text_lines, needle).select("word").distinct()


def find_pattern_counts(text_lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """(word, n): the matching words with their occurrence counts."""
    return count_by_key(matching_tokens(text_lines, needle), "word")


def find_pattern_lines(text_lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """(line_id, source_file, line_no, matches) for stored rows holding at
    least one matching token.  Counting runs inside each row with a
    higher-order filter over its token array, so there is no shuffle."""
    text = with_text(text_lines.where(contains_ascii_folded(F.col("line"), needle)))
    folded_needle = needle.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    hits = F.filter(tokenize(F.col("text")), lambda w: ascii_lower(w).contains(folded_needle))
    counted = computed_once(text.select("line_id", "source_file", "line_no", "text"), {"matches": F.size(hits).cast("int")})
    return counted.where(F.col("matches") > 0).select("line_id", "source_file", "line_no", "matches")


# Past this many search terms the terms are not broadcast; the exact gram
# join below takes over.
TERMS_BROADCAST_LIMIT = 10_000
_GRAM = 3


def grams(word: Column) -> Column:
    """Every distinct substring of length 0 to 3 of a (folded) word."""
    length = F.length(word)

    def of_length(k: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(length - k + 1, F.lit(0)))
        pieces = F.transform(starts, lambda i: F.substring(word, i, k))
        return F.filter(pieces, lambda g: F.length(g) == k)

    parts = [F.array(F.lit(""))] + [of_length(k) for k in range(1, _GRAM + 1)]
    return F.array_distinct(F.flatten(F.array(*parts)))


def find_pattern_many(text_lines: DataFrame, terms: DataFrame,
                      broadcast_limit: int = TERMS_BROADCAST_LIMIT) -> DataFrame:
    """(term_id, word): for every search term, the distinct tokens holding it
    literally after ASCII case folding.  The empty term matches every word;
    a term holding a separator matches none.

    The distinct words are computed once.  A term table of checked size is
    broadcast and matched with a nested-loop predicate.  A larger table is
    joined exactly on a gram key instead: each term keys on its first three
    folded characters (or the whole term when shorter), each word emits all
    its folded substrings of up to three characters, and the literal test
    confirms the candidates.
    """
    words = tokens(text_lines).select("word").distinct()
    folded_words = words.select("word", ascii_lower(F.col("word")).alias("folded_word"))
    folded_terms = terms.select("term_id", ascii_lower(F.col("term")).alias("folded_term"))
    if terms.count() <= broadcast_limit:
        joined = folded_words.join(F.broadcast(folded_terms),
                                   F.col("folded_word").contains(F.col("folded_term")))
    else:
        keyed_terms = folded_terms.withColumn("gram", F.substring("folded_term", 1, _GRAM))
        keyed_words = folded_words.select("word", "folded_word",
                                          F.explode(grams(F.col("folded_word"))).alias("gram"))
        joined = (keyed_words.join(keyed_terms, "gram")
                  .where(F.col("folded_word").contains(F.col("folded_term"))))
    return joined.select("term_id", "word")


def compared_line(text_lines: DataFrame) -> Column:
    """Line text as compared across files: one trailing CR and a file's
    leading U+FEFF dropped, otherwise exact."""
    line = drop_trailing_cr(F.col("line"))
    if "line_no" in text_lines.columns:
        return drop_leading_bom(line, F.col("line_no"))
    return line


def repeated_lines(text_lines: DataFrame, min_files: int = 2) -> DataFrame:
    """(line, files, n): boilerplate line texts found in at least two files.

    Blank lines (only spaces, tabs, form feeds and CRs) and NULL lines are
    ignored.  Two partial aggregations: per (text, file), then per text, so
    a line repeated in every file ships one row per file and map task.
    """
    texts = (text_lines.where(F.col("line").isNotNull())
             .select("source_file", compared_line(text_lines).alias("line"))
             .where(~is_blank(F.col("line"))))
    per_file = texts.groupBy("line", "source_file").agg(F.count("*").alias("n"))
    totals = per_file.groupBy("line").agg(F.count("*").alias("files"), F.sum("n").alias("n"))
    return totals.where(F.col("files") >= min_files)


def distinct_words_approx(text_lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """(distinct_words): HyperLogLog sketch estimate of the number of distinct
    tokens.

    The sketch (2^16 slots, about 0.4% relative standard error, so a 2% error
    is five standard errors away) is a compact binary aggregation buffer:
    every task builds one, the sketches are merged in buckets of tasks and
    the bucket sketches once more (unions do not depend on order or
    partitioning).  Small inputs stay in the sketch's exact list mode.
    """
    words = tokens(text_lines)
    buckets = words.groupBy(merge_bucket()).agg(F.hll_sketch_agg("word", lg_config_k).alias("sketch"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return buckets.agg(estimate.alias("distinct_words"))


def heavy_hitter_words(text_lines: DataFrame, threshold: float = 0.005,
                       slack: float = 0.001) -> DataFrame:
    """(word, estimated_n): words making up at least ``threshold`` of all
    tokens, found in one pass with Misra-Gries summaries.

    Each partition keeps at most ``ceil(1/slack)`` counters, so it ships a
    bounded summary however large its input.  Summed per word, the counters
    undercount by at most ``slack * N``; reporting words whose estimate is at
    least ``(threshold - slack) * N`` therefore returns every word at or above
    the threshold and none below ``threshold - slack``.
    """
    from linewise.operators.sketches import misra_gries

    from linewise.session import ensure_checkpoint_dir

    capacity = math.ceil(1.0 / slack)
    ensure_checkpoint_dir(text_lines.sparkSession)
    # The summaries (at most capacity + 1 rows per partition) are written
    # once, so the text is read in a single pass for both the total and the
    # estimates.
    summary = misra_gries(tokens(text_lines).select("word"), "word", capacity).checkpoint()
    total = summary.where(F.col("word").isNull()).agg(F.sum("count")).scalar()
    estimates = (summary.where(F.col("word").isNotNull())
                 .groupBy("word").agg(F.sum("count").cast("double").alias("estimated_n")))
    return estimates.where(F.col("estimated_n") >= F.lit(threshold - slack) * total)
