"""Text jobs wired to a folder of landed tables (``text_lines``, ``search_terms``).

Each function takes a session and the folder holding the Parquet tables and
returns the job's DataFrame.  The DuckDB SQL beside a job states the same
result over the same tables (registered as views under their names); the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import search, vocabulary
from linewise.operators import text as ops
from linewise.session import fresh_dir
from linewise.sources.tables import SEARCH_TERMS, TEXT_LINES, read_table
from linewise.sources.text import text_dedupe as dedupe_lines
from linewise.sources.text import text_scan_lines as scan_physical_lines

NEEDLE = ops.DEFAULT_NEEDLE


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


# Tokens in DuckDB: drop a leading U+FEFF on line 1, then take the maximal
# runs of characters other than space, tab, LF, CR and form feed.
_TOKENS_SQL = """
SELECT line_id, source_file, line_no,
       unnest(regexp_extract_all(
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
         '[^ \\t\\n\\r\\f]+')) AS word
FROM text_lines WHERE line IS NOT NULL
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count(_text(spark, folder))


WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) t GROUP BY word"


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count_by_file(_text(spark, folder))


WORD_COUNT_BY_FILE_SQL = (f"SELECT source_file, word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) t "
                          "GROUP BY source_file, word")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_words(_text(spark, folder))


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n
FROM (SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) t GROUP BY word)
ORDER BY n DESC, word LIMIT 100
"""


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_length_histogram(_text(spark, folder))


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS words, sum(n)::BIGINT AS tokens
FROM (SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) t GROUP BY word) w
GROUP BY length(word)
"""


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_document_frequency(_text(spark, folder))


WORD_DOCUMENT_FREQUENCY_SQL = (f"SELECT word, count(DISTINCT source_file)::BIGINT AS files "
                               f"FROM ({_TOKENS_SQL}) t GROUP BY word")


def word_bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_bigram_count(_text(spark, folder))


WORD_BIGRAM_COUNT_SQL = """
WITH lines AS (
  SELECT line_id, regexp_extract_all(
           CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
           '[^ \\t\\n\\r\\f]+') AS words
  FROM text_lines WHERE line IS NOT NULL
), pairs AS (
  SELECT words[i] AS first, words[i + 1] AS second
  FROM lines, range(1, len(words)) r(i)
)
SELECT first, second, count(*)::BIGINT AS n FROM pairs GROUP BY first, second
"""


def letter_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.letter_count(_text(spark, folder))


# One row per character of every line, then only ASCII letters.
_LETTERS_SQL = """
SELECT source_file, unnest(string_split(regexp_replace(line, '[^A-Za-z]+', '', 'g'), '')) AS letter
FROM text_lines WHERE line IS NOT NULL
"""

LETTER_COUNT_SQL = (f"SELECT letter, count(*)::BIGINT AS n FROM ({_LETTERS_SQL}) t "
                    "WHERE letter <> '' GROUP BY letter")


def letter_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return ops.letter_count_by_file(_text(spark, folder))


LETTER_COUNT_BY_FILE_SQL = (f"SELECT source_file, letter, count(*)::BIGINT AS n FROM ({_LETTERS_SQL}) t "
                            "WHERE letter <> '' GROUP BY source_file, letter")


def letter_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ops.letter_ranking(_text(spark, folder))


LETTER_RANKING_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, letter))::INTEGER AS rank, letter, n
FROM ({LETTER_COUNT_SQL})
"""


def find_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return ops.find_pattern(_text(spark, folder), NEEDLE)


# ASCII-only case folding on both sides, literal substring test.
_FOLD = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_MATCH_SQL = f"contains({_FOLD.format('word')}, {_FOLD.format(repr(NEEDLE))})"

FIND_PATTERN_SQL = f"SELECT DISTINCT word FROM ({_TOKENS_SQL}) t WHERE {_MATCH_SQL}"


def find_pattern_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.find_pattern_counts(_text(spark, folder), NEEDLE)


FIND_PATTERN_COUNTS_SQL = (f"SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) t "
                           f"WHERE {_MATCH_SQL} GROUP BY word")


def find_pattern_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.find_pattern_lines(_text(spark, folder), NEEDLE)


FIND_PATTERN_LINES_SQL = f"""
SELECT line_id, source_file, line_no, count(*)::INTEGER AS matches
FROM ({_TOKENS_SQL}) t WHERE {_MATCH_SQL}
GROUP BY line_id, source_file, line_no
"""


def find_pattern_many(spark: SparkSession, folder: str) -> DataFrame:
    terms = read_table(spark, folder, SEARCH_TERMS)
    return ops.find_pattern_many(_text(spark, folder), terms)


FIND_PATTERN_MANY_SQL = f"""
SELECT term_id, word
FROM (SELECT DISTINCT word FROM ({_TOKENS_SQL}) t) w
JOIN search_terms s ON contains({_FOLD.format('w.word')}, {_FOLD.format('s.term')})
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repeated_lines(_text(spark, folder))


REPEATED_LINES_SQL = """
WITH compared AS (
  SELECT source_file,
         CASE WHEN line_no = 1 AND starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS line
  FROM (SELECT source_file, line_no,
               CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
        FROM text_lines WHERE line IS NOT NULL)
)
SELECT line, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS n
FROM compared
WHERE regexp_replace(line, '[ \\t\\f\\r]', '', 'g') <> ''
GROUP BY line HAVING count(DISTINCT source_file) >= 2
"""


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_words_approx(_text(spark, folder))


def heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_hitter_words(_text(spark, folder))


def text_scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return scan_physical_lines(read_table(spark, folder, TEXT_LINES))


TEXT_SCAN_LINES_SQL = """
SELECT line_id, source_file, line_no, (p.pos)::INTEGER AS piece, p.physical AS line
FROM (
  SELECT line_id, source_file, line_no,
         string_split_regex(regexp_replace(b, '(\\r\\n|\\r|\\n)\\z', ''), '\\r\\n|\\r|\\n') AS pieces
  FROM (SELECT line_id, source_file, line_no,
               CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
        FROM text_lines WHERE line IS NOT NULL)
), LATERAL (SELECT unnest(pieces) AS physical, unnest(range(1, len(pieces) + 1)) AS pos) p
"""


def text_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_lines(read_table(spark, folder, TEXT_LINES))


TEXT_DEDUPE_SQL = """
SELECT line_id, source_file, line_no, line, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY ingested_at, line_id) AS k
  FROM text_lines) WHERE k = 1
"""


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """The search index as it was written for lookups of single words."""
    path = fresh_dir(spark, "word-index")
    search.write_word_index(_text(spark, folder), path)
    return search.read_word_index(spark, path)


WORD_INDEX_SQL = f"""
SELECT word, source_file, list_sort(list(DISTINCT line_no)) AS line_nos FROM ({_TOKENS_SQL}) t GROUP BY word, source_file
"""


def pattern_index(spark: SparkSession, folder: str) -> DataFrame:
    """All search terms answered from an index written without knowing them."""
    path = fresh_dir(spark, "pattern-index")
    search.write_pattern_index(_text(spark, folder), path)
    return search.search_pattern_index(spark, path, read_table(spark, folder, SEARCH_TERMS))


PATTERN_INDEX_SQL = f"""
SELECT term_id, line_id, count(*)::INTEGER AS matches
FROM ({_TOKENS_SQL}) t JOIN search_terms ON contains(
  translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
  translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
GROUP BY term_id, line_id
"""


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.file_keywords(_text(spark, folder))


FILE_KEYWORDS_SQL = f"""
WITH first AS (
  SELECT line_id FROM text_lines QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY ingested_at, line_id) = 1
), counts AS (
  SELECT source_file, word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) t SEMI JOIN first USING (line_id) GROUP BY source_file, word
), scored AS (
  SELECT source_file, word, n,
         round(n * ln((SELECT count(DISTINCT source_file) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word))::INTEGER AS rank, word, n, score
FROM scored QUALIFY rank <= 10
"""


def misspelled_words(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary.misspelled_words(_text(spark, folder))
