"""Reference SQL (DuckDB dialect) for the text jobs."""

from __future__ import annotations

TEXT_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM text_lines"

_WORDS = """words AS (SELECT w AS word FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t]+')) AS w FROM text_lines)
                WHERE w <> '')"""

TEXT_WORD_COUNT_SQL = f"""WITH {_WORDS}
SELECT word, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY word COLLATE "binary"))::INTEGER AS rank
FROM words GROUP BY word"""

TEXT_WORD_COUNT_STREAM_SQL = f"WITH {_WORDS}\nSELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"

# For a folder of text files that hold the lines under their file names.
WORDS_BY_FILE_SQL = """
WITH words AS (SELECT file_name, unnest(regexp_split_to_array(line, '[ \\t\\r\\n]+')) AS word FROM text_lines),
counts AS (SELECT word, file_name, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word)::BIGINT AS n_files FROM counts"""

QUERIES = {
    "text_line_count": TEXT_LINE_COUNT_SQL,
    "text_word_count": TEXT_WORD_COUNT_SQL,
    "text_word_count_stream": TEXT_WORD_COUNT_STREAM_SQL,
}
