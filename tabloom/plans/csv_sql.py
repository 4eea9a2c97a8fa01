"""Reference SQL (DuckDB dialect) for parsing CSV text lines one at a time.

`parsed_lines_sql` gives (line_id, fields, reason, n_fields) for a table of lines, with the
same rules as `tabloom.sources.csvline`, written with RE2 regular expressions.
"""

from __future__ import annotations

_QUOTED = '"(?:[^"]|"")*"'
_UNQUOTED = '[^",][^,]*'
WELL_FORMED_RE2 = f"(?:{_QUOTED}|{_UNQUOTED}|)(?:,(?:{_QUOTED}|{_UNQUOTED}|))*"
FIELD_RE2 = f',({_QUOTED}|[^,]*)'


def parsed_lines_sql(table: str, width: int, header_word: str) -> str:
    return f"""
SELECT line_id, fields, n_fields,
       CASE WHEN is_blank THEN 'blank' WHEN NOT formed THEN 'malformed'
            WHEN fields[1] = '{header_word}' THEN 'header'
            WHEN n_fields <> {width} THEN 'field_count' END AS reason
FROM (
  SELECT line_id, is_blank, formed,
         CASE WHEN NOT is_blank AND formed THEN list_transform(
              regexp_extract_all(',' || line, '{FIELD_RE2}', 1),
              lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) END AS fields,
         CASE WHEN NOT is_blank AND formed THEN len(regexp_extract_all(',' || line, '{FIELD_RE2}', 1)) END::INTEGER
           AS n_fields
  FROM (SELECT line_id, line, regexp_full_match(line, '\\s*') AS is_blank,
               regexp_full_match(line, '{WELL_FORMED_RE2}') AS formed FROM {table}))"""
