"""Reference SQL (DuckDB dialect) for the daily index and document extraction jobs."""

from __future__ import annotations

from formledger.plans.sql_text import strip_ws

PARSE_DAILY_INDEX_SQL = f"""
WITH h AS (SELECT index_file, min(line_no) AS header_no FROM index_line WHERE starts_with(line, 'CIK|') GROUP BY 1),
b AS (
  SELECT l.index_file, l.line_no, string_split(l.line, '|') AS f
  FROM index_line l JOIN h USING (index_file) WHERE l.line_no > h.header_no
)
SELECT index_file, line_no, {strip_ws('f[1]')} AS cik, {strip_ws('f[2]')} AS company, {strip_ws('f[3]')} AS form,
  CASE WHEN regexp_matches({strip_ws('f[4]')}, '^[0-9]{{8}}$')
    THEN CAST(try_strptime({strip_ws('f[4]')}, '%Y%m%d') AS DATE) END AS date_filed,
  {strip_ws('f[5]')} AS file_name,
  CAST(try_strptime(regexp_extract(index_file, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS index_date
FROM b WHERE len(f) = 5 AND regexp_matches({strip_ws('f[1]')}, '^[0-9]+$')
"""

_FORM4 = f"""
idx AS ({PARSE_DAILY_INDEX_SQL}),
f4 AS (
  SELECT regexp_replace(string_split(file_name, '/')[-1], '\\.txt$', '') AS accession_number,
    arg_min(index_date, (file_name, index_date)) AS index_date, min(file_name) AS file_name
  FROM idx WHERE form = '4' AND date_filed = index_date GROUP BY 1
)
"""

FORM4_ENTRIES_SQL = f"WITH {_FORM4} SELECT accession_number, index_date, file_name FROM f4"

UNPROCESSED_FILINGS_SQL = f"""
WITH {_FORM4}
SELECT accession_number, index_date FROM f4
WHERE accession_number NOT IN (SELECT accession_number FROM form_submission WHERE accession_number IS NOT NULL)
"""

EXTRACT_OWNERSHIP_XML_SQL = """
WITH d AS (SELECT DISTINCT file_name, text FROM filing_text),
p AS (
  SELECT file_name, text, instr(text, '<XML>') AS s,
    instr(substr(text, instr(text, '<XML>') + 5), '</XML>') AS e
  FROM d
)
SELECT regexp_replace(string_split(file_name, '/')[-1], '\\.txt$', '') AS accession_number,
  CASE WHEN s > 0 AND e > 0 THEN regexp_replace(substr(text, s + 5, e - 1), '^\\s+|\\s+$', '', 'g') END AS xml
FROM p
"""
