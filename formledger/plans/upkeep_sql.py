"""Reference SQL (DuckDB dialect) for the upkeep, quality and line jobs with default parameters."""

from __future__ import annotations

from formledger.plans.filings_sql import SUBMISSION_TIEBREAK
from formledger.plans.sql_text import digits_to_long, parse_date, parse_number, strip_ws, upper_trim

CHECK_NOT_NULL_SQL = """
SELECT 'form_submission.accession_number' AS "check",
  CAST(count(*) FILTER (WHERE accession_number IS NULL) AS BIGINT) AS violations FROM form_submission
UNION ALL SELECT 'form_owner.rptownercik', CAST(count(*) FILTER (WHERE rptownercik IS NULL) AS BIGINT) FROM form_owner
UNION ALL SELECT 'form_line.nonderiv_trans_sk', CAST(count(*) FILTER (WHERE nonderiv_trans_sk IS NULL) AS BIGINT)
  FROM form_line
"""

CHECK_UNIQUE_SQL = """
SELECT accession_number, CAST(count(*) AS BIGINT) AS rows FROM form_submission
WHERE accession_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_NON_NEGATIVE_SQL = f"""
SELECT accession_number, nonderiv_trans_sk, 'trans_shares' AS "column", trans_shares AS value FROM form_line
WHERE {parse_number('trans_shares')} < 0
UNION ALL
SELECT accession_number, nonderiv_trans_sk, 'trans_pricepershare', trans_pricepershare FROM form_line
WHERE {parse_number('trans_pricepershare')} < 0
"""

_DOOMED = f"""
doomed AS (
  SELECT DISTINCT accession_number FROM form_submission WHERE year({parse_date('filing_date', 'short')}) = 2023
)
"""

PURGE_PREVIEW_SQL = f"""
WITH {_DOOMED}
SELECT 'form_line' AS "table", CAST(count(*) AS BIGINT) AS rows FROM form_line
  WHERE accession_number IN (SELECT accession_number FROM doomed)
UNION ALL SELECT 'form_owner', CAST(count(*) AS BIGINT) FROM form_owner
  WHERE accession_number IN (SELECT accession_number FROM doomed)
UNION ALL SELECT 'form_submission', CAST(count(*) AS BIGINT) FROM form_submission
  WHERE accession_number IN (SELECT accession_number FROM doomed)
"""

PURGE_FILING_YEAR_SQL = f"""
WITH {_DOOMED},
c AS (
  SELECT 'form_line' AS t, accession_number IN (SELECT accession_number FROM doomed) AS d FROM form_line
  UNION ALL SELECT 'form_owner', accession_number IN (SELECT accession_number FROM doomed) FROM form_owner
  UNION ALL SELECT 'form_submission', accession_number IN (SELECT accession_number FROM doomed) FROM form_submission
)
SELECT t AS "table", CAST(count(*) FILTER (WHERE d) AS BIGINT) AS rows_deleted,
  CAST(count(*) FILTER (WHERE d IS NOT TRUE) AS BIGINT) AS rows_left
FROM c GROUP BY t
"""

LOAD_AUDIT_SQL = f"""
WITH s AS (
  SELECT * FROM form_submission
  WHERE {parse_date('filing_date', 'short')} BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS submission_rows,
  CAST((SELECT count(DISTINCT accession_number) FROM s) AS BIGINT) AS distinct_accessions,
  CAST((SELECT count(*) FROM s JOIN form_owner o USING (accession_number)) AS BIGINT) AS owner_rows,
  CAST((SELECT count(*) FROM s JOIN form_line l USING (accession_number)) AS BIGINT) AS line_rows
"""

NEXT_LOAD_WINDOW_SQL = f"""
SELECT 'filings' AS feed, coalesce(max({parse_date('filing_date')}), DATE '2026-01-01') AS start,
  DATE '2025-12-31' AS "end" FROM form_submission
UNION ALL
SELECT 'bars', coalesce(max(CAST(date AS DATE)), DATE '2023-01-01'), DATE '2025-12-31' FROM price_bar
"""

TABLE_FRESHNESS_SQL = """
SELECT 'form_submission' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS TIMESTAMP) AS last_loaded
  FROM form_submission
UNION ALL SELECT 'form_owner', CAST(count(*) AS BIGINT), NULL FROM form_owner
UNION ALL SELECT 'form_line', CAST(count(*) AS BIGINT), NULL FROM form_line
UNION ALL SELECT 'price_bar', CAST(count(*) AS BIGINT), CAST(max(loaded_at) AS TIMESTAMP) FROM price_bar
"""

ACCESSION_ALIGNMENT_SQL = f"""
WITH s AS (
  SELECT {strip_ws('accession_number')} AS accession_number,
    min(strftime({parse_date('filing_date')}, '%Y-%m')) AS month
  FROM form_submission WHERE {strip_ws('accession_number')} <> '' GROUP BY 1
)
SELECT accession_number, 'error' AS severity, month FROM s
WHERE accession_number NOT IN (SELECT {strip_ws('accession_number')} FROM form_owner
                               WHERE accession_number IS NOT NULL)
UNION ALL
SELECT accession_number, 'warning', month FROM s
WHERE accession_number NOT IN (SELECT {strip_ws('accession_number')} FROM form_line
                               WHERE accession_number IS NOT NULL)
"""

READ_CONSTITUENTS_SQL = f"""
SELECT DISTINCT {upper_trim('symbol')} AS symbol_norm, {digits_to_long('cik')} AS cik_int,
  {strip_ws('security')} AS security, {strip_ws('gics_sector')} AS gics_sector,
  {strip_ws('gics_sub_industry')} AS gics_sub_industry
FROM constituent WHERE {upper_trim('symbol')} <> ''
"""

COMPANY_TICKERS_SQL = f"""
SELECT cik_str, {upper_trim('ticker')} AS ticker, title FROM ticker_map
"""

NORMALIZE_DATES_SQL = f"""
WITH t AS (
  SELECT filing_date AS raw FROM form_submission UNION SELECT period_of_report FROM form_submission
  UNION SELECT date_of_orig_sub FROM form_submission UNION SELECT trans_date FROM form_line
)
SELECT raw, {parse_date('raw')} AS parsed FROM t
"""

NORMALIZE_IDENTIFIERS_SQL = f"""
SELECT DISTINCT issuertradingsymbol, issuercik, {upper_trim('issuertradingsymbol')} AS symbol_norm,
  {digits_to_long('issuercik')} AS cik_int
FROM form_submission
"""


def _flag(x: str) -> str:
    v = f"lower({strip_ws(x)})"
    return (
        f"CASE WHEN {v} IN ('1', 'true', 'y', 'yes') THEN '1' "
        f"WHEN {v} IN ('0', 'false', 'n', 'no') THEN '0' ELSE '' END"
    )


NORMALIZE_FLAGS_SQL = f"""
SELECT DISTINCT is_director, is_officer, is_tenpercentowner, is_other, rptownername,
  {_flag('is_director')} AS director, {_flag('is_officer')} AS officer,
  {_flag('is_tenpercentowner')} AS ten_percent, {_flag('is_other')} AS other,
  coalesce({strip_ws("regexp_replace(rptownername, '\\s+', ' ', 'g')")}, '') AS name_clean
FROM form_owner
"""

_LINES_WITH_ISSUER = f"""
dim AS (
  SELECT accession_number, issuername FROM (
    SELECT *, row_number() OVER (PARTITION BY accession_number
      ORDER BY coalesce(year, -1) DESC, {SUBMISSION_TIEBREAK}) AS rn
    FROM form_submission) WHERE rn = 1
),
lwi AS (
  SELECT l.accession_number, l.nonderiv_trans_sk, d.issuername, l.trans_acquired_disp_cd AS flag,
    coalesce({parse_number('l.trans_shares')}, 0) * coalesce({parse_number('l.trans_pricepershare')}, 0)
      AS trans_value
  FROM form_line l JOIN dim d USING (accession_number) WHERE l.trans_acquired_disp_cd IN ('A', 'D')
)
"""

LINES_WITH_ISSUER_SQL = f"WITH {_LINES_WITH_ISSUER} SELECT * FROM lwi"

ACQUIRED_DISPOSED_COUNTS_SQL = f"""
WITH {_LINES_WITH_ISSUER} SELECT flag, CAST(count(*) AS BIGINT) AS lines FROM lwi GROUP BY flag
"""

_PIVOT = f"""
{_LINES_WITH_ISSUER.strip()},
pv AS (
  SELECT issuername, coalesce(sum(trans_value) FILTER (WHERE flag = 'A'), 0) AS acquired,
    coalesce(sum(trans_value) FILTER (WHERE flag = 'D'), 0) AS disposed
  FROM lwi WHERE issuername IS NOT NULL GROUP BY issuername
)
"""

ISSUER_VALUE_PIVOT_SQL = f"WITH {_PIVOT} SELECT * FROM pv"

TOP_ISSUERS_SQL = f"""
WITH {_PIVOT},
lng AS (SELECT 'A' AS side, issuername, acquired AS value FROM pv
        UNION ALL SELECT 'D', issuername, disposed FROM pv),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY value DESC, issuername) AS rk FROM lng)
SELECT side, issuername, value, CAST(rk AS BIGINT) AS rank FROM r WHERE rk <= 10
"""

DEDUPE_LATEST_SQL = """
SELECT 'form_submission' AS "table", CAST(count(*) AS BIGINT) AS rows_kept
  FROM (SELECT DISTINCT accession_number FROM form_submission)
UNION ALL SELECT 'form_owner', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT accession_number, rptownercik FROM form_owner)
UNION ALL SELECT 'form_line', CAST(count(*) AS BIGINT)
  FROM (SELECT DISTINCT accession_number, nonderiv_trans_sk FROM form_line)
"""

LOAD_BULK_FILINGS_SQL = """
WITH c AS (
  SELECT 'form_submission' AS t, (SELECT count(*) FROM form_submission WHERE year IS NOT NULL) AS rows_in,
    (SELECT count(*) FROM (SELECT DISTINCT accession_number FROM form_submission
      WHERE year IS NOT NULL AND accession_number IS NOT NULL)) AS keys
  UNION ALL
  SELECT 'form_owner', (SELECT count(*) FROM form_owner WHERE year IS NOT NULL),
    (SELECT count(*) FROM (SELECT DISTINCT accession_number, rptownercik FROM form_owner
      WHERE year IS NOT NULL AND accession_number IS NOT NULL AND rptownercik IS NOT NULL))
  UNION ALL
  SELECT 'form_line', (SELECT count(*) FROM form_line WHERE year IS NOT NULL),
    (SELECT count(*) FROM (SELECT DISTINCT accession_number, nonderiv_trans_sk FROM form_line
      WHERE year IS NOT NULL AND accession_number IS NOT NULL AND nonderiv_trans_sk IS NOT NULL))
)
SELECT t AS "table", CAST(rows_in AS BIGINT) AS rows_in, CAST(keys AS BIGINT) AS keys,
  CAST(rows_in - keys AS BIGINT) AS duplicates_dropped FROM c
"""

UNION_BATCHES_SQL = """
SELECT 'form_submission' AS "table", CAST(count(*) AS BIGINT) AS rows FROM form_submission
UNION ALL SELECT 'form_owner', CAST(count(*) AS BIGINT) FROM form_owner
UNION ALL SELECT 'form_line', CAST(count(*) AS BIGINT) FROM form_line
"""

# The configured checks: NULL keys, negative numbers, and accessions repeated after
# one submission is kept per accession (in the dimension and in the filing fact).
QUALITY_REPORT_SQL = f"""
WITH dim AS (
  SELECT accession_number FROM (
    SELECT accession_number, row_number() OVER (PARTITION BY accession_number ORDER BY coalesce(year, -1) DESC) AS rn
    FROM form_submission) WHERE rn = 1
),
fact AS (
  SELECT DISTINCT {strip_ws('accession_number')} AS accession_number FROM form_submission
  WHERE {strip_ws('accession_number')} <> ''
),
c AS (
  SELECT 1 AS pos, 'sub_acc_not_null' AS "check", count(*) FILTER (WHERE accession_number IS NULL) AS failures
    FROM form_submission
  UNION ALL SELECT 2, 'owner_cik_not_null', count(*) FILTER (WHERE rptownercik IS NULL) FROM form_owner
  UNION ALL SELECT 3, 'line_key_not_null', count(*) FILTER (WHERE nonderiv_trans_sk IS NULL) FROM form_line
  UNION ALL SELECT 4, 'line_shares_non_negative', count(*) FILTER (WHERE {parse_number('trans_shares')} < 0)
    FROM form_line
  UNION ALL SELECT 5, 'line_price_non_negative', count(*) FILTER (WHERE {parse_number('trans_pricepershare')} < 0)
    FROM form_line
  UNION ALL SELECT 6, 'dim_acc_unique', (SELECT count(*) FROM (
    SELECT accession_number FROM dim WHERE accession_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 7, 'fact_acc_unique', (SELECT count(*) FROM (
    SELECT accession_number FROM fact GROUP BY 1 HAVING count(*) > 1))
)
SELECT "check", CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status, CAST(failures AS BIGINT) AS failures
FROM c ORDER BY pos
"""
