"""Reference SQL (DuckDB dialect) for the mart and the analyst queries over it.

Each constant reads the raw tables as views named after them and states what
the matching job in ``formledger.plans.filings`` returns with its default
parameters. The tests run both and compare.
"""

from __future__ import annotations

from formledger.plans.sql_text import (
    clean_relationship,
    digits_to_long,
    executive_role,
    parse_date,
    parse_number,
    relationship_role,
    strip_ws,
    upper_trim,
)

SUBMISSION_TIEBREAK = ", ".join(
    f"{c} NULLS FIRST"
    for c in (
        "filing_date period_of_report date_of_orig_sub no_securities_owned not_subject_sec16 "
        "form3_holdings_reported form4_trans_reported document_type issuercik issuername "
        "issuertradingsymbol cik source_file"
    ).split()
)

# Common table expressions building the mart, one row per matched filing.
MART_CTES = f"""
sub_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY acc ORDER BY coalesce(year, -1) DESC, {SUBMISSION_TIEBREAK}) AS rn
  FROM (SELECT *, {strip_ws('accession_number')} AS acc FROM form_submission) s
  WHERE acc IS NOT NULL AND acc <> ''
),
subs AS (
  SELECT acc AS accession_number, {parse_date('filing_date')} AS filing_date,
    {parse_date('period_of_report')} AS period_of_report, issuercik, issuername, issuertradingsymbol
  FROM sub_ranked WHERE rn = 1
),
line_rows AS (
  SELECT DISTINCT * FROM form_line
),
line_facts AS (
  SELECT {strip_ws('accession_number')} AS accession_number, {upper_trim('trans_code')} AS code,
    trans_acquired_disp_cd AS flag, {parse_number('trans_shares')} AS shares,
    {parse_number('trans_pricepershare')} AS price,
    COALESCE({parse_date('trans_date')}, {parse_date('deemed_execution_date')}) AS line_date
  FROM line_rows
),
line_agg AS (
  SELECT accession_number,
    CAST(count(*) FILTER (WHERE code IN ('P', 'S')) AS BIGINT) AS line_count,
    sum(CASE WHEN code IN ('P','S') AND flag = 'A' THEN shares ELSE 0 END) AS shares_acquired,
    sum(CASE WHEN code IN ('P','S') AND flag = 'D' THEN shares ELSE 0 END) AS shares_disposed,
    sum(CASE WHEN code IN ('P','S') AND flag = 'A' THEN
      coalesce(CASE WHEN isfinite(shares * price) THEN shares * price END, 0) ELSE 0 END) AS est_acquire_value,
    sum(CASE WHEN code IN ('P','S') AND flag = 'D' THEN
      coalesce(CASE WHEN isfinite(shares * price) THEN shares * price END, 0) ELSE 0 END) AS est_dispose_value,
    min(line_date) AS trade_date,
    CASE WHEN bool_or(code = 'P') AND bool_or(code = 'S') THEN 'Purchase, Sale'
         WHEN bool_or(code = 'P') THEN 'Purchase' WHEN bool_or(code = 'S') THEN 'Sale' END AS transaction_type
  FROM line_facts GROUP BY accession_number
),
owner_agg AS (
  SELECT {strip_ws('accession_number')} AS accession_number,
    CAST(count(DISTINCT {digits_to_long('rptownercik')}) AS BIGINT) AS owner_count
  FROM form_owner GROUP BY 1
),
fact AS (
  SELECT s.*, COALESCE(l.trade_date, s.period_of_report, s.filing_date) AS trans_date, l.transaction_type,
    COALESCE(l.line_count, 0) AS line_count, COALESCE(l.shares_acquired, 0) AS shares_acquired,
    COALESCE(l.shares_disposed, 0) AS shares_disposed, COALESCE(l.est_acquire_value, 0) AS est_acquire_value,
    COALESCE(l.est_dispose_value, 0) AS est_dispose_value, COALESCE(o.owner_count, 0) AS owner_count
  FROM subs s LEFT JOIN line_agg l USING (accession_number) LEFT JOIN owner_agg o USING (accession_number)
),
companies AS (
  SELECT DISTINCT {upper_trim('symbol')} AS symbol_norm, {digits_to_long('cik')} AS cik_int,
    {strip_ws('gics_sector')} AS gics_sector
  FROM constituent WHERE {upper_trim('symbol')} <> ''
),
by_symbol AS (SELECT symbol_norm, min(gics_sector) AS sector FROM companies GROUP BY 1),
by_cik AS (
  SELECT cik_int, arg_min(symbol_norm, symbol_norm) AS symbol_norm,
    arg_min(gics_sector, (symbol_norm, gics_sector)) AS sector
  FROM companies WHERE cik_int IS NOT NULL GROUP BY 1
),
mart AS (
  SELECT f.*, CASE WHEN bs.symbol_norm IS NOT NULL THEN bs.symbol_norm ELSE bc.symbol_norm END AS symbol_norm,
    CASE WHEN bs.symbol_norm IS NOT NULL THEN bs.sector ELSE bc.sector END AS issuer_gics_sector
  FROM fact f
  LEFT JOIN by_symbol bs ON {upper_trim('f.issuertradingsymbol')} = bs.symbol_norm
  LEFT JOIN by_cik bc ON {digits_to_long('f.issuercik')} = bc.cik_int
  WHERE bs.symbol_norm IS NOT NULL OR bc.symbol_norm IS NOT NULL
),
owners_k AS (
  SELECT {strip_ws('accession_number')} AS accession_number, {digits_to_long('rptownercik')} AS owner_cik, *
  EXCLUDE (accession_number)
  FROM form_owner
)
"""

FILING_MART_SQL = f"""
WITH {MART_CTES}
SELECT accession_number, symbol_norm, issuer_gics_sector, filing_date, trans_date, transaction_type, line_count,
  shares_acquired, shares_disposed, est_acquire_value, est_dispose_value, owner_count
FROM mart
"""


def clusters_sql(side: str = "buy", limit: int | None = 50, keep: str = "true") -> str:
    value = "est_acquire_value" if side == "buy" else "est_dispose_value"
    shares = "shares_acquired" if side == "buy" else "shares_disposed"
    lim = f"LIMIT {limit}" if limit is not None else ""
    return f"""
WITH {MART_CTES},
side AS (
  SELECT accession_number, symbol_norm, CAST(date_trunc('week', trans_date) AS DATE) AS week, trans_date,
    filing_date, {value} AS value, {shares} AS shares
  FROM mart WHERE {value} > 0 AND symbol_norm IS NOT NULL AND {keep}
),
money AS (
  SELECT symbol_norm, week, CAST(count(DISTINCT accession_number) AS BIGINT) AS filings, min(trans_date) AS first_trade,
    max(trans_date) AS last_trade, max(filing_date) AS last_filing, sum(value) AS value, sum(shares) AS shares
  FROM side GROUP BY 1, 2 HAVING count(DISTINCT accession_number) >= 2
),
ins AS (
  SELECT s.symbol_norm, s.week, CAST(count(DISTINCT o.owner_cik) AS BIGINT) AS insiders
  FROM side s JOIN owners_k o USING (accession_number) WHERE o.owner_cik IS NOT NULL
  GROUP BY 1, 2 HAVING count(DISTINCT o.owner_cik) >= 2
),
clusters AS (
  SELECT m.symbol_norm, m.week, filings, insiders, first_trade, last_trade, last_filing, value, shares,
    CASE WHEN shares > 1e-9 AND isfinite(value / shares) AND value / shares > 0 THEN value / shares END
      AS implied_price
  FROM money m JOIN ins i USING (symbol_norm, week)
  ORDER BY value DESC, symbol_norm, week {lim}
)
"""


INSIDER_CLUSTERS_SQL = (
    clusters_sql()
    + """
SELECT symbol_norm, week, filings, insiders, first_trade, last_trade, value, shares, implied_price FROM clusters
"""
)


SECTOR_FLOWS_SQL = f"""
WITH {MART_CTES},
flows AS (
  SELECT CAST(date_trunc('month', trans_date) AS DATE) AS month,
    coalesce(nullif({strip_ws('issuer_gics_sector')}, ''), 'Unknown') AS sector,
    coalesce(sum(est_acquire_value) FILTER (WHERE est_acquire_value > 0), 0) AS buy_value,
    coalesce(sum(est_dispose_value) FILTER (WHERE est_dispose_value > 0), 0) AS sell_value,
    count(DISTINCT symbol_norm) FILTER (WHERE est_acquire_value > 0) AS buy_companies,
    count(DISTINCT symbol_norm) FILTER (WHERE est_dispose_value > 0) AS sell_companies
  FROM mart WHERE trans_date IS NOT NULL AND (est_acquire_value > 0 OR est_dispose_value > 0) GROUP BY 1, 2
),
totals AS (SELECT month, sum(buy_value) AS total FROM flows GROUP BY 1)
SELECT f.*, CASE WHEN total > 0 THEN buy_value / total * 100 ELSE 0 END AS buy_share_pct
FROM flows f JOIN totals USING (month)
"""

# CEO / CFO participation, checked on each raw owner row of a cluster's filings.
_CEO = "regexp_matches(o.rptowner_title, '\\bceo\\b|chief executive', 'i')"
_CFO = "regexp_matches(o.rptowner_title, '\\bcfo\\b|chief financial', 'i')"

CLUSTER_PEOPLE = f"""
members AS (SELECT s.accession_number, s.symbol_norm, s.week FROM side s JOIN clusters c USING (symbol_norm, week)),
flags AS (
  SELECT m.symbol_norm, m.week,
    bool_or(coalesce({_CEO}, false)
      OR {executive_role('o.rptowner_title', 'o.rptowner_relationship')} = 'CEO') AS has_ceo,
    bool_or(coalesce({_CFO}, false)
      OR {executive_role('o.rptowner_title', 'o.rptowner_relationship')} = 'CFO') AS has_cfo
  FROM members m JOIN form_owner o ON {strip_ws('o.accession_number')} = m.accession_number
  GROUP BY 1, 2
)"""

ANNOTATE_CLUSTERS_SQL = (
    clusters_sql(limit=None)
    + f""",{CLUSTER_PEOPLE}
SELECT c.symbol_norm, c.week, CAST(greatest(c.last_trade - c.first_trade + 1, 1) AS BIGINT) AS window_days,
  CAST(greatest(DATE '2026-01-01' - c.last_filing, 0) AS BIGINT) AS days_since_filing,
  coalesce(f.has_ceo, false) AS has_ceo, coalesce(f.has_cfo, false) AS has_cfo
FROM clusters c LEFT JOIN flags f USING (symbol_norm, week)
"""
)

MARKET_SUMMARY_SQL = f"""
WITH {MART_CTES},
t AS (
  SELECT round(coalesce(sum(CASE WHEN est_acquire_value > 0 THEN est_acquire_value END), 0) / 1e6, 2) AS buy_m,
    round(coalesce(sum(CASE WHEN est_dispose_value > 0 THEN est_dispose_value END), 0) / 1e6, 2) AS sell_m,
    CAST(count(DISTINCT CASE WHEN est_acquire_value > 0 AND {strip_ws('symbol_norm')} <> '' THEN symbol_norm END)
      AS BIGINT) AS buy_c,
    CAST(count(DISTINCT CASE WHEN est_dispose_value > 0 AND {strip_ws('symbol_norm')} <> '' THEN symbol_norm END)
      AS BIGINT) AS sell_c
  FROM mart
)
SELECT 'buy' AS side, buy_m AS value_m, buy_c AS companies,
  CASE WHEN buy_m + sell_m > 0 THEN round(buy_m * 100 / (buy_m + sell_m), 2) ELSE 0 END AS share_pct FROM t
UNION ALL
SELECT 'sell', sell_m, sell_c,
  CASE WHEN buy_m + sell_m > 0 THEN round(sell_m * 100 / (buy_m + sell_m), 2) ELSE 0 END FROM t
"""

TOP_TRANSACTIONS_SQL = f"""
WITH {MART_CTES},
per AS (
  SELECT symbol_norm, sum(CASE WHEN est_acquire_value > 0 THEN est_acquire_value END) AS buy,
    sum(CASE WHEN est_dispose_value > 0 THEN est_dispose_value END) AS sell
  FROM mart GROUP BY 1
),
lng AS (
  SELECT 'buy' AS side, symbol_norm, buy AS v FROM per WHERE buy IS NOT NULL
  UNION ALL SELECT 'sell', symbol_norm, sell FROM per WHERE sell IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY v DESC, symbol_norm) AS rk FROM lng)
SELECT side, coalesce(symbol_norm, '') AS symbol_norm, round(v / 1e6, 2) AS value_m, CAST(rk AS BIGINT) AS rank
FROM r WHERE rk <= 3
"""

TRANSACTIONS_PAGE_SQL = f"""
WITH {MART_CTES},
rows_ AS (SELECT * FROM mart WHERE transaction_type IS NOT NULL),
numbered AS (
  SELECT row_number() OVER (ORDER BY trans_date NULLS LAST, filing_date NULLS FIRST, accession_number) AS row_num, *
  FROM rows_
)
SELECT CAST(row_num AS BIGINT) AS row_num, accession_number, symbol_norm, trans_date, filing_date, transaction_type,
  (SELECT CAST(count(*) AS BIGINT) FROM rows_) AS total
FROM numbered WHERE row_num <= 25
"""

DISTINCT_TICKERS_SQL = f"""
WITH {MART_CTES}
SELECT DISTINCT symbol_norm FROM mart WHERE symbol_norm IS NOT NULL AND {strip_ws('symbol_norm')} <> ''
"""

SIZE_TIERS_SQL = f"""
WITH {MART_CTES}
SELECT accession_number, est_acquire_value + est_dispose_value AS notional,
  CASE WHEN est_acquire_value + est_dispose_value <= 0 THEN NULL
    WHEN est_acquire_value + est_dispose_value < 100000 THEN 'Micro'
    WHEN est_acquire_value + est_dispose_value < 1000000 THEN 'Small'
    WHEN est_acquire_value + est_dispose_value < 10000000 THEN 'Mid'
    WHEN est_acquire_value + est_dispose_value < 100000000 THEN 'Large' ELSE 'Mega' END AS tier
FROM mart
"""

TRANSACTION_METRICS_SQL = f"""
WITH {MART_CTES}
SELECT accession_number, est_acquire_value + est_dispose_value AS notional,
  shares_acquired + shares_disposed AS shares,
  CASE WHEN shares_acquired + shares_disposed > 0
    THEN (est_acquire_value + est_dispose_value) / (shares_acquired + shares_disposed) END AS price,
  CAST(filing_date - trans_date AS BIGINT) AS lag_days
FROM mart
"""

UNIVERSE_OWNERS_SQL = f"""
WITH {MART_CTES}
SELECT o.accession_number, o.rptownercik, o.rptownername, o.rptowner_relationship, o.rptowner_title
FROM form_owner o WHERE {strip_ws('o.accession_number')} IN (SELECT accession_number FROM mart)
"""

FILTER_DATE_RANGE_SQL = f"""
WITH {MART_CTES},
m AS (SELECT coalesce(max(trans_date), max(filing_date), DATE '2026-01-01') AS m FROM mart)
SELECT accession_number, trans_date FROM mart, m WHERE trans_date BETWEEN m.m - INTERVAL 180 DAY AND m.m
"""

HAS_OFFICER = f"""accession_number IN (
    SELECT {strip_ws('accession_number')} FROM form_owner
    WHERE lower({relationship_role(clean_relationship('rptowner_relationship'))}) LIKE '%officer%')"""

FILTER_SECTOR_ROLE_SQL = f"""
WITH {MART_CTES}
SELECT accession_number FROM mart
WHERE lower(issuer_gics_sector) IN ('information technology')
  AND {HAS_OFFICER}
"""

SEARCH_FILINGS_SQL = f"""
WITH {MART_CTES}
SELECT accession_number, symbol_norm FROM mart
WHERE symbol_norm = 'DIF' OR upper(symbol_norm) LIKE '%GROUP PLC%' OR upper(issuername) LIKE '%GROUP PLC%'
  OR accession_number IN (SELECT {strip_ws('accession_number')} FROM form_owner
                          WHERE upper(rptownername) LIKE '%GROUP PLC%')
"""

INSIDER_DIRECTORY_SQL = f"""
WITH {MART_CTES},
uo AS (SELECT * FROM form_owner WHERE {strip_ws('accession_number')} IN (SELECT accession_number FROM mart)),
names AS (
  SELECT upper({strip_ws('rptownername')}) AS name_upper, min({strip_ws('rptownername')}) AS name
  FROM uo WHERE {strip_ws('rptownername')} <> '' GROUP BY 1
),
details AS (
  SELECT upper({strip_ws('rptownername')}) AS name_upper, min(rptownercik) AS cik,
    min(CASE WHEN {strip_ws('rptowner_relationship')} <> '' THEN rptowner_relationship END) AS role,
    min(NULLIF({strip_ws('rptowner_title')}, '')) AS title
  FROM uo WHERE {strip_ws('rptownername')} <> '' AND {strip_ws('rptownercik')} <> '' GROUP BY 1
)
SELECT n.name_upper, n.name, d.cik, d.role, d.title FROM names n LEFT JOIN details d USING (name_upper)
ORDER BY n.name_upper LIMIT 25000
"""

DISTINCT_OWNERS_SQL = f"""
SELECT DISTINCT rptownername FROM form_owner WHERE rptownername IS NOT NULL AND {strip_ws('rptownername')} <> ''
"""

DIM_SUBMISSION_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY accession_number ORDER BY coalesce(year, -1) DESC, {SUBMISSION_TIEBREAK}) AS rn
  FROM form_submission
)
SELECT accession_number, {parse_date('filing_date')} AS filing_date, {parse_date('period_of_report')}
  AS period_of_report, {parse_date('date_of_orig_sub')} AS date_of_original_submission, document_type, issuercik,
  issuername, issuertradingsymbol
FROM r WHERE rn = 1
"""

OWNER_ROLES_SQL = f"""
SELECT accession_number, rptownercik, {clean_relationship('rptowner_relationship')} AS relationship,
  {relationship_role(clean_relationship('rptowner_relationship'))} AS role_type,
  CAST(CASE WHEN {relationship_role(clean_relationship('rptowner_relationship'))} = 'Other' THEN 0 ELSE 1 END
    AS BIGINT) AS is_insider
FROM form_owner
"""

EXECUTIVE_ROLES_SQL = f"""
SELECT accession_number, rptownercik, {executive_role('rptowner_title', 'rptowner_relationship')} AS exec_role
FROM form_owner
"""

_LINE_FACTS = f"""
line_facts AS (
  SELECT accession_number, {upper_trim('trans_code')} AS code, trans_acquired_disp_cd AS flag,
    {parse_number('trans_shares')} AS shares, {parse_number('trans_pricepershare')} AS price,
    {parse_number('shrs_ownd_folwng_trans')} AS shares_owned,
    COALESCE({parse_date('trans_date')}, {parse_date('deemed_execution_date')}) AS line_date
  FROM (SELECT DISTINCT * FROM form_line)
)
"""

FILING_TRADE_TOTALS_SQL = f"""
WITH {_LINE_FACTS}
SELECT accession_number, CAST(count(*) FILTER (WHERE code IN ('P','S')) AS BIGINT) AS line_count,
  coalesce(sum(CASE WHEN code IN ('P','S') AND flag = 'A' THEN shares ELSE 0 END), 0) AS shares_acquired,
  coalesce(sum(CASE WHEN code IN ('P','S') AND flag = 'D' THEN shares ELSE 0 END), 0) AS shares_disposed,
  coalesce(sum(CASE WHEN code IN ('P','S') AND flag = 'A' THEN coalesce(shares * price, 0) ELSE 0 END), 0)
    AS value_acquired,
  coalesce(sum(CASE WHEN code IN ('P','S') AND flag = 'D' THEN coalesce(shares * price, 0) ELSE 0 END), 0)
    AS value_disposed,
  max(shares_owned) AS shares_owned
FROM line_facts GROUP BY accession_number
"""

FILING_TRADE_DATE_SQL = f"""
WITH {_LINE_FACTS}
SELECT accession_number, min(line_date) AS trade_date FROM line_facts GROUP BY accession_number
"""

FILING_TRADE_TYPES_SQL = f"""
WITH {_LINE_FACTS}
SELECT accession_number,
  CASE WHEN bool_or(code = 'P') AND bool_or(code = 'S') THEN 'Purchase, Sale'
       WHEN bool_or(code = 'P') THEN 'Purchase' WHEN bool_or(code = 'S') THEN 'Sale' END AS types
FROM line_facts GROUP BY accession_number
"""

FILING_OWNER_ROLLUP_SQL = f"""
SELECT accession_number, CAST(count(DISTINCT rptownercik) AS BIGINT) AS owner_count,
  NULLIF(string_agg(DISTINCT rptownername, ' | ' ORDER BY rptownername), '') AS names,
  NULLIF(string_agg(DISTINCT NULLIF({strip_ws('rptowner_title')}, ''), ' | '
    ORDER BY NULLIF({strip_ws('rptowner_title')}, '')), '') AS titles,
  NULLIF(string_agg(DISTINCT {executive_role('rptowner_title', 'rptowner_relationship')}, ', '
    ORDER BY {executive_role('rptowner_title', 'rptowner_relationship')}), '') AS roles
FROM form_owner GROUP BY accession_number
"""


# The breakdown of the top buy cluster: each of its filings with each distinct owner CIK.
CLUSTER_BREAKDOWN_SQL = (
    clusters_sql(limit=1)
    + f""",
slice AS (SELECT s.accession_number, s.trans_date, s.value AS amount FROM side s JOIN clusters c USING (symbol_norm, week)),
o AS (
  SELECT {strip_ws('accession_number')} AS accession_number, rptownercik AS owner_cik,
    {strip_ws('rptownername')} AS owner_name,
    coalesce(NULLIF({strip_ws('rptowner_title')}, ''), {relationship_role(clean_relationship('rptowner_relationship'))})
      AS role
  FROM form_owner
)
SELECT o.accession_number, o.owner_cik, min(o.owner_name) AS owner_name, min(o.role) AS role,
  any_value(s.trans_date) AS trans_date, any_value(s.amount) AS amount
FROM o JOIN slice s USING (accession_number) GROUP BY 1, 2
"""
)

_MART_OWNER_LISTS = f"""
own AS (
  SELECT {strip_ws('accession_number')} AS accession_number,
    NULLIF(string_agg(DISTINCT rptownername, ' | ' ORDER BY rptownername), '') AS owner_names,
    NULLIF(string_agg(DISTINCT {executive_role('rptowner_title', 'rptowner_relationship')}, ', '
      ORDER BY {executive_role('rptowner_title', 'rptowner_relationship')}), '') AS owner_roles
  FROM form_owner GROUP BY 1
)
"""

# Mart filings with their display columns, ranked by notional (largest first).
RANK_TRANSACTIONS_SQL = f"""
WITH {MART_CTES}, {_MART_OWNER_LISTS.strip()}
SELECT accession_number, symbol_norm, owner_names, owner_roles, trans_date, filing_date, transaction_type,
  est_acquire_value + est_dispose_value AS notional, shares_acquired + shares_disposed AS shares,
  est_acquire_value + est_dispose_value AS sort_value
FROM mart LEFT JOIN own USING (accession_number)
ORDER BY sort_value DESC NULLS LAST, accession_number
"""

# The default directory search: entries whose text holds GROUP, stocks first, at most 25.
SEARCH_DIRECTORY_SQL = f"""
WITH {MART_CTES},
uo AS (SELECT * FROM form_owner WHERE {strip_ws('accession_number')} IN (SELECT accession_number FROM mart)),
names AS (
  SELECT upper({strip_ws('rptownername')}) AS name_upper, min({strip_ws('rptownername')}) AS name
  FROM uo WHERE {strip_ws('rptownername')} <> '' GROUP BY 1
),
details AS (
  SELECT upper({strip_ws('rptownername')}) AS name_upper, min(rptownercik) AS cik,
    min(CASE WHEN {strip_ws('rptowner_relationship')} <> '' THEN rptowner_relationship END) AS role,
    min(NULLIF({strip_ws('rptowner_title')}, '')) AS title
  FROM uo WHERE {strip_ws('rptownername')} <> '' AND {strip_ws('rptownercik')} <> '' GROUP BY 1
),
insiders AS (
  SELECT n.name_upper, n.name, d.cik, d.role, d.title FROM names n LEFT JOIN details d USING (name_upper)
),
stocks AS (
  SELECT {upper_trim('symbol')} AS ticker, min({strip_ws('security')}) AS company,
    min({strip_ws('gics_sector')}) AS sector
  FROM constituent WHERE {upper_trim('symbol')} <> '' GROUP BY 1
),
entries AS (
  SELECT 0 AS kind_order, 'stock' AS kind, ticker AS key, company AS label,
    upper(concat_ws(' ', ticker, company, sector)) AS haystack FROM stocks
  UNION ALL
  SELECT 1, 'insider', name_upper, name, upper(concat_ws(' ', name, role, title, cik)) FROM insiders
)
SELECT kind, key, label FROM entries WHERE contains(haystack, 'GROUP') ORDER BY kind_order, key
"""
