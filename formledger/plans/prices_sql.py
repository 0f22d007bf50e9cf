"""Reference SQL (DuckDB dialect) for the price jobs.

The EMA behind MACD is a recurrence; here it is a recursive common table
expression stepping through each symbol's bars in date order, an independent
statement of the rule the Spark job computes in one grouped pass.
"""

from __future__ import annotations

from formledger.plans.filings_sql import CLUSTER_PEOPLE, HAS_OFFICER, MART_CTES, clusters_sql
from formledger.plans.sql_text import strip_ws, upper_trim

LATEST_BARS_CTE = """
latest AS (
  SELECT symbol, date, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume},
    loaded_at) AS b
  FROM price_bar GROUP BY symbol, date
),
bars AS (
  SELECT symbol, date,
    CASE WHEN isfinite(b.open) THEN b.open END AS open, CASE WHEN isfinite(b.high) THEN b.high END AS high,
    CASE WHEN isfinite(b.low) THEN b.low END AS low, CASE WHEN isfinite(b.close) THEN b.close END AS close,
    b.volume AS volume
  FROM latest
)
"""

CLEAN_PRICE_BARS_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, date, open, high, low, close, volume, CAST(year(date) AS BIGINT) AS year
FROM bars WHERE open IS NOT NULL OR close IS NOT NULL
"""

LATEST_CLOSE_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, max(date) AS last_date, arg_max(close, date) AS last_close
FROM bars WHERE close IS NOT NULL GROUP BY symbol
"""

SMA200_SQL = f"""
WITH {LATEST_BARS_CTE}
SELECT symbol, date,
  CASE WHEN count(close) OVER w = 200 THEN avg(close) OVER w END AS sma200
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

TREND_SIGNAL_SQL = f"""
WITH {LATEST_BARS_CTE},
s AS (
  SELECT *, CASE WHEN count(close) OVER w = 200 THEN avg(close) OVER w END AS sma200
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
f AS (
  SELECT *, coalesce(open > sma200 AND close > sma200, false) AS up,
    coalesce(open < sma200 AND close < sma200, false) AS dn FROM s
)
SELECT symbol, date,
  CAST(CASE WHEN count(*) FILTER (WHERE up) OVER w4 = 4 THEN 1
            WHEN count(*) FILTER (WHERE dn) OVER w4 = 4 THEN -1 ELSE 0 END AS BIGINT) AS trend
FROM f WINDOW w4 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

SYMBOL_UNIVERSE_SQL = f"""
SELECT DISTINCT {upper_trim('symbol')} AS symbol, replace({upper_trim('symbol')}, '.', '-') AS vendor_symbol
FROM constituent WHERE {upper_trim('symbol')} <> ''
"""

_INDEX_BARS_CTE = f"""
{LATEST_BARS_CTE.strip()},
ibars AS (
  SELECT replace(upper({strip_ws('symbol')}), '-', '.') AS symbol, date, close
  FROM bars WHERE open IS NOT NULL OR close IS NOT NULL
)
"""

STOCK_DIRECTORY_SQL = f"""
WITH companies AS (
  SELECT {upper_trim('symbol')} AS ticker, min({strip_ws('security')}) AS company, min({strip_ws('gics_sector')}) AS sector
  FROM constituent WHERE {upper_trim('symbol')} <> '' GROUP BY 1
),
latest AS (
  SELECT replace(upper({strip_ws('symbol')}), '-', '.') AS ticker, date,
    arg_max(close, loaded_at) AS close
  FROM price_bar GROUP BY 1, 2
),
lc AS (
  SELECT ticker, arg_max(close, date) AS last_close, max(date) AS last_date
  FROM latest WHERE isfinite(close) GROUP BY 1
)
SELECT c.ticker, c.company, c.sector, lc.last_close, lc.last_date
FROM companies c LEFT JOIN lc USING (ticker)
"""

TRANSACTION_RETURNS_SQL = f"""
WITH {MART_CTES}, {LATEST_BARS_CTE.strip()},
lc AS (SELECT symbol, arg_max(close, date) AS last_close FROM bars WHERE close IS NOT NULL GROUP BY symbol),
p AS (
  SELECT accession_number, symbol_norm,
    CASE WHEN shares_acquired + shares_disposed > 0
      THEN (est_acquire_value + est_dispose_value) / (shares_acquired + shares_disposed) END AS price
  FROM mart
)
SELECT p.accession_number, p.price, lc.last_close,
  CASE WHEN p.price <> 0 THEN (lc.last_close - p.price) / p.price * 100 END AS return_pct
FROM p LEFT JOIN lc ON replace(upper({strip_ws('p.symbol_norm')}), '.', '-') = lc.symbol
"""

ALIGN_TO_TRADING_DAY_SQL = f"""
WITH {MART_CTES}, {_INDEX_BARS_CTE.strip()},
t AS (SELECT accession_number, symbol_norm AS symbol, trans_date FROM mart
      WHERE trans_date IS NOT NULL AND symbol_norm IS NOT NULL),
fwd AS (
  SELECT t.accession_number, min(b.date) AS bar_date, arg_min_null(b.close, b.date) AS bar_close
  FROM t JOIN ibars b ON b.symbol = t.symbol AND b.date >= t.trans_date GROUP BY 1
),
lastb AS (SELECT symbol, max(date) AS d, arg_max_null(close, date) AS c FROM ibars GROUP BY 1)
SELECT t.accession_number, coalesce(f.bar_date, l.d) AS bar_date,
  CASE WHEN f.accession_number IS NOT NULL THEN f.bar_close ELSE l.c END AS bar_close
FROM t JOIN lastb l USING (symbol) LEFT JOIN fwd f USING (accession_number)
"""

PRICES_AROUND_TRADE_SQL = f"""
WITH {MART_CTES}, {_INDEX_BARS_CTE.strip()}
SELECT m.accession_number, b.date, b.close
FROM mart m JOIN ibars b ON b.symbol = m.symbol_norm
  AND b.date BETWEEN CAST(m.trans_date - INTERVAL 2 MONTH AS DATE) AND CAST(m.trans_date + INTERVAL 2 MONTH AS DATE)
WHERE m.trans_date IS NOT NULL
"""

CLUSTER_RETURNS_SQL = (
    clusters_sql(limit=None)
    + f""",
{LATEST_BARS_CTE.strip()},
closes AS (SELECT symbol, arg_max(close, date) AS last_close FROM bars WHERE close IS NOT NULL GROUP BY symbol)
SELECT c.symbol_norm, c.week, c.implied_price, l.last_close,
  (l.last_close - c.implied_price) / c.implied_price * 100 AS return_pct,
  coalesce(c.implied_price > 0 AND l.last_close < c.implied_price - 1e-9, false) AS below_cost
FROM clusters c LEFT JOIN closes l ON replace({upper_trim('c.symbol_norm')}, '.', '-') = l.symbol
"""
)

# EMA smoothing factors 2 / (span + 1) of the MACD line (12, 26) and its signal (9).
ALPHA_FAST, ALPHA_SLOW, ALPHA_SIGNAL = "(2.0 / 13)", "(2.0 / 27)", "(2.0 / 10)"


def _ema_next(alpha: str, prev: str) -> str:
    """The next EMA value: seeded by the first close, carried over a missing close,
    and after ``e.g`` missing bars weighted by w = (1 - alpha) ^ (g + 1)."""
    w = f"pow(1 - {alpha}, e.g + 1)"
    return (
        f"CASE WHEN e.{prev} IS NULL THEN s.close WHEN s.close IS NULL THEN e.{prev} "
        f"ELSE ({w} * e.{prev} + {alpha} * s.close) / ({w} + {alpha}) END"
    )


def signal_ctes(scope: str = "TRUE") -> str:
    """Common table expressions computing, per bar of ``bars`` matching ``scope``, the
    200-bar SMA, MACD(12, 26, 9) as a recursion over each symbol's bars in date
    order, the trend, the MACD cross and the entry signal."""
    fast, slow = _ema_next(ALPHA_FAST, "e12"), _ema_next(ALPHA_SLOW, "e26")
    line = f"(({fast}) - ({slow}))"
    return f"""
{LATEST_BARS_CTE.strip()},
seq AS (
  SELECT symbol, date, open, high, low, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
  FROM bars WHERE {scope}
),
ema AS (
  SELECT symbol, rn, close AS e12, close AS e26, 0 AS g, CASE WHEN close IS NOT NULL THEN CAST(0 AS DOUBLE) END AS sig
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn, {fast}, {slow},
    CASE WHEN e.e12 IS NOT NULL AND s.close IS NULL THEN e.g + 1 ELSE 0 END,
    CASE WHEN e.sig IS NULL THEN {line}
      ELSE (1 - {ALPHA_SIGNAL}) * e.sig + {ALPHA_SIGNAL} * {line} END
  FROM ema e JOIN seq s ON s.symbol = e.symbol AND s.rn = e.rn + 1
),
ind AS (
  SELECT q.symbol, q.date, q.open, q.high, q.low, q.close, e.e12 - e.e26 AS macd, e.sig AS macd_signal,
    e.e12 - e.e26 - e.sig AS macd_hist,
    CASE WHEN count(q.close) OVER w200 = 200 THEN avg(q.close) OVER w200 END AS sma200
  FROM seq q JOIN ema e USING (symbol, rn)
  WINDOW w200 AS (PARTITION BY q.symbol ORDER BY q.date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
flags AS (
  SELECT *, coalesce(open > sma200 AND close > sma200, false) AS up,
    coalesce(open < sma200 AND close < sma200, false) AS dn,
    lag(macd) OVER wo AS prev_macd, lag(macd_signal) OVER wo AS prev_sig,
    count(macd_hist) OVER w3 AS n3, min(macd_hist) OVER w3 AS min3, max(macd_hist) OVER w3 AS max3
  FROM ind
  WINDOW wo AS (PARTITION BY symbol ORDER BY date),
    w3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
signals AS (
  SELECT *,
    CAST(CASE WHEN count(*) FILTER (WHERE up) OVER w4 = 4 THEN 1
              WHEN count(*) FILTER (WHERE dn) OVER w4 = 4 THEN -1 ELSE 0 END AS BIGINT) AS trend,
    CAST(CASE WHEN prev_macd <= prev_sig AND macd > macd_signal AND macd < 0 AND macd_signal < 0
                AND n3 = 3 AND min3 < -4e-6 THEN 1
              WHEN prev_macd >= prev_sig AND macd < macd_signal AND macd > 0 AND macd_signal > 0
                AND n3 = 3 AND max3 > 4e-6 THEN -1 ELSE 0 END AS BIGINT) AS crossing
  FROM flags WINDOW w4 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
entries AS (
  SELECT *, CAST(CASE WHEN trend = crossing AND trend <> 0 THEN trend ELSE 0 END AS BIGINT) AS pre_signal
  FROM signals
)
"""


MACD_SQL = f"""
WITH RECURSIVE {signal_ctes()}
SELECT symbol, date, macd, macd_signal, macd_hist FROM entries
"""

MACD_CROSS_SIGNAL_SQL = f"""
WITH RECURSIVE {signal_ctes()}
SELECT symbol, date, crossing AS "cross" FROM entries
"""

ENTRY_SIGNALS_SQL = f"""
WITH RECURSIVE {signal_ctes()}
SELECT symbol, date, pre_signal FROM entries WHERE open IS NOT NULL OR close IS NOT NULL
"""

# The default window of the windowed refresh: calendar 2025, with 420 days of history before it.
REFRESH_INDICATOR_WINDOW_SQL = f"""
WITH RECURSIVE {signal_ctes("date BETWEEN DATE '2025-01-01' - INTERVAL 420 DAY AND DATE '2025-12-31'")}
SELECT symbol, date, close, sma200, macd, macd_signal, macd_hist, pre_signal FROM entries
WHERE (open IS NOT NULL OR close IS NOT NULL) AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

# The default chart: the lowest constituent symbol in its vendor spelling.
_FIRST_VENDOR_SYMBOL = f"""(SELECT min(replace({upper_trim('symbol')}, '.', '-')) FROM constituent
  WHERE {upper_trim('symbol')} <> '')"""

PRICE_SERIES_SQL = f"""
WITH RECURSIVE {signal_ctes(f"symbol = {_FIRST_VENDOR_SYMBOL}")}
SELECT date, coalesce(open, 0) AS open, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
  coalesce(close, 0) AS close, sma200, macd, macd_signal, macd_hist FROM entries
"""

REFRESH_PRICE_SIGNALS_SQL = f"""
WITH RECURSIVE {signal_ctes()}
SELECT symbol, date, close, sma200, macd, macd_signal, macd_hist, pre_signal FROM entries
WHERE open IS NOT NULL OR close IS NOT NULL
"""

UPSERT_PRICE_BARS_SQL = """
WITH l AS (
  SELECT symbol, date, arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume},
    loaded_at) AS b, max(loaded_at) AS loaded_at
  FROM price_bar GROUP BY symbol, date
)
SELECT symbol, date, b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.volume AS volume, loaded_at
FROM l
"""

RANK_CLUSTERS_SQL = (
    clusters_sql(limit=None)
    + f""",
{LATEST_BARS_CTE.strip()},
closes AS (SELECT symbol, arg_max(close, date) AS last_close FROM bars WHERE close IS NOT NULL GROUP BY symbol)
SELECT c.symbol_norm, c.week, c.filings, c.insiders, c.first_trade, c.last_trade, c.last_filing, c.value,
  c.implied_price, l.last_close, (l.last_close - c.implied_price) / c.implied_price * 100 AS return_pct,
  coalesce(c.implied_price > 0 AND l.last_close < c.implied_price - 1e-9, false) AS below_cost
FROM clusters c LEFT JOIN closes l ON replace({upper_trim('c.symbol_norm')}, '.', '-') = l.symbol
"""
)


SCREEN_CLUSTERS_SQL = (
    clusters_sql(limit=None, keep=HAS_OFFICER)
    + f""",{CLUSTER_PEOPLE},
{LATEST_BARS_CTE.strip()},
closes AS (SELECT symbol, arg_max(close, date) AS last_close FROM bars WHERE close IS NOT NULL GROUP BY symbol)
SELECT c.symbol_norm, c.week, filings, insiders, value, implied_price, last_filing, l.last_close,
  (l.last_close - c.implied_price) / c.implied_price * 100 AS return_pct,
  coalesce(has_ceo, false) AS has_ceo, coalesce(has_cfo, false) AS has_cfo
FROM clusters c LEFT JOIN flags USING (symbol_norm, week)
LEFT JOIN closes l ON replace({upper_trim('c.symbol_norm')}, '.', '-') = l.symbol
"""
)

CLUSTER_BACKTEST_SQL = (
    clusters_sql(limit=None)
    + f""",
{LATEST_BARS_CTE.strip()},
held AS (SELECT symbol, date, close FROM bars WHERE close > 0),
positions AS (
  SELECT c.symbol_norm, c.week, h.months, replace(c.symbol_norm, '.', '-') AS symbol, c.last_filing,
    (SELECT min(date) FROM held b WHERE b.symbol = replace(c.symbol_norm, '.', '-') AND b.date > c.last_filing) AS entry_date
  FROM clusters c, (VALUES (1), (3), (6)) h(months)
),
closed AS (
  SELECT *, (SELECT min(date) FROM held b WHERE b.symbol = p.symbol
    AND b.date >= CAST(p.entry_date + to_months(CAST(p.months AS INTEGER)) AS DATE)) AS exit_date
  FROM positions p
),
members AS (SELECT DISTINCT replace({upper_trim('symbol')}, '.', '-') AS symbol FROM constituent WHERE {upper_trim('symbol')} <> ''),
benchmark AS (
  SELECT p.entry_date, p.exit_date, avg((b.close / a.close - 1) * 100) AS benchmark_pct
  FROM (SELECT DISTINCT entry_date, exit_date FROM closed) p
  JOIN held a ON a.date = p.entry_date JOIN held b ON b.date = p.exit_date AND b.symbol = a.symbol
  JOIN members m ON m.symbol = a.symbol GROUP BY 1, 2
)
SELECT c.symbol_norm, c.week, CAST(c.months AS BIGINT) AS months, c.entry_date, c.exit_date,
  (b.close / a.close - 1) * 100 AS return_pct, benchmark_pct
FROM closed c LEFT JOIN held a ON a.symbol = c.symbol AND a.date = c.entry_date
LEFT JOIN held b ON b.symbol = c.symbol AND b.date = c.exit_date
LEFT JOIN benchmark m ON m.entry_date = c.entry_date AND m.exit_date = c.exit_date
"""
)

PRICE_COVERAGE_SQL = f"""
WITH {LATEST_BARS_CTE},
days AS (SELECT DISTINCT date FROM price_bar),
sent AS (SELECT symbol, date, count(*) AS n FROM price_bar GROUP BY 1, 2),
found AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars, count(*) FILTER (WHERE close IS NULL) AS no_close,
    count(*) FILTER (WHERE n > 1) AS resent
  FROM bars JOIN sent USING (symbol, date) GROUP BY 1
),
members AS (SELECT DISTINCT {upper_trim('symbol')} AS symbol FROM constituent WHERE {upper_trim('symbol')} <> '')
SELECT m.symbol, first_date, last_date, coalesce(bars, 0) AS bars,
  CASE WHEN bars > 0 THEN (SELECT count(*) FROM days WHERE date BETWEEN first_date AND last_date) - bars END AS missing_days,
  CASE WHEN bars > 0 THEN (SELECT count(*) FROM days WHERE date > last_date) END AS stale_days, no_close, resent
FROM members m LEFT JOIN found f ON f.symbol = replace(m.symbol, '.', '-')
"""

_CONSTITUENT_TEXTS = "security gics_sector gics_sub_industry headquarters_location date_added cik founded".split()

EXPORT_TABLE_SQL = f"""
WITH {LATEST_BARS_CTE},
priced AS (SELECT *, CAST(year(date) AS BIGINT) AS year FROM bars WHERE open IS NOT NULL OR close IS NOT NULL)
SELECT 'bars_jsonl' AS export, symbol, date, year, open, high, low, close, volume, {", ".join(f"NULL AS {c}" for c in _CONSTITUENT_TEXTS)}
FROM priced
UNION ALL
SELECT 'bars_csv', symbol, date, year, open, high, low, close, volume, {", ".join("NULL" for _ in _CONSTITUENT_TEXTS)}
FROM priced WHERE open + high + low + close + volume IS NOT NULL
UNION ALL
SELECT 'constituents_jsonl', {strip_ws('symbol')}, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  {", ".join(f"coalesce({strip_ws(c)}, '')" for c in _CONSTITUENT_TEXTS)}
FROM constituent WHERE {strip_ws('symbol')} <> ''
"""
