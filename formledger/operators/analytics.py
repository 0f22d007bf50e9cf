"""Analyst queries over the mart: insider clusters, summaries, paging and search."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formledger.functions import digits_to_long, strip_ws, upper_trim
from formledger.operators.dims import clean_relationship, relationship_role
from formledger.operators.mart import universe_owners

SIDES = ("buy", "sell")
# Tier edges of a filing's notional, lower bound inclusive.
SIZE_TIERS = [("Micro", 100_000), ("Small", 1_000_000), ("Mid", 10_000_000), ("Large", 100_000_000)]
DEFAULT_LOOKBACK_DAYS = 180


def side_value(side: str) -> Column:
    if side == "buy":
        return F.col("est_acquire_value")
    if side == "sell":
        return F.col("est_dispose_value")
    raise ValueError(f"side must be 'buy' or 'sell', not {side!r}")


def side_shares(side: str) -> Column:
    return F.col("shares_acquired") if side == "buy" else F.col("shares_disposed")


def _date(v) -> Column:
    return F.lit(v).cast("date") if not isinstance(v, Column) else v


def in_trade_range(start=None, end=None) -> Column:
    """Inclusive bounds on ``trans_date``; a missing bound does not filter.

    When a bound is given, the mart's ``trans_year`` partition column is bounded
    too, so a partitioned mart prunes whole year folders.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("trans_date") >= _date(start))
        if not isinstance(start, Column):
            cond = cond & (F.col("trans_year") >= F.lit(dt.date.fromisoformat(str(start)).year))
    if end is not None:
        cond = cond & (F.col("trans_date") <= _date(end))
        if not isinstance(end, Column):
            cond = cond & (F.col("trans_year") <= F.lit(dt.date.fromisoformat(str(end)).year))
    return cond


def side_filings(mart: DataFrame, side: str, start=None, end=None) -> DataFrame:
    """Filings on a side (side value > 0) within the trade-date range."""
    return mart.filter(in_trade_range(start, end) & (side_value(side) > 0))


def filter_date_range(mart: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Filings traded in ``[start, end]``; with no start, the 180 days up to the latest data.

    Without a start, m = the latest trade date, else the latest filing date, else
    ``as_of``; the bound is a one-row aggregate used as a scalar subquery.
    """
    as_of_col = _date(as_of) if as_of is not None else F.current_date()
    if start is not None:
        if end is not None:
            return mart.filter(in_trade_range(start, end))
        return mart.filter(in_trade_range(start) & (F.col("trans_date") <= as_of_col))
    m = mart.agg(F.coalesce(F.max("trans_date"), F.max("filing_date"), as_of_col).alias("m")).scalar()
    return mart.filter(F.col("trans_date").between(F.date_sub(m, DEFAULT_LOOKBACK_DAYS), m))


def owner_keys(owners: DataFrame) -> DataFrame:
    """Owner rows keyed on the trimmed accession with the numeric CIK."""
    return owners.select(
        strip_ws(F.col("accession_number")).alias("accession_number"),
        digits_to_long(F.col("rptownercik")).alias("owner_cik"),
    )


def insider_clusters(
    mart: DataFrame,
    owners: DataFrame,
    side: str = "buy",
    start=None,
    end=None,
    min_filings: int = 2,
    limit: int | None = 50,
    min_value: float | None = None,
    max_value: float | None = None,
) -> DataFrame:
    """Issuer-weeks where at least two distinct insiders traded on the same side.

    Money and owner counts are aggregated separately and then joined, so a joint
    filing's value is counted once, never once per owner. Both aggregations are
    keyed on (symbol, week) and combine map-side, so a hot issuer never gathers its
    raw rows in one task. Insiders come from the mart's per-filing ``owner_ciks``
    when it has them (no second pass over the owner table); a mart without them is
    joined to ``owners`` on the accession.
    """
    if not 1 <= min_filings <= 1000:
        raise ValueError("min_filings out of range")
    has_ciks = "owner_ciks" in mart.columns
    filings = side_filings(mart, side, start, end).filter(F.col("symbol_norm").isNotNull()).select(
        "accession_number",
        "symbol_norm",
        F.trunc("trans_date", "week").alias("week"),
        "trans_date",
        "filing_date",
        side_value(side).alias("value"),
        side_shares(side).alias("shares"),
        *(["owner_ciks"] if has_ciks else []),
    )
    money = filings.groupBy("symbol_norm", "week").agg(
        F.count_distinct("accession_number").cast("long").alias("filings"),
        F.min("trans_date").alias("first_trade"),
        F.max("trans_date").alias("last_trade"),
        F.max("filing_date").alias("last_filing"),
        F.sum("value").alias("value"),
        F.sum("shares").alias("shares"),
    )
    money = money.filter(F.col("filings") >= min_filings)
    if min_value is not None and min_value > 0:
        money = money.filter(F.col("value") >= min_value)
    if max_value is not None:
        money = money.filter(F.col("value") < max_value)
    if has_ciks:
        owner_rows = filings.select("symbol_norm", "week", F.explode("owner_ciks").alias("owner_cik"))
    else:
        owner_rows = filings.select("accession_number", "symbol_norm", "week").join(
            owner_keys(owners).filter(F.col("owner_cik").isNotNull()), "accession_number"
        )
    insiders = (
        owner_rows.groupBy("symbol_norm", "week")
        .agg(F.count_distinct("owner_cik").cast("long").alias("insiders"))
        .filter(F.col("insiders") >= 2)
    )
    ratio = F.try_divide(F.col("value"), F.col("shares"))
    out = money.join(insiders, ["symbol_norm", "week"]).select(
        "symbol_norm",
        "week",
        "filings",
        "insiders",
        "first_trade",
        "last_trade",
        "last_filing",
        "value",
        "shares",
        F.when(
            (F.col("shares") > 1e-9) & ~F.isnan(ratio) & (ratio < float("inf")) & (ratio > 0), ratio
        ).alias("implied_price"),
    )
    out = out.orderBy(F.col("value").desc(), "symbol_norm", "week")
    return out.limit(limit) if limit is not None else out


def cluster_breakdown(mart: DataFrame, owners: DataFrame, side: str, ticker: str, week) -> DataFrame:
    """Each filing x distinct owner of one issuer-week cluster, with the filing's whole value.

    The amount repeats for every owner of a joint filing; it must not be summed.
    """
    week_start = _date(week)
    slice_ = side_filings(mart, side).filter(
        (F.col("symbol_norm") == F.lit(ticker.strip().upper()))
        & (F.col("trans_date") >= week_start)
        & (F.col("trans_date") < F.date_add(week_start, 7))
    )
    return breakdown_rows(slice_, owners, side)


def breakdown_rows(slice_: DataFrame, owners: DataFrame, side: str) -> DataFrame:
    """One row per filing of ``slice_`` and distinct owner CIK, compared as a number and
    returned in its smallest stored spelling: trimmed name, role
    (trimmed title, else the relationship's role type), trade date and side value.

    The slice is one issuer-week, usually a handful of filings; adaptive execution
    broadcasts it once its real size is known, and shuffles it when a hot issuer
    makes it large.
    """
    sel = slice_.select("accession_number", "trans_date", side_value(side).alias("amount"))
    title = F.nullif(strip_ws(F.col("rptowner_title")), F.lit(""))
    owner_rows = owners.select(
        strip_ws(F.col("accession_number")).alias("accession_number"),
        F.col("rptownercik").alias("owner_cik"),
        strip_ws(F.col("rptownername")).alias("owner_name"),
        F.coalesce(title, relationship_role(clean_relationship(F.col("rptowner_relationship")))).alias("role"),
    )
    same_owner = F.coalesce(digits_to_long(F.col("owner_cik")).cast("string"), "owner_cik")
    per_owner = owner_rows.join(sel, "accession_number").groupBy("accession_number", same_owner.alias("owner")).agg(
        F.min("owner_cik").alias("owner_cik"),
        F.min("owner_name").alias("owner_name"),
        F.min("role").alias("role"),
        F.first("trans_date").alias("trans_date"),
        F.first("amount").alias("amount"),
    )
    return per_owner.select("accession_number", "owner_cik", "owner_name", "role", "trans_date", "amount").orderBy(
        "trans_date", "owner_name", "accession_number", "owner_cik"
    )


def _round2(c: Column) -> Column:
    return F.round(c, 2)


def market_summary(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Buy and sell totals in millions, companies per side and each side's share."""
    scoped = mart.filter(in_trade_range(start, end))
    named = F.col("symbol_norm").isNotNull() & (strip_ws(F.col("symbol_norm")) != "")
    aggs = []
    for side in SIDES:
        v = side_value(side)
        aggs += [
            F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias(f"{side}_value"),
            F.count_distinct(F.when((v > 0) & named, F.col("symbol_norm"))).cast("long").alias(f"{side}_companies"),
        ]
    totals = scoped.agg(*aggs)
    totals = totals.select(
        *[_round2(F.col(f"{s}_value") / 1e6).alias(f"{s}_m") for s in SIDES],
        *[F.col(f"{s}_companies") for s in SIDES],
    )
    both = F.col("buy_m") + F.col("sell_m")
    rows = [
        F.struct(
            F.lit(s).alias("side"),
            F.col(f"{s}_m").alias("value_m"),
            F.col(f"{s}_companies").alias("companies"),
            F.when(both > 0, _round2(F.col(f"{s}_m") * 100 / both)).otherwise(F.lit(0.0)).alias("share_pct"),
        )
        for s in SIDES
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_transactions(mart: DataFrame, start=None, end=None, k: int = 3) -> DataFrame:
    """Per side, the k symbols with the largest summed positive side value."""
    scoped = mart.filter(in_trade_range(start, end))
    per_symbol = scoped.groupBy("symbol_norm").agg(
        *[F.sum(F.when(side_value(s) > 0, side_value(s))).alias(s) for s in SIDES]
    )
    long = per_symbol.select(
        "symbol_norm", F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("v")) for s in SIDES])).alias("r")
    ).select("r.side", "symbol_norm", "r.v").filter(F.col("v").isNotNull())
    w = Window.partitionBy("side").orderBy(F.col("v").desc(), F.col("symbol_norm").asc_nulls_last())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("long")).filter(F.col("rank") <= k)
    return ranked.select("side", F.coalesce("symbol_norm", F.lit("")).alias("symbol_norm"), _round2(F.col("v") / 1e6).alias("value_m"), "rank")


def notional(c_acq: str = "est_acquire_value", c_disp: str = "est_dispose_value") -> Column:
    return F.col(c_acq) + F.col(c_disp)


def filter_value_band(df: DataFrame, column: Column, min_value=None, max_value=None) -> DataFrame:
    """Half-open ``[min, max)``; ``min`` applies only when it is above 0."""
    if min_value is not None and min_value > 0:
        df = df.filter(column >= F.lit(float(min_value)))
    if max_value is not None:
        df = df.filter(column < F.lit(float(max_value)))
    return df


def transactions_page(
    mart: DataFrame,
    start=None,
    end=None,
    min_value=None,
    max_value=None,
    page: int = 1,
    size: int = 25,
) -> DataFrame:
    """One page of filings with a trade type, in trade-date order, with the total count.

    Only the first ``page * size`` rows in that order are gathered (a distributed
    top-N), and the total is a scalar subquery over the same filter.
    """
    if page < 1 or not 1 <= size <= 1000:
        raise ValueError("page must be >= 1 and size in 1..1000")
    rows = mart.filter(F.col("transaction_type").isNotNull() & in_trade_range(start, end))
    rows = filter_value_band(rows, notional(), min_value, max_value)
    total = rows.agg(F.count(F.lit(1)).alias("n")).scalar()
    # Trade date with missing dates last; then filing date ascending, missing first
    # (the usual ascending order); the accession makes the order total.
    order = [
        F.col("trans_date").asc_nulls_last(),
        F.col("filing_date").asc_nulls_first(),
        F.col("accession_number").asc_nulls_last(),
    ]
    head = rows.orderBy(*order).limit(page * size).select(
        "accession_number", "symbol_norm", "trans_date", "filing_date", "transaction_type"
    )
    numbered = head.withColumn("row_num", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col("row_num") > (page - 1) * size).select(
        "row_num",
        "accession_number",
        "symbol_norm",
        "trans_date",
        "filing_date",
        "transaction_type",
        total.cast("long").alias("total"),
    )


# Characters a name search term may hold: letters, digits, space, - . , & ' and the typographic apostrophe.
NAME_TERM_ALLOWED = re.compile(r"^[\w\s\-.,&'’]+$")
TICKER_TERM = re.compile(r"^[A-Z0-9.\-]{1,20}$")


def parse_search(search: str | None) -> tuple[list[str], list[str]]:
    """Split search text into ticker terms and name-fragment terms."""
    terms = [t.strip() for t in re.split(r"[,;\n]", search or "") if t.strip()]
    tickers, names = [], []
    for t in terms:
        up = t.upper()
        if TICKER_TERM.match(up) and (len(terms) == 1 or len(up) <= 5 or "." in up):
            tickers.append(up)
            continue
        frag = t[:120].replace("%", "").replace("_", "")
        if not frag or "--" in frag or not NAME_TERM_ALLOWED.match(frag):
            continue
        names.append(frag.upper())
    return tickers, names


def search_filings(mart: DataFrame, owners: DataFrame, search: str | None) -> DataFrame:
    """Filings whose ticker equals a ticker term or whose names contain a name term."""
    tickers, names = parse_search(search)
    if not tickers and not names:
        return mart
    cond = F.lit(False)
    if tickers:
        cond = cond | F.col("symbol_norm").isin(tickers)
    if names:

        def contains_any(c: Column) -> Column:
            up = F.upper(c)
            out = F.lit(False)
            for n in names:
                out = out | F.coalesce(up.contains(F.lit(n)), F.lit(False))
            return out

        cond = cond | contains_any(F.col("symbol_norm")) | contains_any(F.col("issuername"))
        hits = (
            owners.filter(contains_any(F.col("rptownername")))
            .select(strip_ws(F.col("accession_number")).alias("accession_number"))
            .distinct()
            .withColumn("__owner_hit", F.lit(True))
        )
        return (
            mart.join(hits, "accession_number", "left")
            .filter(cond | F.coalesce(F.col("__owner_hit"), F.lit(False)))
            .drop("__owner_hit")
        )
    return mart.filter(cond)


def filter_sector_role(mart: DataFrame, owners: DataFrame, sectors=(), roles=()) -> DataFrame:
    """Filings in any given sector with an owner holding any given role (substring)."""
    out = mart
    if sectors:
        out = out.filter(F.lower(F.col("issuer_gics_sector")).isin([s.lower() for s in sectors]))
    if roles:
        role = F.lower(relationship_role(clean_relationship(F.col("rptowner_relationship"))))
        hit = F.lit(False)
        for r in roles:
            hit = hit | role.contains(F.lit(r.lower()))
        accs = owners.filter(hit).select(strip_ws(F.col("accession_number")).alias("accession_number")).distinct()
        out = out.join(accs, "accession_number", "left_semi")
    return out


def filter_filings(mart: DataFrame, owners: DataFrame, sectors=(), roles=(), search: str | None = None) -> DataFrame:
    """Filings that pass the sector, role and search filters; an unset filter keeps everything."""
    return search_filings(filter_sector_role(mart, owners, sectors, roles), owners, search)


def sector_flows(mart: DataFrame) -> DataFrame:
    """Value and companies bought and sold per month and sector, and the sector's share of the month's buying.

    Each filing counts once, however many owners it has. Filings without a trade date are left out."""
    sector = F.coalesce(F.nullif(strip_ws(F.col("issuer_gics_sector")), F.lit("")), F.lit("Unknown"))
    traded = mart.filter(F.col("trans_date").isNotNull() & ((side_value("buy") > 0) | (side_value("sell") > 0)))
    flows = traded.groupBy(F.trunc("trans_date", "month").alias("month"), sector.alias("sector")).agg(
        *[F.coalesce(F.sum(F.when(side_value(s) > 0, side_value(s))), F.lit(0.0)).alias(f"{s}_value") for s in SIDES],
        *[F.count_distinct(F.when(side_value(s) > 0, F.col("symbol_norm"))).cast("long").alias(f"{s}_companies") for s in SIDES],
    )
    # One row per month and sector is left, so the months' totals are small windows.
    total = F.sum("buy_value").over(Window.partitionBy("month"))
    share = F.when(total > 0, F.col("buy_value") * 100 / total).otherwise(F.lit(0.0))
    return flows.withColumn("buy_share_pct", share).orderBy("month", "sector")


def size_tiers(mart: DataFrame) -> DataFrame:
    n = notional()
    tier = None
    for label, edge in SIZE_TIERS:
        tier = F.when(n < edge, F.lit(label)) if tier is None else tier.when(n < edge, F.lit(label))
    tier = tier.otherwise(F.lit("Mega"))
    return mart.select("accession_number", n.alias("notional"), F.when(n > 0, tier).alias("tier"))


def transaction_metrics(mart: DataFrame) -> DataFrame:
    n = notional()
    shares = F.col("shares_acquired") + F.col("shares_disposed")
    return mart.select(
        "accession_number",
        n.alias("notional"),
        shares.alias("shares"),
        F.when(shares > 0, n / shares).alias("price"),
        F.datediff("filing_date", "trans_date").cast("long").alias("lag_days"),
    )


WORD_CEO = r"(?i)\bCEO\b|chief executive"
WORD_CFO = r"(?i)\bCFO\b|chief financial"


def annotate_clusters(clusters: DataFrame, mart: DataFrame, owners: DataFrame, side: str, as_of) -> DataFrame:
    """Window length, days since the last filing and CEO / CFO participation per cluster.

    A cluster has a CEO (CFO) when any owner title or role of its filings holds the
    word or the spelled-out title. The mart carries each filing's titles and roles
    as joined lists, which the patterns read directly; the separators are not word
    characters, so a match never spans two titles. A mart without those lists is
    joined to ``owners`` instead.
    """
    as_of_col = _date(as_of)
    members = (
        side_filings(mart, side)
        .withColumn("week", F.trunc("trans_date", "week"))
        .join(clusters.select("symbol_norm", "week"), ["symbol_norm", "week"], "left_semi")
    )

    def mentions(pattern: str, *cols: str) -> Column:
        hit = F.lit(False)
        for c in cols:
            hit = hit | F.coalesce(F.col(c).rlike(pattern), F.lit(False))
        return hit

    if {"owner_titles", "owner_roles"} <= set(mart.columns):
        tagged = members.select(
            "symbol_norm",
            "week",
            mentions(WORD_CEO, "owner_titles", "owner_roles").alias("ceo"),
            mentions(WORD_CFO, "owner_titles", "owner_roles").alias("cfo"),
        )
    else:
        tagged = owners.select(
            strip_ws(F.col("accession_number")).alias("accession_number"),
            mentions(WORD_CEO, "rptowner_title", "rptowner_relationship").alias("ceo"),
            mentions(WORD_CFO, "rptowner_title", "rptowner_relationship").alias("cfo"),
        ).join(members.select("accession_number", "symbol_norm", "week"), "accession_number")
    flags = tagged.groupBy("symbol_norm", "week").agg(F.max("ceo").alias("has_ceo"), F.max("cfo").alias("has_cfo"))
    return clusters.join(flags, ["symbol_norm", "week"], "left").select(
        "symbol_norm",
        "week",
        F.greatest(F.datediff("last_trade", "first_trade") + 1, F.lit(1)).cast("long").alias("window_days"),
        F.greatest(F.datediff(as_of_col, "last_filing"), F.lit(0)).cast("long").alias("days_since_filing"),
        F.coalesce("has_ceo", F.lit(False)).alias("has_ceo"),
        F.coalesce("has_cfo", F.lit(False)).alias("has_cfo"),
    )


def distinct_tickers(mart: DataFrame) -> DataFrame:
    s = F.col("symbol_norm")
    return mart.select(s).filter(s.isNotNull() & (strip_ws(s) != "")).distinct().orderBy(s)


def distinct_owners(owners: DataFrame) -> DataFrame:
    n = F.col("rptownername")
    return owners.select(n).filter(n.isNotNull() & (strip_ws(n) != "")).distinct().orderBy(n)


INSIDER_DIRECTORY_CAP = 25_000


def insider_directory(mart: DataFrame, owners: DataFrame, cap: int | None = INSIDER_DIRECTORY_CAP) -> DataFrame:
    """Insiders named in mart filings with one CIK, role and title each, by upper-cased name;
    without a ``cap``, all of them."""
    uo = universe_owners(owners, mart)
    name = strip_ws(F.col("rptownername"))
    names = (
        uo.select(name.alias("name"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy(F.upper("name").alias("name_upper"))
        .agg(F.min("name").alias("name"))
    )
    cik = F.col("rptownercik")
    details = (
        uo.filter(name.isNotNull() & (name != "") & cik.isNotNull() & (strip_ws(cik) != ""))
        .groupBy(F.upper(name).alias("name_upper"))
        .agg(
            F.min(cik).alias("cik"),
            F.min(F.when(strip_ws(F.col("rptowner_relationship")) != "", F.col("rptowner_relationship"))).alias("role"),
            F.min(F.nullif(strip_ws(F.col("rptowner_title")), F.lit(""))).alias("title"),
        )
    )
    out = names.join(details, "name_upper", "left").select("name_upper", "name", "cik", "role", "title")
    return out if cap is None else out.orderBy("name_upper").limit(cap)


# Sort keys of the transaction table: column expression and whether it is text.
RANK_KEYS = {
    "ticker": (lambda: F.col("symbol_norm"), True),
    "insider": (lambda: F.col("owner_names"), True),
    "role": (lambda: F.col("owner_roles"), True),
    "trade_date": (lambda: F.coalesce(F.col("trans_date"), F.lit(dt.date(1970, 1, 1))), False),
    "filing_date": (lambda: F.coalesce(F.col("filing_date"), F.lit(dt.date(1970, 1, 1))), False),
    "type": (lambda: F.col("transaction_type"), True),
    "value": (lambda: notional(), False),
    "shares": (lambda: F.col("shares_acquired") + F.col("shares_disposed"), False),
}


def rank_transactions(mart: DataFrame, key: str = "value", direction: str = "desc") -> DataFrame:
    """Order the mart's filings by a display column; text ignores case, missing dates
    count as 1970-01-01, and the accession breaks ties. A distributed range sort."""
    if key not in RANK_KEYS:
        raise ValueError(f"unknown sort key {key!r}; choose from {sorted(RANK_KEYS)}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    make, is_text = RANK_KEYS[key]
    expr = make()
    sort_col = F.lower(expr) if is_text else expr
    sort_col = sort_col.asc_nulls_last() if direction == "asc" else sort_col.desc_nulls_last()
    return mart.select(
        "accession_number",
        "symbol_norm",
        "owner_names",
        "owner_roles",
        "trans_date",
        "filing_date",
        "transaction_type",
        notional().alias("notional"),
        (F.col("shares_acquired") + F.col("shares_disposed")).alias("shares"),
        expr.alias("sort_value") if not is_text else F.lower(expr).alias("sort_value"),
    ).orderBy(sort_col, F.col("accession_number"))


CLUSTER_KEYS = {
    "ticker": "symbol_norm",
    "insiders": "insiders",
    "first_trade": "first_trade",
    "value": "value",
    "return": "return_pct",
    "last_filing": "last_filing",
}


def rank_clusters(clusters: DataFrame, key: str = "value", direction: str = "desc") -> DataFrame:
    """Order clusters (with returns) by a display column; missing values go last either way."""
    if key not in CLUSTER_KEYS or direction not in ("asc", "desc"):
        raise ValueError(f"sort by one of {sorted(CLUSTER_KEYS)} with direction asc or desc")
    col = F.col(CLUSTER_KEYS[key])
    order = col.asc_nulls_last() if direction == "asc" else col.desc_nulls_last()
    return clusters.orderBy(order, "symbol_norm", "week")
