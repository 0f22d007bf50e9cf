"""Properties of de-duplication, upsert and the constituent match, and shapes of the physical plans."""

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formledger.functions import digits_to_long, upper_trim
from formledger.operators import analytics, upkeep
from formledger.operators.dedupe import dedupe_latest
from formledger.operators.mart import match_universe
from formledger.plans import filings, upkeep as jobs
from formledger.sources import tables

PROPS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", " a", None])
years = st.one_of(st.none(), st.integers(2019, 2025))
values = st.sampled_from(["x", "y", "", None])
rows = st.lists(st.tuples(keys, years, values), max_size=25)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@PROPS
@given(rows)
def test_dedupe_keeps_one_latest_row_per_key_in_any_order(spark, data):
    df = spark.createDataFrame(data, "k string, year bigint, v string")
    once = sorted(dedupe_latest(df, ["k"]).collect(), key=repr)
    # Re-running, shuffling and repartitioning the input changes nothing.
    again = sorted(dedupe_latest(dedupe_latest(df, ["k"]), ["k"]).collect(), key=repr)
    shuffled = sorted(dedupe_latest(df.repartition(3).orderBy(F.rand(7)), ["k"]).collect(), key=repr)
    assert once == again == shuffled
    expected = {}
    for k, y, v in data:
        rank = -1 if y is None else y
        best = expected.get(k)
        # Highest year wins; ties go to the smallest remaining value (NULL first).
        cand = (rank, v)
        if best is None or rank > best[0] or (rank == best[0] and (v is None or (best[1] is not None and v < best[1]))):
            expected[k] = cand
    assert {(r.k, r.v) for r in once} == {(k, v) for k, (_, v) in expected.items()}
    assert len(once) == len(expected)


@PROPS
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 9), st.integers(1, 5)), max_size=15),
       st.lists(st.tuples(st.sampled_from(["q", "r", "s"]), st.integers(0, 9), st.integers(1, 5)), max_size=15))
def test_upsert_is_idempotent_and_latest_wins(spark, stored_rows, batch_rows):
    schema = "k string, v bigint, t bigint"
    stored = upkeep.upsert(spark.createDataFrame([], schema), spark.createDataFrame(stored_rows, schema), ["k"], "t")
    # Two rows of one key with the same order value: the winner must not depend on row order.
    batch = spark.createDataFrame(batch_rows + [("s", 1, 9), ("s", 2, 9)], schema)
    once = upkeep.upsert(stored, batch, ["k"], "t")
    twice = upkeep.upsert(once, batch, ["k"], "t")
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.k for r in once.collect()}
    assert got == {r[0] for r in stored_rows} | {r[0] for r in batch_rows} | {"s"}
    assert [r.v for r in once.collect() if r.k == "s"] == [max([2] + [v for k, v, t in batch_rows if k == "s" and t == 9])]
    assert once.count() == len(got)


symbols = st.sampled_from(["AAA", " aaa", "BBB.B", "CCC", "", None, "ZZZ"])
ciks = st.sampled_from(["100", "0000000100", "200", "cik 300", "", None])


@PROPS
@given(st.lists(st.tuples(symbols, ciks), min_size=1, max_size=12))
def test_constituent_match_equals_naive_or_join(spark, issuers):
    # Constituents made up for the test: a repeated symbol, one CIK under two symbols.
    companies = spark.createDataFrame(
        [("AAA", "Acme", "Tech", "Soft", "100"), ("aaa ", "Acme", "Tech", "Soft", "100"),
         ("BBB.B", "Bee", "Health", "Care", "200"), ("BBB.A", "Bee", "Health", "Care", "200"),
         ("DDD", "Dee", "Energy", "Oil", "")],
        "symbol string, security string, gics_sector string, gics_sub_industry string, cik string",
    )
    fact = spark.createDataFrame(
        [(f"f{i}", s, c) for i, (s, c) in enumerate(issuers)],
        "accession_number string, issuertradingsymbol string, issuercik string",
    ).withColumn("trans_date", F.lit(None).cast("date"))
    got = {(r.accession_number, r.symbol_norm) for r in match_universe(fact, companies).collect()}
    # The naive form: an OR join, then per filing the symbol match first, then the lowest symbol.
    comp = companies.select(upper_trim(F.col("symbol")).alias("sym"), digits_to_long(F.col("cik")).alias("cik"))
    comp = comp.filter(F.col("sym") != "").distinct()
    f = fact.select("accession_number", upper_trim(F.col("issuertradingsymbol")).alias("s"),
                    digits_to_long(F.col("issuercik")).alias("c"))
    pairs = f.join(comp, (f["s"] == comp["sym"]) | (f["c"] == comp["cik"])).collect()
    best = {}
    for r in pairs:
        rank = (0 if r.s == r.sym else 1, r.sym)
        if r.accession_number not in best or rank < best[r.accession_number]:
            best[r.accession_number] = rank
    assert got == {(a, rank[1]) for a, rank in best.items()}


def test_mart_plan_has_no_nested_loop_or_cartesian_join(spark, small_dir):
    plan = _plan(filings.filing_mart(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_the_columns_a_query_needs(spark, small_dir):
    plan = _plan(filings.distinct_owners(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("rptownername" in s and "rptownercik" not in s for s in schemas)


def test_date_range_on_written_mart_prunes_year_partitions(spark, small_dir, tmp_path):
    target = str(tmp_path / "mart")
    jobs.build_filing_mart(spark, small_dir, target=target)
    written = tables.read_stored(spark, f"{target}/mart")
    plan = _plan(written.filter(analytics.in_trade_range("2024-03-01", "2024-06-30")))
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scan and "trans_year" in scan[0]


def test_clusters_do_not_rescan_owners_for_insider_counts(spark, small_dir):
    plan = _plan(filings.insider_clusters(spark, small_dir))
    # The owner table is read once, for the mart's per-filing owner rollup.
    owner_scans = [line for line in plan.splitlines() if "form_owner.parquet" in line and "Location" in line]
    assert len(owner_scans) <= 1
