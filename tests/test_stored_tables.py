"""Stored tables survive jobs that stop, and hold nothing that a rebuild leaves out."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from formledger import catalog
from formledger.plans import filings, upkeep
from formledger.sources import tables
from formledger.streaming.mart import read_mart, stream_mart_refresh
from tests.filing_rows import filing, write_folder

# Made-up archives: the second has another field order, an empty field, too many fields, a
# quote, bytes that aren't UTF-8 and a lone carriage return, and lacks the transactions.
FIRST = {
    "SUBMISSION": b"ACCESSION_NUMBER\tISSUERTRADINGSYMBOL\tFILING_DATE\tEXTRA\nz1\tAA\t03-JAN-2022\tx\nz1\tAA\t03-JAN-2022\tx\n \t \n",
    "REPORTINGOWNER": b"ACCESSION_NUMBER\tRPTOWNERCIK\nz1\t7\n",
    "NONDERIV_TRANS": b"ACCESSION_NUMBER\tNONDERIV_TRANS_SK\tTRANS_CODE\tTRANS_DATE\nz1\t1\tP\t02-JAN-2022",
}
SECOND = {"SUBMISSION": b'FILING_DATE\tAccession_Number\tISSUERNAME\n\tz2\t"A\xff\rB\nx\tz3\tB\tC\n', "REPORTINGOWNER": b"ACCESSION_NUMBER\tRPTOWNERCIK\n"}


def archive(extracts):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        z.writestr("readme.htm", "not an extract")
        for name, text in extracts.items():
            z.writestr(f"{name}.tsv", text)
    return held.getvalue()


@pytest.fixture
def folder(spark, tmp_path):
    held = [filing("a1", "AA", "2023-02-01"), filing("a2", "BB", "2024-02-01"), filing("a3", "ZZ", "2024-02-01")]
    landed = [{"file_name": "in/2022q1_form345.zip", "content": archive(FIRST)}, {"file_name": "in/2022q2_form345.zip", "content": archive(SECOND)}]
    return write_folder(spark, str(tmp_path / "raw"), held, {"AA": "Energy", "BB": "Energy"}, bulk_archive=landed)


def accessions(df):
    return sorted(r.accession_number for r in df.collect())


def test_a_rewrite_that_stops_loses_no_row(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.rewrite_table(spark.range(5), path)
    stop = F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        tables.rewrite_table(tables.read_stored(spark, path).repartition(3).select(stop.alias("id")), path)
    assert tables.read_stored(spark, path).count() == 5
    assert tables.rewrite_table(tables.read_stored(spark, path).where("id > 2"), path).count() == 2  # from itself
    assert tables.read_stored(spark, path).count() == 2
    assert tables.read_or_none(spark, str(tmp_path / "none")) is None


def test_an_emptied_year_leaves_the_mart(spark, folder, tmp_path):
    target = str(tmp_path / "out")
    assert accessions(upkeep.build_filing_mart(spark, folder, target)) == ["a1", "a2"]
    write_folder(spark, folder, [filing("a2", "BB", "2024-02-01")], {"AA": "Energy", "BB": "Energy"})
    upkeep.build_filing_mart(spark, folder, target)
    stored = tables.read_stored(spark, f"{target}/mart")
    assert accessions(stored) == ["a2"] and not any("trans_year=2023" in f for f in stored.inputFiles())


def test_archives_are_read_by_their_own_headers(spark, folder, tmp_path, caplog):
    found = upkeep.read_bulk_archives(spark, folder, str(tmp_path / "out"))
    rows = sorted((r.extract, r.year, r.accession_number, r.filing_date, r.issuername, r.trans_code) for r in found.collect())
    assert rows == [
        ("NONDERIV_TRANS", 2022, "z1", None, None, "P"),
        ("REPORTINGOWNER", 2022, "z1", None, None, None),
        ("SUBMISSION", 2022, "z1", "03-JAN-2022", None, None),
        ("SUBMISSION", 2022, "z1", "03-JAN-2022", None, None),
        ("SUBMISSION", 2022, "z2", "", '"A�\rB', None),
    ]
    assert [r.getMessage() for r in caplog.records] == ["in/2022q2_form345.zip has no NONDERIV_TRANS.tsv"]
    assert tables.read_stored(spark, f"{tmp_path}/out/form_line").columns == catalog.columns(catalog.LINE)


@pytest.mark.parametrize("stop_at", range(1, 7))
def test_a_backfill_that_stops_can_be_repeated(spark, folder, tmp_path, monkeypatch, stop_at):
    target, written, write = str(tmp_path / "out"), [], tables.write_table

    def stop(df, path, *rest):
        written.append(path)
        if len(written) == stop_at:
            df.write.parquet(f"{path}/_temporary/0")  # some files, but no finished table
            raise RuntimeError("stopped")
        write(df, path, *rest)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(tables, "write_table", stop)
        upkeep.backfill_mart(spark, folder, target)
    for _ in range(2 if stop_at == 3 else 1):
        assert accessions(upkeep.backfill_mart(spark, folder, target)) == ["a1", "a2", "z1"]
        counts = {n: tables.read_stored(spark, f"{target}/{n}").count() for n in catalog.FILING_TABLES}
        assert counts == {catalog.SUBMISSION: 5, catalog.OWNER: 4, catalog.LINE: 4}


def test_a_batch_reads_and_writes_its_own_buckets(spark, folder, tmp_path):
    landing = {n: f"{tmp_path}/landing/{n}" for n in catalog.FILING_TABLES}
    constituents = catalog.read_table(spark, folder, catalog.CONSTITUENT)

    def run():
        return stream_mart_refresh(spark, landing, constituents, f"{tmp_path}/store", f"{tmp_path}/checkpoint")

    def land(source):
        for n, path in landing.items():
            catalog.read_table(spark, source, n).write.mode("append").parquet(path)

    land(folder)
    assert accessions(run()) == ["a1", "a2"]
    before = set(read_mart(spark, f"{tmp_path}/store").inputFiles())
    # The second filing comes again and now trades in a year of its own; another no longer matches.
    land(write_folder(spark, f"{tmp_path}/more", [filing("a2", "BB", "2021-05-03", year=2025)], {}))
    again = {r.accession_number: str(r.trans_date) for r in run().collect()}
    assert again == {"a1": "2023-02-01", "a2": "2021-05-03"}
    after = set(read_mart(spark, f"{tmp_path}/store").inputFiles())
    assert len(before & after) == len(before) - 1 == len(after) - 1


def test_a_backfill_removes_repeated_lines_once(spark, tmp_path, monkeypatch):
    twice = filing("a1", "AA", "2023-02-01")
    twice[catalog.LINE] = [*twice[catalog.LINE] * 3, twice[catalog.LINE][0] | {"nonderiv_trans_sk": "2"}]
    landed = [{"file_name": "in/2022q1_form345.zip", "content": archive(FIRST)}] * 2
    base = write_folder(spark, str(tmp_path / "raw"), [twice, filing(" a1", "AA", "2023-02-01"), filing(None, "AA", "2023-02-01")], {"AA": "Energy"}, bulk_archive=landed)
    plans, write = {}, tables.write_table

    def keep_plan(df, path, *rest):
        plans[path.split("/")[-2]] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *rest)

    monkeypatch.setattr(tables, "write_table", keep_plan)
    found = upkeep.backfill_mart(spark, base, str(tmp_path / "out"))
    assert sorted((r.accession_number, r.line_count, r.shares_acquired) for r in found.collect()) == [("a1", 3, 30.0), ("z1", 1, 0.0)]
    assert "nonderiv_trans_sk" in plans["form_line"]
    assert "Aggregate [accession_number" in plans["mart"] and not any("Aggregate" in step and "nonderiv_trans_sk" in step for step in plans["mart"].splitlines())


def test_the_mart_is_computed_once_and_large_years_are_split(spark, tmp_path, monkeypatch):
    held = [filing(f"a{i}", "AA", f"2023-02-{i % 28 + 1:02d}") for i in range(200)] + [filing("b", "AA", None, filing_date=None)]
    base, plans, write = write_folder(spark, str(tmp_path / "raw"), held, {"AA": "Energy"}), [], tables.write_table

    def keep_plan(df, path, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, *rest)

    monkeypatch.setattr(tables, "write_table", keep_plan)
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        assert upkeep.build_filing_mart(spark, base, str(tmp_path / "out")).count() == 201
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert "RepartitionByExpression" not in plans[0]  # ranges need a sample, and so the whole mart beforehand
    files = tables.read_stored(spark, f"{tmp_path}/out/mart").inputFiles()
    assert sum("trans_year=2023" in f for f in files) > 1 and sum("trans_year=__HIVE_DEFAULT_PARTITION__" in f for f in files) == 1
