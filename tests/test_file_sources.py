import io
import json
import zipfile

from formledger.sources import bulk, reference_files, tables

SUB_COLS = ["accession_number", "filing_date", "form3_holdings_reported", "issuertradingsymbol"]


def test_bulk_archive_round_trip(spark, tmp_path):
    # Made-up archive rows: a short row, a quote inside a field and bad UTF-8.
    tsv = (
        "ACCESSION_NUMBER\tFILING_DATE\tFORM3_HOLDING_REPORTED\tISSUERTRADINGSYMBOL\n"
        "0001-24-000001\t02-JAN-2024\t0\tAAA\n"
        "0001-24-000002\t03-JAN-2024\t0\n"
        "0001-24-000003\t04-JAN-2024\t0\t\"BB\n"
        "\n"
    ).encode() + b"0001-24-000004\t05-JAN-2024\t0\tC\xff\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("SUBMISSION.tsv", tsv)
    (tmp_path / "2024q1_form345.zip").write_bytes(buf.getvalue())
    rows = bulk.read_bulk_archives(spark, str(tmp_path), "form_submission", SUB_COLS).orderBy("accession_number").collect()
    assert [r.accession_number for r in rows] == ["0001-24-000001", "0001-24-000003", "0001-24-000004"]
    assert rows[1].issuertradingsymbol == '"BB' and rows[0].form3_holdings_reported == "0"
    assert rows[2].issuertradingsymbol == "C�" and rows[0].year == 2024
    assert bulk.read_bulk_archives(spark, str(tmp_path), "form_owner", ["accession_number"]).count() == 0


def test_bulk_archive_with_crlf_lines_and_a_corrupt_archive(spark, tmp_path):
    # Made-up archive with Windows line endings.
    tsv = "ACCESSION_NUMBER\tISSUERTRADINGSYMBOL\r\nx1\tAAA\r\nx2\tBBB\r\n".encode()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("SUBMISSION.tsv", tsv)
    good = tmp_path / "good"
    good.mkdir()
    (good / "2023q4_form345.zip").write_bytes(buf.getvalue())
    got = {r.accession_number: r.issuertradingsymbol
           for r in bulk.read_bulk_archives(spark, str(good), "form_submission", SUB_COLS).collect()}
    assert got == {"x1": "AAA", "x2": "BBB"}
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "2024q1_form345.zip").write_bytes(b"not a zip archive")
    try:
        bulk.read_bulk_archives(spark, str(bad), "form_submission", SUB_COLS).count()
    except Exception as exc:
        assert "corrupt archive" in str(exc)
    else:
        raise AssertionError("a corrupt archive must fail the load")


def test_tsv_files_each_use_their_own_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("ACCESSION_NUMBER\tISSUERTRADINGSYMBOL\nx1\tAAA\n")
    (tmp_path / "b.tsv").write_text("ISSUERTRADINGSYMBOL\tACCESSION_NUMBER\nBBB\tx2\n")
    got = {r.accession_number: r.issuertradingsymbol for r in bulk.read_filing_tsv(spark, str(tmp_path), SUB_COLS, 2023).collect()}
    assert got == {"x1": "AAA", "x2": "BBB"}


def test_constituent_csv(spark, tmp_path):
    (tmp_path / "c.csv").write_text(
        'Symbol,Security,GICS Sector,GICS Sub-Industry,Headquarters Location,Date added,CIK,Founded\n'
        'AAA ,"Acme, Inc.",Industrials,Machinery,"Town, State",,0000000100,1987 (merger)\n'
        ',Blank,Energy,Oil,X,,1,1900\n'
    )
    rows = reference_files.read_constituents_csv(spark, str(tmp_path / "c.csv")).collect()
    assert len(rows) == 1 and rows[0].symbol == "AAA" and rows[0].security == "Acme, Inc." and rows[0].date_added == ""


def test_company_tickers_json(spark, tmp_path):
    doc = {"0": {"cik_str": 100, "ticker": "AAA", "title": "Acme"}, "1": {"cik_str": 200, "ticker": "BRK-B"}, "note": "x"}
    (tmp_path / "t.json").write_text(json.dumps(doc))
    rows = sorted(reference_files.read_company_tickers(spark, str(tmp_path / "t.json")).collect())
    assert [tuple(r) for r in rows] == [(100, "AAA", "Acme"), (200, "BRK-B", "")]


def test_exports_keep_every_character(spark, tmp_path):
    # Made-up texts that delimited files easily lose.
    texts = ['a "quoted" name', "comma, and\ttab", "line\nbreak", "win\r\nbreak", "lone\rreturn", "", None, " padded ", "back\\slash", '"', "ünïcode 北京", "null"]
    df = spark.createDataFrame([(i, t, float("nan") if i % 2 else i / 3) for i, t in enumerate(texts)], "n int, t string, x double")
    for fmt in ("jsonl", "csv"):
        reference_files.export_table(df, str(tmp_path / fmt), fmt)
        back = reference_files.read_export(spark, str(tmp_path / fmt), df.schema, fmt)
        assert [tuple(r) for r in back.orderBy("n").collect()] == [(i, t, None if i % 2 else i / 3) for i, t in enumerate(texts)]
    first = next((tmp_path / "jsonl").glob("*.json")).read_text().splitlines()[0]
    assert set(json.loads(first)) == {"n", "t", "x"}
    assert all(f.read_text().startswith("n,t,x\n") for f in (tmp_path / "csv").glob("*.csv"))
