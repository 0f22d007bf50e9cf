from formledger.operators.dims import executive_roles, owner_roles

ROWS = [
    ("a1", "1", "DIRECTOR,OFFICER", "CEO and CFO"),
    ("a2", "2", "OFFICER", "Chief Legal Officer"),
    ("a3", "3", "OFFICER", "Chief Human Resources Officer"),
    ("a4", "4", "DIRECTOR", "Chair of the Board"),
    ("a5", "5", "TENPERCENTOWNER", ""),
    ("a6", "6", "10% owner", None),
    ("a7", "7", "  ", None),
]
SCHEMA = "accession_number string, rptownercik string, rptowner_relationship string, rptowner_title string"


def test_owner_roles(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["accession_number"]: (r["relationship"], r["role_type"], r["is_insider"]) for r in owner_roles(df).collect()}
    assert got["a1"] == ("DIRECTOR,OFFICER", "Director & Officer", 1)
    assert got["a5"] == ("TENPERCENTOWNER", "Other", 0)
    assert got["a6"] == ("10% owner", "10% Owner", 1)
    assert got["a7"] == ("Unknown", "Other", 0)


def test_executive_roles(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["accession_number"]: r["exec_role"] for r in executive_roles(df).collect()}
    assert got == {
        "a1": "CEO",
        "a2": "Officer (C-Suite)",
        "a3": "Officer",
        "a4": "COB (Chairman)",
        "a5": "Other",
        "a6": "10% Owner",
        "a7": "Other",
    }
