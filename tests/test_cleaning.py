"""Cleaning rules on invented release rows with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierplan.config import EXTRACT_SCHEMA
from tierplan.operators import cleaning as C
from tierplan.operators.lookups import default_specialty_map, default_state_regions

# Invented release rows: first, last, state, type, claims, fills.
ROWS = [
    ("Ann", "Alpha", "NY", "Cardiology", 100.0, 150.0),
    (None, "Beta", "CA", "Neurology", 100.0, None),
    ("Cy", None, "MD", "Hematology-Oncology", 11.0, 200.0),
    ("Di", "Delta", None, "Cardiology", 1.0, 1.0),
    ("Ed", "Echo", "OH", "Neurology", 100.0, 75.0),
    ("Flo", "Fox", "TX", "Neurology", 100.0, 25.0),
    ("Gus", "Golf", "WA", "Cardiology", 12.9, None),
    ("Hal", "Hotel", "NY", "Medical Oncology", 50.0, 60.0),
    ("Ivy", "India", "NY", "Cardiology", None, 60.0),
]

EXPECTED = {
    "HCP9000000001": ("Dr. Ann Alpha", "East", "Cardiology", 100, 33),
    "HCP9000000002": ("Dr.  Beta", "West", "Neurology", 100, 7),
    "HCP9000000003": ("Dr. Cy ", "South", "Oncology", 11, 10),
    "HCP9000000004": ("Dr. Di Delta", "South", "Cardiology", 1, 1),
    "HCP9000000005": ("Dr. Ed Echo", "North", "Neurology", 100, 16),
    "HCP9000000006": ("Dr. Flo Fox", "South", "Neurology", 100, 6),
    "HCP9000000007": ("Dr. Gus Golf", "West", "Cardiology", 12, 1),
}


def release(spark, rows=ROWS):
    data = [(9000000001 + i, last, first, state, typ, clm, fills) for i, (first, last, state, typ, clm, fills) in enumerate(rows)]
    return spark.createDataFrame(data, EXTRACT_SCHEMA)


def test_clean_release_rules(spark):
    out = C.clean_release(release(spark), default_state_regions(spark), default_specialty_map(spark))
    got = {r.hcp_id: (r.hcp_name, r.region, r.specialty, r.trx_count, r.nrx_count) for r in out.collect()}
    assert got == EXPECTED


def test_rejected_rows_reasons_and_law(spark):
    raw = release(spark)
    rej = {r.Prscrbr_First_Name: r.reject_reason for r in C.rejected_rows(raw, default_specialty_map(spark)).collect()}
    assert rej == {"Hal": "type_not_kept", "Ivy": "missing_claims"}
    kept = C.clean_release(raw, default_state_regions(spark), default_specialty_map(spark)).count()
    assert kept + len(rej) == raw.count()


def test_cleaning_audit_counts(spark):
    raw = release(spark)
    a = C.cleaning_audit(raw, default_state_regions(spark), default_specialty_map(spark)).first().asDict()
    assert a == {
        "input_rows": 9,
        "type_dropped": 1,
        "claims_dropped": 1,
        "output_rows": 7,
        "imputed_fills": 2,
        "capped": 1,
        "floored": 1,
        "default_region": 2,
    }
    assert a["input_rows"] == a["type_dropped"] + a["claims_dropped"] + a["output_rows"]


def test_near_miss_types_are_dropped(spark):
    near = ["cardiology", "Cardiology ", " Neurology", "NEUROLOGY", "Hematology/Oncology", "Oncology", None]
    rows = [("A", "B", "NY", t, 10.0, 5.0) for t in near] + [("A", "B", "ca", "Cardiology", 10.0, 5.0)]
    out = C.clean_release(release(spark, rows), default_state_regions(spark), default_specialty_map(spark)).collect()
    assert len(out) == 1 and out[0].region == "South"


def test_default_region_states_lists_unlisted_codes(spark):
    rows = [("A", "B", s, "Cardiology", 10.0, 5.0) for s in ["ca", "DC", None, "TX", "DC"]]
    out = C.default_region_states(release(spark, rows), default_state_regions(spark), default_specialty_map(spark))
    got = {r.state: (r.hcp_count, r.total_trx) for r in out.collect()}
    assert got == {"ca": (1, 10), "DC": (2, 20), None: (1, 10)}


def test_truncation_never_rounds(spark):
    df = spark.createDataFrame([(12.9,), (0.4,), (250000.0,), (-0.5,)], "c double")
    got = [r[0] for r in df.select(C.truncate_claims("c")).collect()]
    assert got == [12, 0, 250000, 0]


def test_nrx_rounding_ties_to_even(spark):
    df = spark.createDataFrame([(75.0,), (25.0,)], "f double")
    got = [r[0] for r in df.select(C.nrx_estimate(F.col("f"))).collect()]
    assert got == [16, 6]


def test_repeated_release_npis(spark):
    from tierplan.operators.quality import repeated_release_npis

    rows = list(ROWS)
    rows.append(ROWS[0])  # an exact copy
    rows.append(("Ann", "Alpha", "NY", "Neurology", 120.0, 150.0))  # re-sent with changes
    raw = release(spark, rows)
    # Give the re-sent row the first row's provider number.
    raw = raw.withColumn(
        "Prscrbr_NPI", F.when(F.col("Prscrbr_NPI") == 9000000011, F.lit(9000000001)).otherwise(F.col("Prscrbr_NPI"))
    ).withColumn(
        "Prscrbr_NPI", F.when(F.col("Prscrbr_NPI") == 9000000010, F.lit(9000000001)).otherwise(F.col("Prscrbr_NPI"))
    )
    got = {r.Prscrbr_NPI: r for r in repeated_release_npis(raw).collect()}
    assert list(got) == [9000000001]
    r = got[9000000001]
    assert (r.row_count, r.distinct_rows, r.min_claims, r.max_claims, r.type_changed) == (3, 2, 100.0, 120.0, True)


def test_wide_release_csv_binds_seven_columns_by_name(spark, scratch):
    from tierplan.sources.extract import read_raw_extract_csv

    path = f"{scratch}/release.csv"
    # Invented release rows, columns in another order and with extra columns.
    with open(path, "w") as fh:
        fh.write("Tot_30day_Fills,Prscrbr_City,Prscrbr_Type,Prscrbr_NPI,Prscrbr_State_Abrvtn,Prscrbr_First_Name,Tot_Clms,Prscrbr_Last_Org_Name,Tot_Drug_Cst\n")
        fh.write('150.5,"Springfield, East",Cardiology,9000000001,NY,Ann,100,"O\'Hara, Jr.",12.5\n')
        fh.write(",Shelbyville,Neurology,9000000002,,,12.9,Beta,\n")
    df = read_raw_extract_csv(spark, path)
    assert df.columns == list(EXTRACT_SCHEMA.fieldNames())
    rows = sorted(df.collect(), key=lambda r: r.Prscrbr_NPI)
    assert tuple(rows[0]) == (9000000001, "O'Hara, Jr.", "Ann", "NY", "Cardiology", 100.0, 150.5)
    assert tuple(rows[1]) == (9000000002, "Beta", None, None, "Neurology", 12.9, None)
