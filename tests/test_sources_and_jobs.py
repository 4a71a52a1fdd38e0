"""Readers, validation, versioned outputs, CSV round trips and the end-to-end jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA
from tierplan.functions.tiers import TierPlan
from tierplan.operators import segmentation as seg
from tierplan.operators.lookups import default_specialty_map, default_state_regions
from tierplan.plans import jobs
from tierplan.sources import outputs
from tierplan.sources.csv import has_line_breaks, read_csv
from tierplan.sources.extract import MissingColumnsError, scan_raw_extract
from tierplan.sources.providers import (
    InputValidationError,
    read_providers_csv,
    require_valid,
    scan_providers,
    validation_report,
)

PLAN = TierPlan()

# Invented names that need quoting: commas, double quotes, edge spaces, accents.
AWKWARD = [
    ("HCP1000000001", 'Dr. Ann "Nan" Alpha', "East", "Cardiology", 90, 40),
    ("HCP1000000002", "Dr. Bo Beta, Jr.", "West", "Neurology", 80, 30),
    ("HCP1000000003", "Dr.  Cy", None, "Oncology", 0, 1),
    ("HCP1000000004", "Dr. Di ", "South", None, 12, 3),
    ("HCP1000000005", "Dr. Zoë Ñúñez-O'Hara", "North", "Cardiology", 12, 2),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA)
    run = outputs.publish(df, f"{scratch}/providers", fmt="csv")
    assert run.rows == len(AWKWARD)
    back = scan_providers(outputs.read_published(spark, f"{scratch}/providers"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)


# Deliberately awkward text, made up for the tests: line breaks of all kinds, empty text, words that
# look like missing values, accents as one character and as two.
ODD_TEXT = ["a\nb", "a\r\nb", "a\rb", "\n", "", " ", None, "NULL", "NA", '"', 'a"\n"b', "a,b", "\\", " é", "e\u0301 ", "\t"]


def test_csv_keeps_line_breaks_and_empty_text(spark, scratch):
    rows = [(str(i), text, text) for i, text in enumerate(ODD_TEXT)]
    for part in (rows, rows[4:]):
        folder = f"{scratch}/{len(part)}"
        run = outputs.publish(spark.createDataFrame(part, "id string, a string, b string").repartition(2), folder, fmt="csv")
        assert run.tables["data"]["line_breaks"]
        assert sorted(map(tuple, outputs.read_published(spark, folder).collect()), key=str) == sorted(part, key=str)
        # A reader that knows nothing about the files finds the line breaks by itself.
        assert sorted(map(tuple, read_csv(spark, run.table_path()).collect()), key=str) == sorted(part, key=str)
    plain = outputs.publish(spark.createDataFrame([("1", "a,b")], "id string, a string"), f"{scratch}/plain", fmt="csv")
    assert not plain.tables["data"]["line_breaks"] and not has_line_breaks(spark, plain.table_path())


def test_empty_csv_table_keeps_its_columns(spark, scratch):
    outputs.publish(spark.createDataFrame([], PROVIDER_SCHEMA), scratch, fmt="csv")
    back = outputs.read_published(spark, scratch)
    assert back.columns == PROVIDER_SCHEMA.fieldNames() and back.count() == 0


# An invented release file: columns in another order, quoted and unquoted empty fields.
RELEASE = """Extra,Tot_Clms,Prscrbr_Type,Prscrbr_NPI,Prscrbr_First_Name,Prscrbr_Last_Org_Name,Prscrbr_State_Abrvtn,Tot_30day_Fills
x,100.0,Cardiology,1234567890,"Ann
Lee","Smith, Jr.",NY,50.0
x,90.9,Neurology,1234567891,,NULL,TX,
x,80.0,Cardiology,1234567892," Bo ","O""Hara",,""
x,,Cardiology,1234567893,No,Claims,NY,1.0
x,70.0,cardiology,1234567894,Other,Type,NY,1.0
"""


def test_release_file_becomes_targets(spark, scratch):
    path = f"{scratch}/release.csv"
    with open(path, "w", newline="") as fh:
        fh.write(RELEASE)
    regions, specialties = default_state_regions(spark), default_specialty_map(spark)
    found = jobs.release_file_to_targets(spark, path, regions, specialties, PLAN, f"{scratch}/out").collect()
    assert {(r.hcp_id, r.hcp_name, r.region, r.trx_count, r.nrx_count, r.volume_tile) for r in found} == {
        ("HCP1234567890", "Dr. Ann\nLee Smith, Jr.", "East", 100, 11, 1),
        ("HCP1234567891", "Dr.  NULL", "South", 90, 6, 2),
        ("HCP1234567892", 'Dr.  Bo  O"Hara', "South", 80, 5, 3),
    }
    assert outputs.read_published(spark, f"{scratch}/out", "providers").count() == 3


def test_bad_release_file_is_refused_before_writing(spark, scratch):
    path = f"{scratch}/release.csv"
    with open(path, "w", newline="") as fh:
        fh.write(RELEASE.replace("Prscrbr_Type", "Kind"))
    regions, specialties = default_state_regions(spark), default_specialty_map(spark)
    for release, error in ((path, MissingColumnsError), (f"{scratch}/none.csv", AnalysisException)):
        with pytest.raises(error):
            jobs.release_file_to_targets(spark, release, regions, specialties, PLAN, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_publish_replaces_without_deleting(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA)
    outputs.publish(df, f"{scratch}/t")
    outputs.publish(df.limit(2), f"{scratch}/t")
    assert outputs.read_published(spark, f"{scratch}/t").count() == 2
    assert len(os.listdir(f"{scratch}/t/runs")) == 2


def test_uncommitted_run_is_never_read(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA)
    outputs.publish(df, f"{scratch}/t")
    # A stopped job leaves data without a commit record; readers keep the committed run.
    df.limit(1).write.parquet(f"{scratch}/t/runs/99999999T000000000000-stopped")
    assert outputs.read_published(spark, f"{scratch}/t").count() == len(AWKWARD)


def test_csv_columns_bind_by_name(spark, scratch):
    path = f"{scratch}/reordered.csv"
    with open(path, "w") as fh:
        fh.write("nrx_count,extra,trx_count,specialty,region,hcp_name,hcp_id\n")
        fh.write('3,x,10,Cardiology,East,"Dr. A, B",HCP1\n')
    df = read_providers_csv(spark, path)
    row = df.first()
    assert df.columns[:6] == list(PROVIDER_SCHEMA.fieldNames()) and df.columns[6] == "extra"
    assert (row.hcp_id, row.hcp_name, row.trx_count, row.nrx_count) == ("HCP1", "Dr. A, B", 10, 3)


def test_missing_columns_and_files_fail(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA).drop("specialty")
    with pytest.raises(MissingColumnsError):
        scan_providers(df)
    with pytest.raises(MissingColumnsError):
        scan_raw_extract(df)
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/no_such_table.parquet").count()


def test_validation_report_and_blocking(spark):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA)
    rows = {r.column_name: r for r in validation_report(df).collect()}
    assert rows["region"].null_count == 1 and not rows["region"].blocking
    require_valid(df)
    with_null = df.withColumn("trx_count", F.when(F.col("hcp_id") == "HCP1000000001", None).otherwise(F.col("trx_count")))
    assert {r.column_name for r in validation_report(with_null).collect() if r.blocking} == {"trx_count"}
    with pytest.raises(InputValidationError):
        require_valid(with_null)
    missing = {r.column_name: r for r in validation_report(df.drop("hcp_name")).collect()}
    assert not missing["hcp_name"].present and missing["hcp_name"].null_count is None and missing["hcp_name"].blocking


def test_targeting_job_fails_before_writing(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA).withColumn("nrx_count", F.lit(None).cast("bigint"))
    with pytest.raises(InputValidationError):
        jobs.run_targeting(df, PLAN, f"{scratch}/job")
    assert not os.path.exists(f"{scratch}/job")
    no_region = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA).drop("region")
    with pytest.raises(InputValidationError):
        jobs.run_targeting(no_region, PLAN, f"{scratch}/job2")
    assert not os.path.exists(f"{scratch}/job2")


def test_targeting_job_reports_come_from_one_tiering(spark, scratch):
    df = spark.createDataFrame(AWKWARD, PROVIDER_SCHEMA)
    result = jobs.run_targeting(df, PLAN, f"{scratch}/job")
    export = jobs.read_export(spark, f"{scratch}/job")
    assert sorted(map(tuple, export.collect())) == sorted(map(tuple, result.export().collect()))
    assert sorted(map(tuple, export.collect()), key=str) == sorted(
        map(tuple, seg.segment_qcut(df, PLAN).collect()), key=str
    )
    kpis = outputs.read_published(spark, f"{scratch}/job", "kpis").first()
    assert kpis.total_hcps == len(AWKWARD)
    dist = {r.volume_tile: r.hcp_count for r in outputs.read_published(spark, f"{scratch}/job", "tier_distribution").collect()}
    tiles = [r.volume_tile for r in export.collect()]
    assert dist == {t: tiles.count(t) for t in (1, 2, 3)}


def test_export_files_are_in_rank_order(spark, scratch):
    df = spark.createDataFrame(AWKWARD * 3, PROVIDER_SCHEMA).repartition(3)
    outputs.publish(jobs.export_order(seg.segment_qcut(df, PLAN)), f"{scratch}/export", fmt="csv")
    run = outputs.latest_run(spark, f"{scratch}/export")
    ranks = []
    folder = run.table_path().replace("file:", "")
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                lines = fh.read().splitlines()[1:]
            ranks += [int(line.split(",")[-6]) for line in lines if line]
    assert ranks == sorted(ranks) and len(ranks) == 15


def test_command_line_lists_and_runs(spark, data_root, scratch, capsys):
    from tierplan.__main__ import available, main

    names = available()
    assert {"regional_workload", "targeting_job", "segment_qcut", "clean_providers_stream"} <= set(names)
    assert main(["--list"]) == 0
    assert main(["group_count", f"{data_root}/sf0.001", "--out", f"{scratch}/cli"]) == 0
    assert outputs.read_published(spark, f"{scratch}/cli", "group_count").count() > 0


def test_tier_report_outputs_agree_with_one_tiering(spark):
    from tierplan.operators import summaries as S

    df = spark.createDataFrame(AWKWARD * 4, PROVIDER_SCHEMA)
    report = jobs.tier_report(df, PLAN)
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    expect_regions = S.regional_workload(report.targets, PLAN, rounding="half_up")
    assert sorted(map(tuple, report.regions.collect()), key=key) == sorted(map(tuple, expect_regions.collect()), key=key)
    expect_specs = S.specialty_summary(report.targets, rounding="half_up")
    assert sorted(map(tuple, report.specialties.collect()), key=key) == sorted(map(tuple, expect_specs.collect()), key=key)
