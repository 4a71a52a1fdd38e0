"""End-to-end jobs: the segmentation job, the SQL report and the release-to-report runs.

Each job tiers once and reuses that result for every output: the tiered table is
checkpointed to the shared checkpoint folder, which fixes it and cuts the lineage, and every
report reads it from there. A job writes all its tables into one run folder and commits
them together (see :mod:`tierplan.sources.outputs`), so a rerun after a stop replaces them
whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import EXPORT_COLUMNS, PROVIDER_COLUMNS, TOP_N
from tierplan.functions.tiers import TierPlan
from tierplan.operators import cleaning as clean_ops
from tierplan.operators import segmentation as seg
from tierplan.operators import summaries as S
from tierplan.operators.ranking import value_offsets
from tierplan.sources.extract import read_raw_extract_csv
from tierplan.sources.outputs import PublishedRun, RunWriter, read_published
from tierplan.sources.providers import require_measures, require_no_nulls, scan_providers
from tierplan.sources.storage import ensure_checkpoint_dir, output_folder
from tierplan.sources.tables import ProjectTables

_EXPORT_TYPES = {
    "trx_count": "bigint",
    "nrx_count": "bigint",
    "trx_rank": "bigint",
    "nrx_rank": "bigint",
    "volume_tile": "bigint",
    "monthly_visit_target": "bigint",
    "nrx_to_trx_ratio": "double",
}


def export_order(targets: DataFrame) -> DataFrame:
    """The export's twelve columns, rows in rank order (a distributed range sort).

    A row id is the last sort key, so even a group of identical rows holding a large share
    of the table is split across range partitions. Pass a fixed table (a scan or a
    checkpoint), whose row ids are the same if a task is recomputed.
    """
    keyed = targets.withColumn("_tp_row", F.monotonically_increasing_id())
    return keyed.orderBy(
        F.col("trx_rank").asc_nulls_first(), F.col("hcp_id").asc_nulls_first(), F.col("_tp_row")
    ).select(*EXPORT_COLUMNS)


def typed_export(raw: DataFrame) -> DataFrame:
    """Export columns read back from text, bound by name and typed."""
    return raw.select(*[F.col(c).cast(_EXPORT_TYPES.get(c, "string")).alias(c) for c in EXPORT_COLUMNS])


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export of the newest committed run in ``folder``, typed."""
    return typed_export(read_published(spark, folder, "export"))


@dataclass
class TargetingResult:
    targets: DataFrame
    kpis: DataFrame
    tier_distribution: DataFrame
    top_priority: DataFrame
    regions: DataFrame
    specialties: DataFrame
    run: PublishedRun

    def export(self) -> DataFrame:
        """The written export read back, typed."""
        return typed_export(self.run.read(self.targets.sparkSession, "export"))


def run_targeting(providers: DataFrame, plan: TierPlan, out: str, top_n: int = TOP_N) -> TargetingResult:
    """Validate, tier once by positional terciles, write the export and every report.

    Fails before writing anything when a required column is missing or a measure is null.
    Presence is a schema check, and the search for nulls reads the two measures only. All tables are written into one run of ``out`` and committed together.
    """
    require_measures(providers)
    providers = scan_providers(providers)
    spark = providers.sparkSession
    ensure_checkpoint_dir(spark)
    offsets = value_offsets(providers, ["trx_count", "nrx_count"])
    targets = seg.segment(providers, plan, "qcut", offsets=offsets).checkpoint(eager=True)
    # Four reports share one small aggregate of the target list; only the top list reads rows.
    grain = S.pre_aggregate(targets).checkpoint(eager=True)
    reports = {
        "kpis": S.global_kpis(grain, weight="hcp_rows"),
        "tier_distribution": S.tier_distribution(grain, plan, weight="hcp_rows"),
        "top_priority": seg.top_priority(targets, top_n),
        "regions": S.regional_workload(grain, plan, rounding="half_even", tier_counts=False, weight="hcp_rows"),
        "specialties": S.specialty_summary(grain, rounding="half_even", weight="hcp_rows"),
    }
    run = RunWriter(spark, out)
    run.write(export_order(targets), "export", fmt="csv")
    for name, df in reports.items():
        run.write(df, name)
    return TargetingResult(targets=targets, run=run.commit(), **reports)


def targeting_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The segmentation job end to end; returns the written export read back."""
    t = ProjectTables(spark, folder)
    out = output_folder(spark, folder, "targeting_job", out)
    return run_targeting(t.read("hcp_prescriptions"), t.tier_plan(), out).export()


def publish_targets(providers: DataFrame, plan: TierPlan, out: str) -> PublishedRun:
    """Tier a provider table and publish its twelve-column CSV export in rank order.

    A table that lacks a column or holds a null measure is refused before anything is written,
    so readers of ``out`` keep the export they had.
    """
    require_measures(providers)
    ensure_checkpoint_dir(providers.sparkSession)
    targets = seg.segment_qcut(scan_providers(providers), plan).checkpoint(eager=True)
    run = RunWriter(providers.sparkSession, out)
    run.write(export_order(targets), "export", fmt="csv")
    return run.commit()


def sink_targets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the target list as the twelve-column CSV export in rank order; read it back."""
    t = ProjectTables(spark, folder)
    run = publish_targets(t.read("hcp_prescriptions"), t.tier_plan(), output_folder(spark, folder, "sink_targets", out))
    return typed_export(run.read(spark, "export"))


@dataclass
class TierReport:
    targets: DataFrame
    regions: DataFrame
    specialties: DataFrame


def tier_report(providers: DataFrame, plan: TierPlan) -> TierReport:
    """The tiered list, regional roll-up and specialty summary from a single tiering."""
    ensure_checkpoint_dir(providers.sparkSession)
    targets = seg.segment_ntile(providers, plan).checkpoint(eager=True)
    grain = S.pre_aggregate(targets).checkpoint(eager=True)
    return TierReport(
        targets=targets,
        regions=S.regional_workload(grain, plan, rounding="half_up", weight="hcp_rows"),
        specialties=S.specialty_summary(grain, rounding="half_up", weight="hcp_rows"),
    )


def sql_tier_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The three-statement report as one job; publishes the roll-ups, returns the list."""
    t = ProjectTables(spark, folder)
    report = tier_report(t.providers(), t.tier_plan())
    run = RunWriter(spark, output_folder(spark, folder, "sql_tier_report", out))
    run.write(report.regions, "regions")
    run.write(report.specialties, "specialties")
    run.commit()
    return report.targets


def _cleaned_table(t: ProjectTables, run: RunWriter) -> DataFrame:
    """Clean the release, write the provider table and continue from the written copy."""
    run.write(clean_ops.clean_release(t.extract(), t.state_regions(), t.specialty_map()), "providers")
    return run.read("providers").select(*PROVIDER_COLUMNS)


def extract_to_targets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From the raw release to the target export: clean, validate, tier, publish."""
    t = ProjectTables(spark, folder)
    run = RunWriter(spark, output_folder(spark, folder, "extract_to_targets", out))
    providers = _cleaned_table(t, run)
    offsets = value_offsets(providers, ["trx_count", "nrx_count"])
    require_no_nulls(offsets.nulls)
    targets = seg.segment(providers, t.tier_plan(), "qcut", offsets=offsets).checkpoint(eager=True)
    run.write(export_order(targets), "export", fmt="csv")
    run.commit()
    return typed_export(run.read("export"))


def extract_to_regional_reps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From the raw release to reps needed per region on equal-count tiers."""
    t = ProjectTables(spark, folder)
    plan = t.tier_plan()
    run = RunWriter(spark, output_folder(spark, folder, "extract_to_regional_reps", out))
    providers = _cleaned_table(t, run)
    run.commit()
    targets = seg.tiers_only(providers, plan, "ntile")
    return S.regional_workload(targets, plan, rounding="half_up")


def release_file_to_targets(
    spark: SparkSession,
    release: str,
    state_regions: DataFrame,
    specialty_map: DataFrame,
    plan: TierPlan,
    out: str,
) -> DataFrame:
    """From a headed comma-separated release file to the target export, by way of a provider file.

    ``release`` is a file or a folder of files. It is refused before anything is written when it
    is missing or lacks a column that cleaning uses. The provider file and the export form one
    run of ``out``. Returns the export read back.
    """
    raw = read_raw_extract_csv(spark, release)
    run = RunWriter(spark, out)
    run.write(clean_ops.clean_release(raw, state_regions, specialty_map), "providers", fmt="csv")
    providers = scan_providers(run.read("providers"))
    require_measures(providers)
    ensure_checkpoint_dir(spark)
    targets = seg.segment_qcut(providers, plan).checkpoint(eager=True)
    run.write(export_order(targets), "export", fmt="csv")
    run.commit()
    return typed_export(run.read("export"))
