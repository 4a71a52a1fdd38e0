"""Cleaning the raw prescriber release: each step on its own, the audit, and the full job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import DEFAULT_REGION, PROVIDER_SCHEMA, SAMPLE_SEED, SAMPLE_SIZE
from tierplan.functions import cleaning as C
from tierplan.operators import cleaning as clean_ops
from tierplan.operators import lookups, quality
from tierplan.operators.sampling import sample_fixed_n
from tierplan.sources.outputs import RunWriter
from tierplan.sources.storage import output_folder
from tierplan.sources.tables import ProjectTables


def _release(spark: SparkSession, folder: str) -> tuple[ProjectTables, DataFrame]:
    t = ProjectTables(spark, folder)
    return t, t.extract()


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The provider table cleaned from the release (not written)."""
    t, raw = _release(spark, folder)
    return clean_ops.clean_release(raw, t.state_regions(), t.specialty_map())


def typed_providers(df: DataFrame) -> DataFrame:
    """Bind provider columns read back from text by name, with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROVIDER_SCHEMA.fields])


def scan_raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The seven release columns the cleaning job uses, bound by name and typed."""
    return _release(spark, folder)[1]


def map_region(spark: SparkSession, folder: str, default: str = DEFAULT_REGION) -> DataFrame:
    """Each release row's state code and its sales region, ``default`` for anything unlisted."""
    t, raw = _release(spark, folder)
    return lookups.map_region(raw, t.state_regions(), default=default).select("Prscrbr_NPI", "Prscrbr_State_Abrvtn", "region")


def map_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Each release row's provider type and its specialty, null for types outside the map."""
    t, raw = _release(spark, folder)
    return lookups.map_specialty(raw, t.specialty_map()).select("Prscrbr_NPI", "Prscrbr_Type", "specialty")


def cast_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The claim count truncated to whole TRx, for rows with a claim count."""
    raw = clean_ops.drop_missing_claims(_release(spark, folder)[1])
    return raw.select("Prscrbr_NPI", "Tot_Clms", C.truncate_claims("Tot_Clms").alias("trx_count"))


def build_id(spark: SparkSession, folder: str) -> DataFrame:
    """The provider id for every release row."""
    raw = _release(spark, folder)[1]
    return raw.select("Prscrbr_NPI", C.provider_id("Prscrbr_NPI").alias("hcp_id"))


def build_name(spark: SparkSession, folder: str) -> DataFrame:
    """The display name for every release row, text kept exactly as released."""
    raw = _release(spark, folder)[1]
    return raw.select(
        "Prscrbr_NPI",
        "Prscrbr_First_Name",
        "Prscrbr_Last_Org_Name",
        C.display_name("Prscrbr_First_Name", "Prscrbr_Last_Org_Name").alias("hcp_name"),
    )


def _nrx_steps(spark: SparkSession, folder: str) -> DataFrame:
    raw = clean_ops.drop_missing_claims(_release(spark, folder)[1])
    return clean_ops.with_nrx_columns(raw)


def impute_fills(spark: SparkSession, folder: str) -> DataFrame:
    """The fills used for the NRx estimate: released fills, else 0.3 x TRx."""
    return _nrx_steps(spark, folder).select("Prscrbr_NPI", "trx_count", "Tot_30day_Fills", "fills_used")


def estimate_nrx(spark: SparkSession, folder: str) -> DataFrame:
    """22% of the fills used, rounded with ties to even, before cap and floor."""
    return _nrx_steps(spark, folder).select("Prscrbr_NPI", "fills_used", "nrx_estimate")


def clamp_nrx(spark: SparkSession, folder: str) -> DataFrame:
    """The NRx estimate capped at TRx - 1 and floored at 1."""
    return _nrx_steps(spark, folder).select("Prscrbr_NPI", "trx_count", "nrx_estimate", "nrx_count")


def filter_specialties(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows of the kept provider types, exact match."""
    t, raw = _release(spark, folder)
    return clean_ops.filter_specialties(raw, t.specialty_map())


def drop_missing_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows that have a claim count."""
    return clean_ops.drop_missing_claims(_release(spark, folder)[1])


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row counting what each cleaning rule did to the release."""
    t, raw = _release(spark, folder)
    return clean_ops.cleaning_audit(raw, t.state_regions(), t.specialty_map())


def default_region_states(spark: SparkSession, folder: str) -> DataFrame:
    """Raw state codes that fall into the catch-all region, with providers and TRx."""
    t, raw = _release(spark, folder)
    return clean_ops.default_region_states(raw, t.state_regions(), t.specialty_map())


def clean_providers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the release, write the provider table as a new complete run, return it read back."""
    run = RunWriter(spark, output_folder(spark, folder, "clean_providers", out))
    run.write(cleaned(spark, folder), "providers")
    run.commit()
    return run.read("providers")


def clean_providers_sampled(
    spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, out: str | None = None
) -> DataFrame:
    """The cleaning job with its repeatable fixed-size sample, written and read back."""
    run = RunWriter(spark, output_folder(spark, folder, "clean_providers_sampled", out))
    run.write(sample_fixed_n(cleaned(spark, folder), n, seed), "providers")
    run.commit()
    return run.read("providers")


def rejected_extract_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the rows that cleaning drops, each with the reason, beside the cleaned table."""
    t, raw = _release(spark, folder)
    run = RunWriter(spark, out or f"{output_folder(spark, folder, 'clean_providers')}/rejected")
    run.write(clean_ops.rejected_rows(raw, t.specialty_map()), "rejected")
    run.commit()
    return run.read("rejected")


def sink_providers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cleaned provider table as headed CSV and return it read back by the header."""
    run = RunWriter(spark, output_folder(spark, folder, "sink_providers", out))
    run.write(cleaned(spark, folder), "providers", fmt="csv")
    run.commit()
    return typed_providers(run.read("providers"))


def dropped_provider_types(spark: SparkSession, folder: str) -> DataFrame:
    """The provider types cleaning leaves out, and which are another spelling of a kept type."""
    t, raw = _release(spark, folder)
    return clean_ops.dropped_types(raw, t.specialty_map())


def repeated_release_npis(spark: SparkSession, folder: str) -> DataFrame:
    """Provider numbers sent on more than one release row, which cleaning keeps as separate rows."""
    return quality.repeated_release_npis(_release(spark, folder)[1])
