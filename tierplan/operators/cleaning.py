"""Cleaning a raw prescriber release into the six-column provider table.

Every rule works on one row at a time, so cleaning is a single scan with broadcast lookups and
no shuffle: filter to the kept provider types, drop rows without a claim count, build the id
and display name, map the state to a region, truncate claims to TRx and estimate NRx.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierplan.config import DEFAULT_REGION, EXTRACT_COLUMNS
from tierplan.functions.cleaning import (
    clamp_nrx,
    display_name,
    fills_used,
    nrx_estimate,
    provider_id,
    truncate_claims,
)
from tierplan.operators.lookups import keep_mapped_types, map_region, map_specialty


def drop_missing_claims(raw: DataFrame) -> DataFrame:
    """Drop rows without a claim count; nulls elsewhere keep the row, and 0 or fractions stay."""
    return raw.where(F.col("Tot_Clms").isNotNull())


def filter_specialties(raw: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """Keep rows whose provider type is one of the kept types, by exact match."""
    return keep_mapped_types(raw, specialty_map)


def with_nrx_columns(raw: DataFrame) -> DataFrame:
    """Add trx_count, fills_used, nrx_estimate and nrx_count to release rows."""
    trx = truncate_claims("Tot_Clms")
    return (
        raw.withColumn("trx_count", trx)
        .withColumn("fills_used", fills_used("Tot_30day_Fills", "trx_count"))
        .withColumn("nrx_estimate", nrx_estimate(F.col("fills_used")))
        .withColumn("nrx_count", clamp_nrx(F.col("nrx_estimate"), "trx_count"))
    )


def clean_release(
    raw: DataFrame,
    state_regions: DataFrame,
    specialty_map: DataFrame,
    default_region: str = DEFAULT_REGION,
) -> DataFrame:
    """The provider table: one row per kept release row, repeated rows included."""
    kept = map_specialty(drop_missing_claims(raw), specialty_map).where(F.col("specialty").isNotNull())
    mapped = map_region(kept, state_regions, default=default_region)
    return with_nrx_columns(mapped).select(
        provider_id("Prscrbr_NPI").alias("hcp_id"),
        display_name("Prscrbr_First_Name", "Prscrbr_Last_Org_Name").alias("hcp_name"),
        "region",
        "specialty",
        "trx_count",
        "nrx_count",
    )


def rejected_rows(raw: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """The release rows cleaning drops, with the rule that dropped each.

    'type_not_kept' (null or unlisted provider type) is checked before 'missing_claims'.
    """
    typed = map_specialty(raw, specialty_map, out_col="_tp_specialty")
    reason = F.when(F.col("_tp_specialty").isNull(), F.lit("type_not_kept")).when(
        F.col("Tot_Clms").isNull(), F.lit("missing_claims")
    )
    return (
        typed.withColumn("reject_reason", reason)
        .where(F.col("reject_reason").isNotNull())
        .select(*EXTRACT_COLUMNS, "reject_reason")
    )


def dropped_types(raw: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """Rows and claims per provider type that is not kept, null included.

    ``spelling_of`` is the kept type that a dropped one equals apart from spaces around it and
    the case of A to Z; of several, the first in byte order. The release is reduced to one row
    per type before spellings are compared, so a common type adds one row per task.
    """
    spelling = lambda c: F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)
    kept = specialty_map.select(F.col("provider_type").alias("_tp_type")).where("_tp_type IS NOT NULL")
    types = (
        raw.groupBy(F.col("Prscrbr_Type").alias("provider_type"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(truncate_claims("Tot_Clms")), F.lit(0)).cast("bigint").alias("total_claims"),
        )
        .join(F.broadcast(kept), F.col("provider_type") == F.col("_tp_type"), "left_anti")
    )
    spellings = kept.groupBy(spelling(F.col("_tp_type")).alias("_tp_key")).agg(F.min("_tp_type").alias("spelling_of"))
    return types.join(F.broadcast(spellings), spelling(F.col("provider_type")) == F.col("_tp_key"), "left").drop("_tp_key")


def cleaning_audit(raw: DataFrame, state_regions: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """One row counting what each cleaning rule did, in a single aggregation pass.

    input_rows = type_dropped + claims_dropped + output_rows.
    """
    typed = map_specialty(raw, specialty_map, out_col="_tp_specialty")
    lookup = F.broadcast(state_regions.select(F.col("state_code").alias("_tp_state")))
    flagged = typed.join(lookup, F.col("Prscrbr_State_Abrvtn") == F.col("_tp_state"), "left")
    rows = with_nrx_columns(flagged)
    kept_type = F.col("_tp_specialty").isNotNull()
    out = kept_type & F.col("Tot_Clms").isNotNull()
    capped_at = F.col("trx_count") - F.lit(1)
    return rows.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~kept_type).alias("type_dropped"),
        F.count_if(kept_type & F.col("Tot_Clms").isNull()).alias("claims_dropped"),
        F.count_if(out).alias("output_rows"),
        F.count_if(out & F.col("Tot_30day_Fills").isNull()).alias("imputed_fills"),
        F.count_if(out & (F.col("nrx_estimate") > capped_at)).alias("capped"),
        F.count_if(out & (F.least(F.col("nrx_estimate"), capped_at) < F.lit(1))).alias("floored"),
        F.count_if(out & F.col("_tp_state").isNull()).alias("default_region"),
    )


def default_region_states(raw: DataFrame, state_regions: DataFrame, specialty_map: DataFrame) -> DataFrame:
    """Raw state codes of kept rows that fall to the default region, with rows and TRx."""
    kept = map_specialty(drop_missing_claims(raw), specialty_map).where(F.col("specialty").isNotNull())
    lookup = F.broadcast(state_regions.select(F.col("state_code").alias("_tp_state")))
    unmatched = kept.join(lookup, F.col("Prscrbr_State_Abrvtn") == F.col("_tp_state"), "left_anti")
    return unmatched.groupBy(F.col("Prscrbr_State_Abrvtn").alias("state")).agg(
        F.count(F.lit(1)).alias("hcp_count"), F.sum(truncate_claims("Tot_Clms")).alias("total_trx")
    )
