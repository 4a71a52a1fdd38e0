"""Column names, schemas and the planning constants, each usable as a parameter default."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The six columns of the provider table, in their standard order.
PROVIDER_COLUMNS = ("hcp_id", "hcp_name", "region", "specialty", "trx_count", "nrx_count")
MEASURES = ("trx_count", "nrx_count")

PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("hcp_id", T.StringType()),
        T.StructField("hcp_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("trx_count", T.LongType()),
        T.StructField("nrx_count", T.LongType()),
    ]
)

# The seven release columns the cleaning job uses, with the types it reads them as.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("Prscrbr_NPI", T.LongType()),
        T.StructField("Prscrbr_Last_Org_Name", T.StringType()),
        T.StructField("Prscrbr_First_Name", T.StringType()),
        T.StructField("Prscrbr_State_Abrvtn", T.StringType()),
        T.StructField("Prscrbr_Type", T.StringType()),
        T.StructField("Tot_Clms", T.DoubleType()),
        T.StructField("Tot_30day_Fills", T.DoubleType()),
    ]
)
EXTRACT_COLUMNS = tuple(f.name for f in EXTRACT_SCHEMA.fields)

# Column order of the target export (the list the dashboard is built on).
EXPORT_COLUMNS = PROVIDER_COLUMNS + (
    "trx_rank",
    "nrx_rank",
    "volume_tile",
    "priority_tier",
    "monthly_visit_target",
    "nrx_to_trx_ratio",
)

# Column order of the equal-count tiered list (the SQL report).
NTILE_REPORT_COLUMNS = PROVIDER_COLUMNS + (
    "nrx_to_trx_ratio",
    "volume_tile",
    "priority_tier",
    "monthly_visit_target",
    "trx_rank",
    "nrx_rank",
)

# Tie-breakers applied after the volume, all ascending with nulls first, so every tiling and
# position is reproducible. Rows equal in all six columns are interchangeable.
TIE_BREAKERS = ("hcp_id", "nrx_count", "hcp_name", "region", "specialty")

# Visits one rep can make in a month.
REP_CAPACITY = 40

# Region given to any state code without a row in the state-to-region lookup, null included.
DEFAULT_REGION = "South"

# NRx estimate: missing 30-day fills fall back to this share of TRx ...
FILL_FALLBACK_SHARE = 0.3
# ... and the estimate is this share of the fills used.
NRX_SHARE_OF_FILLS = 0.22

# Fixed-size sample drawn by the sampled cleaning job.
SAMPLE_SIZE = 500
SAMPLE_SEED = 42

# Rows in the executive summary's top list.
TOP_N = 5

# Built-in lookups, used when no lookup table is supplied.
# States per sales region; every other code, and null, falls to DEFAULT_REGION.
DEFAULT_STATE_REGIONS = {
    "East": ("NY", "NJ", "PA", "CT", "MA", "RI", "VT", "NH", "ME"),
    "West": ("CA", "OR", "WA", "NV", "AZ", "UT", "CO", "ID", "MT", "WY"),
    "North": ("IL", "OH", "MI", "WI", "MN", "IN", "IA", "MO", "ND", "SD", "NE", "KS"),
    "South": ("TX", "FL", "GA", "NC", "SC", "VA", "TN", "AL", "MS", "LA", "AR", "OK", "KY", "WV"),
}
# Released provider types that are kept, and the specialty each becomes.
DEFAULT_SPECIALTY_MAP = {
    "Hematology-Oncology": "Oncology",
    "Cardiology": "Cardiology",
    "Neurology": "Neurology",
}


@dataclass(frozen=True)
class Tier:
    tile: int
    label: str
    monthly_visits: int


# Tier labels and monthly visit targets for tiles 1 to 3.
DEFAULT_TIERS = (
    Tier(1, "Tier 1 - High Priority", 4),
    Tier(2, "Tier 2 - Medium Priority", 2),
    Tier(3, "Tier 3 - Low Priority", 1),
)
