"""Column expressions used by the cleaning and segmentation steps."""

from tierplan.functions.cleaning import (
    clamp_nrx,
    display_name,
    fills_used,
    nrx_estimate,
    provider_id,
    truncate_claims,
)
from tierplan.functions.rounding import (
    half_even,
    half_up_quotient,
    ratio_half_even,
    ratio_half_up,
    reps_half_even,
    reps_half_up,
)
from tierplan.functions.tiers import TierPlan

__all__ = [
    "TierPlan",
    "clamp_nrx",
    "display_name",
    "fills_used",
    "half_even",
    "half_up_quotient",
    "nrx_estimate",
    "provider_id",
    "ratio_half_even",
    "ratio_half_up",
    "reps_half_even",
    "reps_half_up",
    "truncate_claims",
]
