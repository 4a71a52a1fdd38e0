"""Per-row expressions that turn release columns into provider columns.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierplan.config import FILL_FALLBACK_SHARE, NRX_SHARE_OF_FILLS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def provider_id(npi: Column | str = "Prscrbr_NPI") -> Column:
    """'HCP' followed by the provider number in plain decimal (13 characters for 10 digits)."""
    return F.concat(F.lit("HCP"), _col(npi).cast("bigint").cast("string"))


def display_name(
    first: Column | str = "Prscrbr_First_Name", last: Column | str = "Prscrbr_Last_Org_Name"
) -> Column:
    """'Dr. first last', a missing part read as empty text; nothing is trimmed or normalised.

    A missing first name therefore leaves two spaces after 'Dr.' and a missing last name a
    trailing space, exactly as the release had them.
    """
    return F.concat(
        F.lit("Dr. "),
        F.coalesce(_col(first), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(last), F.lit("")),
    )


def truncate_claims(claims: Column | str = "Tot_Clms") -> Column:
    """Claim count as a whole number, truncated toward zero (12.9 gives 12), never rounded."""
    return _col(claims).cast("double").cast("bigint")


def fills_used(
    fills: Column | str = "Tot_30day_Fills",
    trx: Column | str = "trx_count",
    fallback_share: float = FILL_FALLBACK_SHARE,
) -> Column:
    """30-day fills, or TRx times the fallback share when the release left them empty."""
    return F.coalesce(_col(fills), _col(trx).cast("double") * F.lit(fallback_share))


def nrx_estimate(fills: Column, share: float = NRX_SHARE_OF_FILLS) -> Column:
    """The share of the fills used, rounded to a whole number with exact halves to even."""
    return F.rint(fills * F.lit(share)).cast("bigint")


def clamp_nrx(estimate: Column, trx: Column | str = "trx_count") -> Column:
    """Cap the estimate at TRx - 1, then raise it to at least 1; the floor wins."""
    return F.greatest(F.least(estimate, _col(trx) - F.lit(1)), F.lit(1)).cast("bigint")
