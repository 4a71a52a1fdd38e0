"""Ranking and tiering the provider table, and views of the tiered list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_COLUMNS, SAMPLE_SEED, SAMPLE_SIZE, TOP_N
from tierplan.functions.rounding import ratio_half_even as half_even_ratio
from tierplan.functions.rounding import ratio_half_up as half_up_ratio
from tierplan.operators import quality, ranking
from tierplan.operators import segmentation as seg
from tierplan.operators.sampling import sample_fixed_n as draw_sample
from tierplan.sources.providers import validation_report
from tierplan.sources.tables import ProjectTables


def _inputs(spark: SparkSession, folder: str):
    t = ProjectTables(spark, folder)
    return t.providers(), t


def scan_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The provider table with its columns bound by name and typed."""
    return _inputs(spark, folder)[0]


def validate_input(spark: SparkSession, folder: str) -> DataFrame:
    """Per required column: present, null count and whether it blocks tiering."""
    t = ProjectTables(spark, folder)
    return validation_report(t.read("hcp_prescriptions"))


def segment_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked list in three equal-count tiers with labels, visits and half-up ratios."""
    providers, t = _inputs(spark, folder)
    return seg.segment_ntile(providers, t.tier_plan())


def segment_qcut(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked list in positional terciles with half-even ratios, in export column order."""
    providers, t = _inputs(spark, folder)
    return seg.segment_qcut(providers, t.tier_plan())


def ntile_tiers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Equal-count tiles over all providers by descending TRx."""
    providers, _ = _inputs(spark, folder)
    return ranking.assign_tiles(providers.select(*PROVIDER_COLUMNS), k, "ntile")


def decile_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count volume tiles."""
    return ntile_tiers(spark, folder, k=10)


def quantile_tiers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Positional quantile tiles, tile 1 holding the highest volume."""
    providers, _ = _inputs(spark, folder)
    return ranking.assign_tiles(providers.select(*PROVIDER_COLUMNS), k, "qcut")


def competition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Global TRx and NRx ranks, ties sharing the lowest rank."""
    providers, _ = _inputs(spark, folder)
    return seg.add_ranks(providers.select(*PROVIDER_COLUMNS))


def ordinal_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider numbered 1..n by ascending TRx, ties broken by id and the rest."""
    providers, _ = _inputs(spark, folder)
    return ranking.ordinal_position(providers.select(*PROVIDER_COLUMNS), "trx_position")


def tier_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's equal-count tile and its priority tier label."""
    providers, t = _inputs(spark, folder)
    tiled = seg.tiers_only(providers, t.tier_plan(), "ntile")
    return tiled.select("hcp_id", "trx_count", "volume_tile", "priority_tier")


def visit_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's equal-count tile and its monthly visit target."""
    providers, t = _inputs(spark, folder)
    tiled = seg.tiers_only(providers, t.tier_plan(), "ntile")
    return tiled.select("hcp_id", "trx_count", "volume_tile", "monthly_visit_target")


def ratio_half_up(spark: SparkSession, folder: str) -> DataFrame:
    """NRx / TRx to 3 places, half up in exact decimals."""
    providers, _ = _inputs(spark, folder)
    return providers.select("hcp_id", "trx_count", "nrx_count", half_up_ratio().alias("nrx_to_trx_ratio"))


def ratio_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """NRx / TRx to 3 places, ties to even in double precision."""
    providers, _ = _inputs(spark, folder)
    return providers.select("hcp_id", "trx_count", "nrx_count", half_even_ratio().alias("nrx_to_trx_ratio"))


def tier_within_specialty(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Equal-count tiers computed inside each specialty."""
    providers, t = _inputs(spark, folder)
    return seg.tier_within_specialty(providers.select(*PROVIDER_COLUMNS), t.tier_plan(), k=k)


def sort_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The equal-count tiered list with each row's place in TRx rank order."""
    providers, t = _inputs(spark, folder)
    offsets = ranking.value_offsets(providers, ["trx_count", "nrx_count"])
    targets = seg.segment(providers, t.tier_plan(), "ntile", offsets=offsets)
    return seg.sort_by_rank(targets, offsets=offsets)


def filter_tier(spark: SparkSession, folder: str, tiers=None) -> DataFrame:
    """Target-list rows of the chosen tiers (tier 1 by default), tiers kept as computed."""
    providers, t = _inputs(spark, folder)
    plan = t.tier_plan()
    tiers = [plan.label_of(1)] if tiers is None else tiers
    return seg.filter_tier(seg.segment_qcut(providers, plan), tiers)


def flag_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """One true-or-false flag per tier on every target-list row."""
    providers, t = _inputs(spark, folder)
    plan = t.tier_plan()
    targets = seg.tiers_only(providers, plan, "qcut")
    flagged = seg.flag_tiers(targets, plan)
    return flagged.select("hcp_id", "trx_count", "priority_tier", *[f"is_tier{x.tile}" for x in plan.tiers])


def top_priority(spark: SparkSession, folder: str, n: int = TOP_N) -> DataFrame:
    """The first n tier-1 providers of the target list in rank order."""
    providers, t = _inputs(spark, folder)
    return seg.top_priority(seg.tiers_only(providers, t.tier_plan(), "qcut"), n)


def sample_fixed_n(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) providers."""
    providers, _ = _inputs(spark, folder)
    return draw_sample(providers.select(*PROVIDER_COLUMNS), n, seed)


def repeated_provider_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Provider ids on more than one row, which the tiering counts separately."""
    providers, _ = _inputs(spark, folder)
    return quality.repeated_ids(providers)


def tier_method_diff(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Cross-tab of equal-count tiles against positional tercile tiles.

    Both tilings run over the same rows with one shared row id as the last tie-breaker,
    ascending for one and descending for the other, so copies of a row are paired best tile
    with best tile.
    """
    providers, _ = _inputs(spark, folder)
    base = providers.select(*PROVIDER_COLUMNS).withColumn("_tp_row", F.monotonically_increasing_id())
    offsets = ranking.value_offsets(base, ["trx_count"])
    both = ranking.assign_tiles(base, k, "ntile", offsets=offsets, tile_col="ntile_tile", rid="_tp_row")
    both = ranking.assign_tiles(
        both, k, "qcut", offsets=offsets, tile_col="qcut_tile", rid="_tp_row", rid_descending=True
    )
    return both.groupBy("ntile_tile", "qcut_tile").agg(
        F.count(F.lit(1)).alias("hcp_count"), F.sum("trx_count").alias("total_trx")
    )


def tier_stability(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """How many providers change their equal-count tile between two releases of the table."""
    t = ProjectTables(spark, folder)
    releases = (t.providers(), t.read("hcp_prescriptions_next").select(*PROVIDER_COLUMNS))
    for release in releases:
        seg.require_volumes(release)
    before, after = (
        ranking.assign_tiles(release, k, "ntile").groupBy("hcp_id").agg(F.min("volume_tile").alias(name))
        for release, name in zip(releases, ("before", "after"))
    )
    changes = before.join(after, "hcp_id").agg(
        F.count("*").alias("hcp_count"),
        F.count_if(F.col("after") < F.col("before")).alias("raised_count"),
        F.count_if(F.col("after") > F.col("before")).alias("lowered_count"),
    )
    changed = (F.col("raised_count") + F.col("lowered_count")).cast("double")
    return changes.withColumn("changed_share", F.when(F.col("hcp_count") > 0, changed / F.col("hcp_count")))
