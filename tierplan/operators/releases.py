"""Comparing two releases of the provider table, and keeping results up to date with new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tierplan.functions.tiers import TierPlan
from tierplan.operators.ranking import (
    CNT,
    DEFAULT_DISTINCT_LIMIT,
    VALUE,
    ntile_cuts,
    running_sums,
)
from tierplan.operators.segmentation import require_volumes
from tierplan.sources.outputs import RunWriter, latest_run


def side_by_side(before: DataFrame, after: DataFrame, key: str, measure: str) -> DataFrame:
    """Both tables' ``measure`` per ``key`` as <measure>_before and <measure>_after, 0 if absent.

    Null is a key like any other, which a full join on equality would not match.
    """
    zero = F.lit(0).cast("bigint")
    rows = before.select(key, F.col(measure).alias("b"), zero.alias("a")).unionAll(
        after.select(key, zero.alias("b"), F.col(measure).alias("a"))
    )
    return rows.groupBy(key).agg(F.sum("b").alias(f"{measure}_before"), F.sum("a").alias(f"{measure}_after"))


def tier_changes(before: DataFrame, after: DataFrame, plan: TierPlan) -> DataFrame:
    """Providers that are on one target list only, or in another tier than before.

    A provider on several rows of a list counts with its best tier. Both lists are aggregated
    together, so copies of a row are merged before the one shuffle by provider.
    """
    tile = F.col("volume_tile").cast("bigint")
    rows = before.select("hcp_id", tile.alias("old"), F.lit(None).cast("bigint").alias("new")).unionAll(
        after.select("hcp_id", F.lit(None).cast("bigint").alias("old"), tile.alias("new"))
    )
    tiles = rows.groupBy("hcp_id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(F.col("new") < F.col("old"), "raised")
        .when(F.col("new") > F.col("old"), "lowered")
    )
    of = lambda tile, value: F.when(F.col(tile).isNotNull(), value(tile))
    return tiles.withColumn("change", change).where("change IS NOT NULL").select(
        "hcp_id",
        "change",
        of("old", plan.label).alias("old_tier"),
        of("new", plan.label).alias("new_tier"),
        of("old", plan.visits).alias("old_visits"),
        of("new", plan.visits).alias("new_visits"),
    )


def volume_bridge(before: DataFrame, after: DataFrame, by: str = "region") -> DataFrame:
    """Split each region's volume change into what providers new, lost, moved or changed brought.

    Rows are summed per provider and region first. Whether a provider is in a release at all is
    then looked up among its few regions, and the rest is a sum per region.
    """
    volume = F.col("trx_count")
    none = F.lit(None).cast("bigint")
    rows = before.select("hcp_id", by, volume.alias("b"), none.alias("a")).unionAll(
        after.select("hcp_id", by, none.alias("b"), volume.alias("a"))
    )
    there = rows.groupBy("hcp_id", by).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    anywhere = Window.partitionBy("hcp_id")
    there = there.withColumn("was", F.count("b").over(anywhere) > 0).withColumn("is", F.count("a").over(anywhere) > 0)
    b, a, was, now = F.col("b"), F.col("a"), F.col("was"), F.col("is")
    total = lambda name, amount, when=None: F.coalesce(
        F.sum(amount if when is None else F.when(when, amount)), F.lit(0)
    ).cast("bigint").alias(name)
    return there.groupBy(by).agg(
        total("trx_before", b),
        total("trx_new", a, b.isNull() & ~was),
        total("trx_moved_in", a, b.isNull() & was),
        total("trx_changed", a - b),
        total("trx_moved_out", b, a.isNull() & now),
        total("trx_lost", b, a.isNull() & ~now),
        total("trx_after", a),
    )


# --- tier cuts that follow new releases ----------------------------------------------------
#
# Two tables are kept: ``volumes``, the rows of each provider by volume, and ``counts``, the rows
# by volume alone. A new release changes ``counts`` by its own rows and those that it replaces, and
# the cuts are read from ``counts``; no provider is ranked again.


def _volumes(release: DataFrame) -> DataFrame:
    return release.groupBy("hcp_id", "trx_count").agg(F.count(F.lit(1)).alias("copies"))


def _store(spark: SparkSession, out: str, volumes: DataFrame, counts) -> None:
    run = RunWriter(spark, out)
    run.write(volumes, "volumes")
    run.write(counts(run), "counts")
    run.commit()


def start_cuts(providers: DataFrame, out: str) -> None:
    """Store the volumes of a provider table, replacing what ``out`` held."""
    require_volumes(providers)
    by_volume = lambda run: run.read("volumes").groupBy("trx_count").agg(F.sum("copies").alias("copies"))
    _store(providers.sparkSession, out, _volumes(providers), by_volume)


def update_cuts(release: DataFrame, out: str) -> None:
    """Take in a release: its rows replace all stored rows of the same providers.

    Providers that it lacks keep theirs, and taking it in twice changes nothing. A release with a
    null volume is refused and the stored results stay as they were.
    """
    require_volumes(release)
    spark = release.sparkSession
    stored = latest_run(spark, out)
    new = _volumes(release).checkpoint(eager=True)
    old = stored.read(spark, "volumes")
    same = F.col("hcp_id").eqNullSafe(F.col("_tp_id"))
    ids = new.select(F.col("hcp_id").alias("_tp_id"))
    changes = new.select("trx_count", "copies").unionAll(
        old.join(ids, same, "left_semi").select("trx_count", (-F.col("copies")).alias("copies"))
    )
    counts = stored.read(spark, "counts").unionAll(changes).groupBy("trx_count").agg(F.sum("copies").alias("copies"))
    _store(spark, out, old.join(ids, same, "left_anti").unionAll(new), lambda run: counts.where("copies > 0"))


def stored_cuts(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """Rows and volume range of each equal-count tile, read from the stored counts.

    A tile is a range of places in the volume order, and each volume covers the places of its
    rows, so a tile holds the volumes that overlap with its range.
    """
    counts = latest_run(spark, out).read(spark, "counts").select(F.col("trx_count").alias(VALUE), F.col("copies").alias(CNT))
    whole = counts.agg(F.sum(CNT), F.count(F.lit(1))).first()
    n = whole[0] or 0
    one_task = whole[1] <= DEFAULT_DISTINCT_LIMIT
    placed = running_sums(counts, [], [F.col(VALUE).desc()], {"first": F.col(CNT)}, in_one_task=one_task)
    edges = [0, *ntile_cuts(n, k), n]
    inside = lambda i: F.least(F.col("first") + F.col(CNT), F.lit(edges[i + 1])) - F.greatest(F.col("first"), F.lit(edges[i]))
    tiles = []
    for i in range(k):
        value = F.when(inside(i) > 0, F.col(VALUE))
        rows = F.coalesce(F.sum(F.greatest(inside(i), F.lit(0))), F.lit(0)).cast("bigint")
        tiles.append(
            F.struct(
                F.lit(i + 1).cast("bigint").alias("volume_tile"),
                rows.alias("hcp_count"),
                F.min(value).alias("min_trx"),
                F.max(value).alias("max_trx"),
            )
        )
    return placed.agg(F.array(*tiles).alias("tiles")).select(F.inline("tiles"))
