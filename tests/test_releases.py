"""Taking in new releases: published targets, stored tier cuts and the current provider table.

All providers here are invented for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierplan.config import PROVIDER_SCHEMA
from tierplan.functions.tiers import TierPlan
from tierplan.operators import ranking, releases
from tierplan.plans.jobs import publish_targets, read_export
from tierplan.plans.releases import replace_targets
from tierplan.plans.streams import current_providers_stream, regional_volume_stream
from tierplan.sources.providers import InputValidationError
from tierplan.streaming.current import current_providers, start_current_stream

PLAN = TierPlan()


def provider(i, trx, region="East", name=None):
    return (f"HCP{i}", name or f"Dr. A{i} B", region, "Cardiology", trx, 5)


def table(spark, rows):
    return spark.createDataFrame(rows, PROVIDER_SCHEMA)


OLD = [provider(i, 100 - i) for i in range(9)]


def test_replaced_targets_list_each_change(spark, scratch):
    publish_targets(table(spark, OLD), PLAN, scratch)
    # HCP8 rises to the top, HCP2 leaves the first tier, HCP7 is gone, HCP20 is new.
    new = [provider(i, 100 - i) for i in range(7)] + [provider(8, 500), provider(20, 1)]
    rows = {r.hcp_id: (r.change, r.old_visits, r.new_visits) for r in replace_targets(table(spark, new), PLAN, scratch).collect()}
    assert rows == {
        "HCP8": ("raised", 1, 4),
        "HCP2": ("lowered", 4, 2),
        "HCP5": ("lowered", 2, 1),
        "HCP7": ("dropped", 1, None),
        "HCP20": ("added", None, 1),
    }
    assert replace_targets(table(spark, new), PLAN, scratch).count() == 0


def test_first_release_adds_every_provider(spark, scratch):
    changes = replace_targets(table(spark, OLD + OLD[:1]), PLAN, f"{scratch}/new")
    assert {r.change for r in changes.collect()} == {"added"} and changes.count() == len(OLD)


def test_refused_release_leaves_the_export(spark, scratch):
    publish_targets(table(spark, OLD), PLAN, scratch)
    before = sorted(map(tuple, read_export(spark, scratch).collect()))
    bad = [table(spark, [*OLD, provider(30, None)]), table(spark, OLD).drop("region")]
    for release in bad:
        with pytest.raises(InputValidationError):
            replace_targets(release, PLAN, scratch)
    assert sorted(map(tuple, read_export(spark, scratch).collect())) == before


def cuts(spark, rows, k=3):
    tiled = ranking.assign_tiles(table(spark, rows), k, "ntile").groupBy("volume_tile")
    found = tiled.agg(F.count("*"), F.min("trx_count"), F.max("trx_count")).collect()
    return sorted(map(tuple, found))


def test_updated_cuts_equal_a_full_run(spark, scratch):
    rng = random.Random(3)
    old = [provider(i, rng.choice([0, 5, 5, 9, 40])) for i in range(60)]
    new = [provider(i, rng.choice([0, 5, 7, 90])) for i in range(40, 90)] + [provider(40, 5), provider(40, 5)]
    releases.start_cuts(table(spark, old), scratch)
    assert sorted(map(tuple, releases.stored_cuts(spark, scratch).collect())) == cuts(spark, old)
    expected = cuts(spark, old[:40] + new)
    for _ in range(2):  # the same release again changes nothing
        releases.update_cuts(table(spark, new), scratch)
        assert sorted(map(tuple, releases.stored_cuts(spark, scratch).collect())) == expected
    with pytest.raises(InputValidationError):
        releases.update_cuts(table(spark, [provider(1, None)]), scratch)
    assert sorted(map(tuple, releases.stored_cuts(spark, scratch).collect())) == expected


def test_cuts_of_few_rows_leave_tiles_empty(spark, scratch):
    releases.start_cuts(table(spark, OLD[:1]), scratch)
    assert [tuple(r) for r in releases.stored_cuts(spark, scratch).collect()] == [(1, 1, 100, 100), (2, 0, None, None), (3, 0, None, None)]
    releases.start_cuts(table(spark, []), scratch)
    assert [r.hcp_count for r in releases.stored_cuts(spark, scratch).collect()] == [0, 0, 0]


def test_volume_bridge_adds_up(spark):
    before = [provider(1, 10), provider(1, 5), provider(2, 7), provider(3, 4, None), provider(4, 8)]
    after = [provider(1, 20), provider(2, 9, "West"), provider(5, 3, None), provider(4, 1), provider(4, 2, "West")]
    rows = {r.region: tuple(r)[1:] for r in releases.volume_bridge(table(spark, before), table(spark, after)).collect()}
    #        before, new, moved in, changed, moved out, lost, after
    assert rows == {"East": (30, 0, 0, -2, 7, 0, 21), "West": (0, 0, 11, 0, 0, 0, 11), None: (4, 3, 0, 0, 0, 4, 3)}


def test_current_table_in_any_order_and_after_restarts(spark, scratch):
    old = [provider(i, i) for i in range(6)] + [provider(0, 0), provider(1, 99)]
    new = [provider(1, 50), provider(1, 50), provider(2, None), provider(9, 9)]
    expected = Counter([r for r in old if r[0] not in {"HCP1", "HCP2", "HCP9"}] + new)
    folders = [f"{scratch}/old", f"{scratch}/new"]
    # Newer rows of HCP1 come first; its older ones follow, after a restart.
    table(spark, new[:2]).write.parquet(f"{folders[1]}/a")
    table(spark, old[:1]).write.parquet(f"{folders[0]}/a")
    run = lambda: start_current_stream(spark, [f"{f}/*" for f in folders], f"{scratch}/out", max_files_per_trigger=1)
    run().awaitTermination()
    table(spark, old[1:]).repartition(3).write.parquet(f"{folders[0]}/b")
    table(spark, new[2:]).write.parquet(f"{folders[1]}/b")
    run().awaitTermination()
    run().awaitTermination()
    assert Counter(map(tuple, current_providers(spark, f"{scratch}/out").collect())) == expected


def test_streams_notice_a_replaced_release(spark, scratch):
    data = f"{scratch}/data"
    for rows in (OLD[:4], OLD):
        table(spark, rows).write.mode("overwrite").parquet(f"{data}/hcp_prescriptions.parquet")
        table(spark, rows[1:]).write.mode("overwrite").parquet(f"{data}/hcp_prescriptions_next.parquet")
        for _ in range(2):  # the second run goes on from the first
            assert regional_volume_stream(spark, data, f"{scratch}/a").first().hcp_count == len(rows)
            assert current_providers_stream(spark, data, f"{scratch}/b").count() == len(rows)
