"""The streaming jobs end with the batch results and survive a restart."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tierplan.operators.cleaning import clean_release
from tierplan.operators.lookups import default_specialty_map, default_state_regions
from tierplan.streaming.cleaning import start_cleaning_stream
from tierplan.streaming.regional import latest_totals, regional_totals, start_regional_stream
from test_cleaning import release


def test_cleaning_stream_restart_neither_loses_nor_repeats(spark, scratch):
    raw = release(spark).unionByName(release(spark))
    src = f"{scratch}/source"
    raw.where(F.col("Prscrbr_NPI") <= 9000000004).write.parquet(f"{src}/part1")
    regions, specs = default_state_regions(spark), default_specialty_map(spark)
    start_cleaning_stream(spark, f"{src}/*", regions, specs, f"{scratch}/out").await_termination()
    raw.where(F.col("Prscrbr_NPI") > 9000000004).write.parquet(f"{src}/part2")
    start_cleaning_stream(spark, f"{src}/*", regions, specs, f"{scratch}/out").await_termination()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/out/providers").collect())
    expected = Counter(tuple(r) for r in clean_release(raw, regions, specs).collect())
    assert got == expected
    rejected = spark.read.parquet(f"{scratch}/out/rejected").count()
    assert rejected + sum(got.values()) == raw.count()


def test_regional_stream_counts_every_row_once(spark, scratch):
    from test_segmentation import FIXTURE, providers

    df = providers(spark, FIXTURE)
    src = f"{scratch}/source"
    df.limit(3).write.parquet(f"{src}/a")
    start_regional_stream(spark, f"{src}/*", f"{scratch}/out").awaitTermination()
    df.subtract(df.limit(3)).write.parquet(f"{src}/b")
    start_regional_stream(spark, f"{src}/*", f"{scratch}/out").awaitTermination()
    got = {tuple(r) for r in latest_totals(spark, f"{scratch}/out").collect()}
    assert got == {tuple(r) for r in regional_totals(df).collect()}
