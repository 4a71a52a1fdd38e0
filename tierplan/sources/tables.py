"""The project's input tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierplan.functions.tiers import TierPlan
from tierplan.sources.extract import scan_raw_extract
from tierplan.sources.providers import scan_providers


class ProjectTables:
    """Opens the tables of one data release, ``<folder>/<name>.parquet``.

    * ``prescriber_extract`` - the raw prescriber-level claims release.
    * ``hcp_prescriptions`` - the provider volume table the segmentation jobs read.
    * ``hcp_prescriptions_next`` - its following release, for jobs that compare or update.
    * ``state_regions``, ``specialty_map``, ``tier_plan`` - fixed lookups.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def extract(self) -> DataFrame:
        """The seven release columns the cleaning job uses, typed."""
        return scan_raw_extract(self.read("prescriber_extract"))

    def providers(self) -> DataFrame:
        """The provider table, columns bound by name and typed."""
        return scan_providers(self.read("hcp_prescriptions"))

    def next_providers(self) -> DataFrame:
        """The release that follows the provider table."""
        return scan_providers(self.read("hcp_prescriptions_next"))

    def state_regions(self) -> DataFrame:
        return self.read("state_regions").select("state_code", "region")

    def specialty_map(self) -> DataFrame:
        return self.read("specialty_map").select("provider_type", "specialty")

    def tier_plan(self) -> TierPlan:
        return TierPlan.from_table(self.read("tier_plan"))

    def stream_path(self, name: str) -> str:
        """A path for a streaming read of one table.

        A file stream needs a folder or a glob; a one-letter character class turns the table
        path into a glob that matches exactly that table, whether it is a file or a folder.
        """
        return f"{self.folder}/{name}.parque[t]"
