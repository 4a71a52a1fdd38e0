"""Tier labels and visit targets for volume tiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierplan.config import DEFAULT_TIERS, Tier


@dataclass(frozen=True)
class TierPlan:
    """Labels and monthly visit targets per volume tile, tile 1 holding the highest volume.

    A tile without its own entry takes the last tier's label and target, as a SQL
    ``CASE ... ELSE`` over the tiers would.
    """

    tiers: tuple[Tier, ...] = DEFAULT_TIERS

    @property
    def k(self) -> int:
        return len(self.tiers)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(t.label for t in self.tiers)

    def label_of(self, tile: int) -> str:
        return self.tiers[tile - 1].label

    @classmethod
    def from_table(cls, table: DataFrame) -> "TierPlan":
        """Read a (volume_tile, priority_tier, monthly_visit_target) table.

        The table is configuration with one row per tile, so it has as many rows as there are
        tiles to cut.
        """
        rows = table.select("volume_tile", "priority_tier", "monthly_visit_target").collect()
        rows = sorted(rows, key=lambda r: (r.volume_tile is None, r.volume_tile or 0))
        if not rows:
            raise ValueError("the tier plan table is empty")
        tiles = [int(r.volume_tile) for r in rows]
        if tiles != list(range(1, len(rows) + 1)):
            raise ValueError(f"tier plan tiles must run 1..k without gaps, got {tiles}")
        return cls(tuple(Tier(int(r.volume_tile), r.priority_tier, int(r.monthly_visit_target)) for r in rows))

    def _case(self, tile: Column, values: list) -> Column:
        expr = None
        for tier, value in zip(self.tiers[:-1], values[:-1]):
            cond = tile == F.lit(tier.tile)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        last = F.lit(values[-1])
        return last if expr is None else expr.otherwise(last)

    def label(self, tile: Column | str = "volume_tile") -> Column:
        """Priority tier label for a tile."""
        tile = F.col(tile) if isinstance(tile, str) else tile
        return self._case(tile, [t.label for t in self.tiers])

    def visits(self, tile: Column | str = "volume_tile") -> Column:
        """Monthly visit target for a tile, as bigint."""
        tile = F.col(tile) if isinstance(tile, str) else tile
        return self._case(tile, [t.monthly_visits for t in self.tiers]).cast("bigint")
