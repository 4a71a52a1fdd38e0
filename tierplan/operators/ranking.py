"""Exact global ranks, positions and equal-count tiles without a single-task sort.

Written as SQL, every ranking in this project is a window with no ``PARTITION BY``
(``RANK() OVER (ORDER BY trx_count DESC)``, ``NTILE(3) OVER (...)``). Spark runs such a
window in one task over the whole table. This module gets the same answers with work that is
spread over the cluster and with shuffles that carry pre-aggregated rows:

1. **Value offsets.** Count rows per distinct measure value (a hash aggregation with map-side
   combine, so a value held by a third of all rows costs one partial row per task). A running
   sum over that table gives, for every value, the rows before it in the order (``before``)
   and the group size ``n``. The competition rank is ``before + 1``.
2. **Tile cuts.** An equal-count tiling of ``n`` rows is fixed by ``k - 1`` cut positions.
   Each cut falls inside one value group, found from the offsets table; that leaves at most
   ``k - 1`` (value, place-in-group) pairs, which become literals in a per-row expression. No
   join and no shuffle touch the provider rows.
3. **Straddling ties.** Only a value group that a cut splits needs the tie-breakers. Those
   rows alone get their exact place in the group from a range-partitioned sort whose last key
   is a unique row id, so even a group holding a third of the table is spread evenly over the
   range partitions. Per-partition block counts (at most partitions + groups rows) turn local
   row numbers into group positions.

Full positions (every row numbered 1..n) use step 3 on the whole table: a balanced distributed
sort, never a single task.

The offsets table has one row per distinct value. Measures here are whole-number counts, so it
is small; its size is checked before it is broadcast or summed in one task, and beyond
``distinct_limit`` the running sum is computed with the same range-partitioned block method.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tierplan.config import TIE_BREAKERS
from tierplan.sources.providers import InputValidationError, require_no_nulls
from tierplan.sources.storage import ensure_checkpoint_dir

# Distinct values (per group) summed in one task, and the largest offsets table broadcast.
DEFAULT_DISTINCT_LIMIT = 2_000_000
# Largest tie group numbered by a window in one task; larger groups use the range sort.
TIE_GROUP_LIMIT = 1_000_000

# Internal column names.
WHICH = "_tp_which"
VALUE = "_tp_value"
CNT = "_tp_cnt"
BEFORE = "_tp_before"
N = "_tp_n"
RID = "_tp_rid"
PID = "_tp_pid"
LOC = "_tp_loc"
J = "_tp_j"
_LOC_BITS = 33


@dataclass(frozen=True)
class OrderKey:
    """One sort key: descending keys put nulls last, ascending keys put nulls first."""

    column: str
    descending: bool = False

    def expr(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_first()


def ties(columns=TIE_BREAKERS) -> list[OrderKey]:
    return [OrderKey(c) for c in columns]


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Equi-join on ``keys`` treating null as equal to null, keeping the left key columns."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_tp_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_tp_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_tp_r_{k}" for k in keys])


def _range_sorted(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Range-partition and sort ``df`` on ``keys``; add each row's partition and local index.

    The keys must make rows unique (callers end them with a row id), so the range bounds split
    the data evenly whatever the duplicates. The local index comes from
    ``monotonically_increasing_id`` evaluated right after the sort, whose upper bits are the
    partition index and lower bits the row's place in the partition. The result is checkpointed to the shared
    checkpoint folder: both the block counts and the rows are then read from one fixed copy,
    which also survives executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    mid = "_tp_mid"
    # No fixed partition count: adaptive execution sizes the ranges by data volume, and
    # merging neighbouring ranges keeps partition order equal to key order.
    srt = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn(PID, F.shiftright(F.col(mid), _LOC_BITS))
        .withColumn(LOC, F.col(mid).bitwiseAND(F.lit((1 << _LOC_BITS) - 1)))
        .drop(mid)
    )
    return srt.checkpoint(eager=True)


def exact_positions(
    df: DataFrame,
    order: list[OrderKey],
    position_col: str,
    group_by=(),
    rid: str | None = None,
    rid_descending: bool = False,
    small_groups: bool = True,
) -> DataFrame:
    """Add the 1-based place of each row in ``order`` within its ``group_by`` group.

    With no group the place is global. Rows equal in every key are told apart by ``rid`` (a
    unique row id; one is made when not given), ascending unless ``rid_descending``. A made
    id comes from ``monotonically_increasing_id``, which is stable when ``df`` is a scan or
    a checkpoint (narrow steps on top are fine); pass such a table, or checkpoint first.
    ``small_groups`` says the number of groups is bounded (a handful of tie groups, or one),
    so the per-partition block table may be broadcast.
    """
    group_by = list(group_by)
    made_rid = rid is None
    if made_rid:
        df = df.withColumn(RID, F.monotonically_increasing_id())
        rid = RID
    rid_key = F.col(rid).desc() if rid_descending else F.col(rid).asc()
    keys = [F.col(g).asc_nulls_first() for g in group_by] + [k.expr() for k in order] + [rid_key]
    srt = _range_sorted(df, keys)
    blocks = srt.groupBy(PID, *group_by).agg(
        F.count(F.lit(1)).alias("_tp_bcnt"), F.min(LOC).alias("_tp_bmin")
    )
    earlier = Window.partitionBy(*group_by).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        PID,
        *group_by,
        "_tp_bmin",
        F.coalesce(F.sum("_tp_bcnt").over(earlier), F.lit(0)).alias("_tp_boff"),
    )
    out = join_null_safe(srt, blocks, [PID, *group_by], broadcast=small_groups)
    out = out.withColumn(
        position_col, (F.col("_tp_boff") + F.col(LOC) - F.col("_tp_bmin") + F.lit(1)).cast("bigint")
    )
    drop = [PID, LOC, "_tp_boff", "_tp_bmin"] + ([RID] if made_rid else [])
    return out.drop(*drop)


def positions_in_groups(
    df: DataFrame,
    order: list[OrderKey],
    position_col: str,
    group_by,
    largest_group: int,
    rid: str | None = None,
    rid_descending: bool = False,
    group_limit: int | None = None,
    small_groups: bool = True,
) -> DataFrame:
    """Place within each ``group_by`` group, choosing the method by the largest group's size.

    A group no larger than ``group_limit`` rows (``TIE_GROUP_LIMIT`` by default; a size
    already counted, not guessed) is numbered by a window partitioned by the group; larger
    groups go through the balanced range-partitioned sort of :func:`exact_positions`.
    """
    group_by = list(group_by)
    limit = TIE_GROUP_LIMIT if group_limit is None else group_limit
    if largest_group > limit:
        return exact_positions(
            df, order, position_col, group_by=group_by, rid=rid, rid_descending=rid_descending, small_groups=small_groups
        )
    keys = [k.expr() for k in order]
    if rid is not None:
        keys.append(F.col(rid).desc() if rid_descending else F.col(rid).asc())
    w = Window.partitionBy(*group_by).orderBy(*keys)
    return df.withColumn(position_col, F.row_number().over(w).cast("bigint"))


@dataclass
class ValueOffsets:
    """Distinct values of one or more measures, with row counts and descending offsets.

    ``table`` has columns (WHICH, *partition_by, VALUE, CNT, BEFORE, N): WHICH is the index
    of the measure, BEFORE the rows of the same measure and group with a greater value, N the
    rows in the group. The counts behind it are checkpointed, so later plans read that small
    written table instead of scanning the input again.
    """

    table: DataFrame
    measures: tuple[str, ...]
    partition_by: tuple[str, ...]
    max_distinct: int
    groups: int
    totals: dict  # measure index -> row count, filled for global offsets only
    largest: int = 0  # rows of the most common value in any group
    nulls: dict = None  # measure name -> rows where it is null, filled for global offsets only

    def of(self, measure: str) -> DataFrame:
        i = self.measures.index(measure)
        return self.table.where(F.col(WHICH) == F.lit(i)).drop(WHICH)

    def broadcastable(self, distinct_limit: int = DEFAULT_DISTINCT_LIMIT) -> bool:
        return self.max_distinct * max(self.groups, 1) <= distinct_limit


def value_offsets(
    df: DataFrame,
    measures,
    partition_by=(),
    distinct_limit: int = DEFAULT_DISTINCT_LIMIT,
) -> ValueOffsets:
    """Count rows per distinct value of each measure (one scan) and add descending offsets.

    The counts are written once with ``checkpoint`` (a small table: one row per distinct
    value); the running sums are defined over that copy and recomputed cheaply where used.
    """
    measures = tuple(measures)
    parts = list(partition_by)
    ensure_checkpoint_dir(df.sparkSession)
    stacked = df.select(
        *parts,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias(WHICH), F.col(m).cast("bigint").alias(VALUE))
                    for i, m in enumerate(measures)
                ]
            )
        ),
    )
    aggregated = stacked.groupBy(WHICH, *parts, VALUE).agg(F.count(F.lit(1)).alias(CNT))
    if parts:
        counts = aggregated.checkpoint(eager=True)
        s = (
            counts.groupBy(WHICH, *parts)
            .agg(F.count(F.lit(1)).alias("d"), F.max(CNT).alias("big"))
            .agg(F.max("d").alias("d"), F.count(F.lit(1)).alias("g"), F.max("big").alias("big"))
            .first()
        )
        max_distinct, groups, totals, largest, nulls = int(s.d or 0), int(s.g or 0), {}, int(s.big or 0), {}
    else:
        # Per-measure figures are observed while the counts are written: no extra pass.
        obs = Observation(f"value_counts_{uuid.uuid4().hex}")
        figures = []
        for i in range(len(measures)):
            mine = F.col(WHICH) == F.lit(i)
            figures += [
                F.count_if(mine).alias(f"d{i}"),
                F.coalesce(F.sum(F.when(mine, F.col(CNT))), F.lit(0)).alias(f"n{i}"),
                F.coalesce(F.max(F.when(mine, F.col(CNT))), F.lit(0)).alias(f"b{i}"),
                F.coalesce(F.sum(F.when(mine & F.col(VALUE).isNull(), F.col(CNT))), F.lit(0)).alias(f"z{i}"),
            ]
        counts = aggregated.observe(obs, *figures).checkpoint(eager=True)
        got = obs.get
        max_distinct = max(int(got[f"d{i}"]) for i in range(len(measures)))
        groups = len(measures)
        totals = {i: int(got[f"n{i}"]) for i in range(len(measures))}
        largest = max(int(got[f"b{i}"]) for i in range(len(measures)))
        nulls = {m: int(got[f"z{i}"]) for i, m in enumerate(measures)}
    grp = [WHICH, *parts]
    if max_distinct <= distinct_limit:
        earlier = Window.partitionBy(*grp).orderBy(F.col(VALUE).desc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        table = counts.select(
            *grp,
            VALUE,
            CNT,
            F.coalesce(F.sum(CNT).over(earlier), F.lit(0)).alias(BEFORE),
            F.sum(CNT).over(Window.partitionBy(*grp)).alias(N),
        )
    else:
        table = _offsets_by_blocks(counts, grp).checkpoint(eager=True)
    for i in range(len(measures)):
        totals.setdefault(i, 0)
    return ValueOffsets(table, measures, tuple(parts), max_distinct, groups, totals, largest=largest, nulls=nulls)


def running_sums(
    table: DataFrame, group_by, order: list[Column], sums: dict[str, Column], in_one_task: bool
) -> DataFrame:
    """Add, per group, the sums over the rows that come before each row in ``order``.

    ``in_one_task`` says that a group is small enough for a window. Otherwise the rows are range
    partitioned, so ``order`` must tell the rows of a group apart; sums per partition give each
    partition its start, and a window inside the partition the rest.
    """
    group_by = list(group_by)
    before = lambda *parts: Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if in_one_task:
        w = before(*group_by)
        return table.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name) for name, c in sums.items()])
    srt = _range_sorted(table, [F.col(g).asc_nulls_first() for g in group_by] + order)
    starts = {name: f"_tp_start_{i}" for i, name in enumerate(sums)}
    blocks = srt.groupBy(PID, *group_by).agg(*[F.sum(c).alias(starts[name]) for name, c in sums.items()])
    earlier = Window.partitionBy(*group_by).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        PID, *group_by, *[F.coalesce(F.sum(start).over(earlier), F.lit(0)).alias(start) for start in starts.values()]
    )
    w = before(PID, *group_by)
    return join_null_safe(srt, blocks, [PID, *group_by]).select(
        *table.columns,
        *[(F.col(starts[name]) + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(name) for name, c in sums.items()],
    )


def _offsets_by_blocks(counts: DataFrame, grp: list[str]) -> DataFrame:
    """Running row counts over a distinct-value table too large for one task."""
    totals = counts.groupBy(*grp).agg(F.sum(CNT).alias(N))
    running = running_sums(counts, grp, [F.col(VALUE).desc_nulls_last()], {BEFORE: F.col(CNT)}, in_one_task=False)
    return join_null_safe(running, totals, grp).select(*grp, VALUE, CNT, BEFORE, N)


def competition_rank(
    df: DataFrame,
    measure: str,
    rank_col: str,
    offsets: ValueOffsets | None = None,
    distinct_limit: int = DEFAULT_DISTINCT_LIMIT,
) -> DataFrame:
    """Add ``1 + the number of rows with a strictly greater value`` (ties share, gaps follow).

    Global and without tie-breaker, like SQL ``RANK() OVER (ORDER BY measure DESC)``.
    """
    if offsets is None or measure not in offsets.measures or offsets.partition_by:
        offsets = value_offsets(df, [measure], distinct_limit=distinct_limit)
    ranks = offsets.of(measure).select(
        F.col(VALUE).alias(measure), (F.col(BEFORE) + F.lit(1)).cast("bigint").alias(rank_col)
    )
    return join_null_safe(df, ranks, [measure], how="left", broadcast=offsets.broadcastable(distinct_limit))


# --- equal-count tiles -------------------------------------------------------------------


def ntile_cuts(n: int, k: int) -> list[int]:
    """Last position of tiles 1..k-1 when n rows are dealt out, spare rows to the top tiles."""
    q, r = divmod(n, k)
    return [t * q + min(t, r) for t in range(1, k)]


def qcut_cuts(n: int, k: int) -> list[int]:
    """Last ascending position of bins 1..k-1 for the positional quantile cut.

    Bin g holds the ascending positions r with floor((r - 1) * k / (n - 1)) = g - 1, so its
    last position is ceil(g * (n - 1) / k). With one row every cut is at 0.
    """
    if n <= 1:
        return [0] * (k - 1)
    return [-(-(g * (n - 1)) // k) for g in range(1, k)]


def _ntile_cuts_expr(n: str, k: int) -> list[Column]:
    """ntile_cuts as expressions of a group-size column, in exact integer arithmetic."""
    return [F.expr(f"{t} * ({n} div {k}) + least({t}, {n} % {k})") for t in range(1, k)]


def _qcut_cuts_expr(n: str, k: int) -> list[Column]:
    """qcut_cuts as expressions of a group-size column, in exact integer arithmetic."""
    return [F.expr(f"CASE WHEN {n} <= 1 THEN 0 ELSE ({g} * ({n} - 1) + {k - 1}) div {k} END") for g in range(1, k)]


@dataclass(frozen=True)
class _Cut:
    """A tiling cut as literals: rows after it are beyond ``value`` in the walk order, or equal
    to it with a place in the value group greater than ``within``."""

    always: bool = False
    never: bool = False
    value: int | None = None
    within: int = 0
    size: int = 0

    @property
    def straddles(self) -> bool:
        return not (self.always or self.never) and self.within < self.size


def _after(cut, m: Column, j: Column | None, ascending: bool) -> Column:
    if isinstance(cut, _Cut):
        if cut.always:
            return F.lit(True)
        if cut.never:
            return F.lit(False)
        beyond = m > F.lit(cut.value) if ascending else m < F.lit(cut.value)
        if cut.straddles and j is not None:
            beyond = beyond | ((m == F.lit(cut.value)) & (j > F.lit(cut.within)))
        return F.coalesce(beyond, F.lit(False))
    # column form: (position, n, value, within, size) columns of a per-group bounds row
    b, n, value, within, size = cut
    beyond = m > value if ascending else m < value
    if j is not None:
        beyond = beyond | ((m == value) & (within < size) & (j > within))
    return F.when(b <= F.lit(0), F.lit(True)).when(b >= n, F.lit(False)).otherwise(F.coalesce(beyond, F.lit(False)))


def _tile_from_afters(afters: list[Column], k: int, method: str) -> Column:
    passed = reduce(lambda a, b: a + b, [a.cast("bigint") for a in afters], F.lit(0).cast("bigint"))
    if method == "ntile":
        return (F.lit(1) + passed).cast("bigint")
    return (F.lit(k) - passed).cast("bigint")


def assign_tiles(
    df: DataFrame,
    k: int = 3,
    method: str = "ntile",
    measure: str = "trx_count",
    tie_breakers=TIE_BREAKERS,
    partition_by=(),
    tile_col: str = "volume_tile",
    offsets: ValueOffsets | None = None,
    rid: str | None = None,
    rid_descending: bool = False,
    distinct_limit: int = DEFAULT_DISTINCT_LIMIT,
) -> DataFrame:
    """Add ``tile_col``: equal-count tiles of the rows, tile 1 holding the highest volume.

    * ``method="ntile"``: walk rows by measure descending then the tie-breakers ascending and
      deal them into k tiles of consecutive rows, spare rows to the lowest-numbered tiles (SQL
      ``NTILE(k)`` with a full tie-break).
    * ``method="qcut"``: number rows 1..n by measure ascending then the tie-breakers
      ascending; position r falls in bin min(k, floor((r - 1) * k / (n - 1)) + 1) and the tile
      is k + 1 - bin, so among tied volumes the later row gets the better tile.

    Tiles are global unless ``partition_by`` names grouping columns (null is its own group).
    ``rid`` names a unique row id used as the last tie-breaker (descending when
    ``rid_descending``); one is made when needed and not given.
    """
    if method not in ("ntile", "qcut"):
        raise ValueError(f"unknown tiling method {method!r}")
    if k < 1:
        raise ValueError("k must be at least 1")
    if partition_by:
        return _assign_tiles_grouped(
            df, k, method, measure, tie_breakers, list(partition_by), tile_col, rid, rid_descending, distinct_limit
        )
    if offsets is None or measure not in offsets.measures or offsets.partition_by:
        offsets = value_offsets(df, [measure], distinct_limit=distinct_limit)
    return _assign_tiles_global(
        df, k, method, measure, tie_breakers, tile_col, offsets, rid, rid_descending, distinct_limit
    )


def _assign_tiles_global(
    df, k, method, measure, tie_breakers, tile_col, offsets, rid, rid_descending, distinct_limit
) -> DataFrame:
    n = offsets.totals[offsets.measures.index(measure)]
    if n == 0:
        return df.withColumn(tile_col, F.lit(None).cast("bigint"))
    ascending = method == "qcut"
    positions = qcut_cuts(n, k) if ascending else ntile_cuts(n, k)
    table = offsets.of(measure)
    # Walk order: descending offsets for ntile, ascending offsets for qcut.
    start = (F.col(N) - F.col(BEFORE) - F.col(CNT)) if ascending else F.col(BEFORE)
    inner = sorted({b for b in positions if 1 <= b < n})
    found = {}
    if inner:
        contains = reduce(
            lambda a, b: a | b, [(start < F.lit(b)) & (F.lit(b) <= start + F.col(CNT)) for b in inner]
        )
        for row in table.where(contains).select(VALUE, CNT, start.alias("_tp_start")).collect():
            for b in inner:
                if row["_tp_start"] < b <= row["_tp_start"] + row[CNT]:
                    found[b] = _Cut(value=row[VALUE], within=b - row["_tp_start"], size=row[CNT])
    cuts = []
    for b in positions:
        if b <= 0:
            cuts.append(_Cut(always=True))
        elif b >= n:
            cuts.append(_Cut(never=True))
        else:
            cuts.append(found[b])
    return _tiles_from_cuts(df, cuts, k, method, measure, tie_breakers, tile_col, rid, rid_descending)


def _tiles_from_cuts(
    df: DataFrame,
    cuts: list[_Cut],
    k: int,
    method: str,
    measure: str,
    tie_breakers=TIE_BREAKERS,
    tile_col: str = "volume_tile",
    rid: str | None = None,
    rid_descending: bool = False,
) -> DataFrame:
    """Add the tile that literal cuts give each row; only ties that a cut splits are sorted."""
    ascending = method == "qcut"
    m = F.col(measure)
    straddling = sorted({c.value for c in cuts if c.straddles})
    plain_tile = _tile_from_afters([_after(c, m, None, ascending) for c in cuts], k, method)
    if not straddling:
        return df.withColumn(tile_col, plain_tile)
    in_ties = m.isin(straddling)
    plain = df.where(~F.coalesce(in_ties, F.lit(False))).withColumn(tile_col, plain_tile)
    largest = max(c.size for c in cuts if c.straddles)
    tied = positions_in_groups(
        df.where(in_ties),
        ties(tie_breakers),
        J,
        group_by=[measure],
        largest_group=largest,
        rid=rid,
        rid_descending=rid_descending,
    )
    tied = tied.withColumn(
        tile_col, _tile_from_afters([_after(c, m, F.col(J), ascending) for c in cuts], k, method)
    ).drop(J)
    return plain.unionByName(tied)


def equal_volume_tiles(
    df: DataFrame,
    k: int = 3,
    measure: str = "trx_count",
    tile_col: str = "volume_tile",
    distinct_limit: int = DEFAULT_DISTINCT_LIMIT,
) -> DataFrame:
    """Add ``tile_col``: k tiles that each hold about the same volume, tile 1 the largest rows.

    Rows are walked by the measure descending, then the tie-breakers. A row whose predecessors
    hold the volume b of the total T gets tile min(k, floor(k * b / T) + 1), computed exactly; all
    rows get tile 1 when T is 0. The running volume is summed over distinct values, not rows, and
    gives k - 1 cuts as literals. A null or negative measure is an error.
    """
    offsets = value_offsets(df, [measure], distinct_limit=distinct_limit)
    volume = F.col(VALUE).cast("decimal(38,0)") * F.col(CNT)
    values = offsets.of(measure).select(VALUE, CNT)
    whole = values.agg(F.sum(volume).alias("total"), F.min(VALUE).alias("least")).first()
    require_no_nulls(offsets.nulls)
    if whole["least"] is not None and whole["least"] < 0:
        raise InputValidationError(f"the provider table cannot be tiered: {measure} has negative values")
    total = int(whole["total"] or 0)
    if total == 0 or k == 1:
        return df.withColumn(tile_col, F.lit(1).cast("bigint"))
    one_task = offsets.max_distinct <= distinct_limit
    running = running_sums(values, [], [F.col(VALUE).desc()], {BEFORE: volume}, in_one_task=one_task)
    # The last row of a value has this much volume before it; the cut is in the first value
    # whose last row is past it.
    last = F.col(BEFORE) + volume - F.col(VALUE)
    past = [last * k >= F.lit(t * total).cast("decimal(38,0)") for t in range(1, k)]
    row = running.agg(
        *[F.max(F.when(p, F.struct(VALUE, CNT, BEFORE))).alias(f"c{i}") for i, p in enumerate(past)]
    ).first()
    cuts = []
    for t, found in enumerate(row, start=1):
        if found is None:
            cuts.append(_Cut(never=True))
            continue
        missing = t * total - k * int(found[BEFORE])
        within = -(-missing // (k * found[VALUE])) if missing > 0 else 0
        # With no row of the value before the cut, the cut lies above the value and splits nothing.
        cuts.append(_Cut(value=found[VALUE], within=within, size=found[CNT]) if within else _Cut(value=found[VALUE] + 1))
    return _tiles_from_cuts(df, cuts, k, "ntile", measure, tile_col=tile_col)


def _assign_tiles_grouped(
    df, k, method, measure, tie_breakers, parts, tile_col, rid, rid_descending, distinct_limit
) -> DataFrame:
    """Tiles computed separately inside each group of ``parts``.

    Cut positions depend on each group's size, so the cut values form a small per-group
    bounds table (one row per group) that is joined to the rows on the group columns.
    """
    offsets = value_offsets(df, [measure], partition_by=parts, distinct_limit=distinct_limit)
    ascending = method == "qcut"
    t = offsets.of(measure)
    n = F.col(N)
    start = (n - F.col(BEFORE) - F.col(CNT)) if ascending else F.col(BEFORE)
    cut_pos = _qcut_cuts_expr(N, k) if ascending else _ntile_cuts_expr(N, k)
    aggs = [F.first(N).alias(N)]
    for i, b in enumerate(cut_pos):
        contains = (start < b) & (b <= start + F.col(CNT))
        aggs += [
            F.max(F.when(contains, F.col(VALUE))).alias(f"_tp_w{i}"),
            F.max(F.when(contains, b - start)).alias(f"_tp_in{i}"),
            F.max(F.when(contains, F.col(CNT))).alias(f"_tp_sz{i}"),
        ]
    bounds = t.groupBy(*parts).agg(*aggs)
    rows = join_null_safe(df, bounds, parts, how="left", broadcast=offsets.groups <= distinct_limit)
    gn = F.col(N)
    gcut = _qcut_cuts_expr(N, k) if ascending else _ntile_cuts_expr(N, k)
    m = F.col(measure)
    cuts = [(gcut[i], gn, F.col(f"_tp_w{i}"), F.col(f"_tp_in{i}"), F.col(f"_tp_sz{i}")) for i in range(k - 1)]
    needs = F.lit(False)
    for b, _, w, within, size in cuts:
        needs = needs | F.coalesce((m == w) & (within < size) & (b >= F.lit(1)) & (b < gn), F.lit(False))
    helper = [N] + [f"_tp_{p}{i}" for i in range(k - 1) for p in ("w", "in", "sz")]
    if k == 1:
        return rows.withColumn(tile_col, F.lit(1).cast("bigint")).drop(*helper)
    plain = rows.where(~needs).withColumn(
        tile_col, _tile_from_afters([_after(c, m, None, ascending) for c in cuts], k, method)
    )
    # No tie group is larger than the most common value of any group, already counted.
    tied = positions_in_groups(
        rows.where(needs),
        ties(tie_breakers),
        J,
        group_by=[*parts, measure],
        largest_group=offsets.largest,
        rid=rid,
        rid_descending=rid_descending,
        small_groups=offsets.groups <= distinct_limit,
    )
    tied = tied.withColumn(
        tile_col, _tile_from_afters([_after(c, m, F.col(J), ascending) for c in cuts], k, method)
    ).drop(J)
    return plain.unionByName(tied).drop(*helper)


def ordinal_position(
    df: DataFrame,
    position_col: str = "trx_position",
    measure: str = "trx_count",
    descending: bool = False,
    tie_breakers=TIE_BREAKERS,
    offsets: ValueOffsets | None = None,
    distinct_limit: int = DEFAULT_DISTINCT_LIMIT,
) -> DataFrame:
    """Number all rows 1..n by the measure, then the tie-breakers ascending, nulls first.

    A row's place is the rows before its value (from the offsets table) plus its place among
    rows of the same value. When no value holds more than ``TIE_GROUP_LIMIT`` rows, that
    inner place comes from a window partitioned by the value; otherwise every row goes
    through the balanced range-partitioned sort.
    """
    if offsets is None or measure not in offsets.measures or offsets.partition_by:
        offsets = value_offsets(df, [measure], distinct_limit=distinct_limit)
    order = [OrderKey(measure, descending)] + ties(tie_breakers)
    if offsets.largest > TIE_GROUP_LIMIT:
        return exact_positions(df, order, position_col)
    start = F.col(BEFORE) if descending else F.col(N) - F.col(BEFORE) - F.col(CNT)
    starts = offsets.of(measure).select(F.col(VALUE).alias(measure), start.alias("_tp_start"))
    rows = join_null_safe(df, starts, [measure], how="left", broadcast=offsets.broadcastable(distinct_limit))
    inner = positions_in_groups(rows, ties(tie_breakers), J, group_by=[measure], largest_group=offsets.largest)
    return inner.withColumn(position_col, (F.col("_tp_start") + F.col(J)).cast("bigint")).drop("_tp_start", J)
