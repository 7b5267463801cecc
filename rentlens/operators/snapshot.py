"""Views of the multi-fetch indicator panel.

Every fetch of an extract repeats its full history, so the landed panel holds
many copies of each cell. These operators reduce it to what a user means by
"the data": the newest fetch of each series, the newest value of each cell,
the panel as known at a moment, and the history of revisions.

Scale: the panel is the largest table, and the reference city alone holds
about a tenth of it. Every reduction here is an aggregation that Spark
combines map-side (``max`` of a struct), so no single series or cell ever has
to be gathered into one task. Windows only run after that reduction, over one
row per (cell, fetch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentlens.functions.keys import null_safe_condition, null_safe_join
from rentlens.functions.parsing import (
    is_annual,
    is_number_text,
    is_quarter,
    newest_first_key,
    utc_midnight,
    utc_wall_clock,
    whole_days_between,
)

SERIES = ["indicator_id", "area", "sub_area"]
CELL = ["indicator_id", "area", "sub_area", "year", "quarter"]
PANEL_COLUMNS = ["fetch_id", "indicator_id", "area", "sub_area", "year", "quarter", "value", "fetched_at"]


#: Rows of the table that marks keys, such as those of the newest fetches, with 4,096 bits each: 75 MB at most.
MARK_ROWS = 1 << 17


def _place(keys: list[str]) -> tuple[Column, list[Column]]:
    """Where a key is marked: the row, and three of its bits."""
    key = F.xxhash64(*keys)
    bits = [F.shiftrightunsigned(key, by).bitwiseAND(4095).cast("int") for by in (0, 12, 24)]
    return F.pmod(F.shiftrightunsigned(key, 36), F.lit(MARK_ROWS)), bits


def _marks(marked: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of 64 words (``marks``) with the bits of all keys in ``marked`` set."""
    row, bits = _place(keys)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63))
    words = marked.select(row.alias("mark_row"), F.explode(F.array(*bits)).alias("bit")).groupBy(
        "mark_row", F.shiftright("bit", 6).alias("word")
    ).agg(F.bit_or(mask).alias("set"))
    of_row = words.groupBy("mark_row").agg(F.map_from_entries(F.collect_list(F.struct("word", "set"))).alias("words"))
    every = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0).cast("long")))
    return of_row.select("mark_row", every.alias("marks"))


def _marked(rows: DataFrame, marks: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with marked keys, and the few others whose bits are all set by chance."""
    row, bits = _place(keys)
    found = rows.join(F.broadcast(marks), row == F.col("mark_row"))
    for bit in bits:
        found = found.where(F.getbit(F.get("marks", F.shiftright(bit, 6)), bit.bitwiseAND(63)) == 1)
    return found.select(*rows.columns)


def latest_series_snapshot(rows: DataFrame, series: list[str] = SERIES) -> DataFrame:
    """All rows of each series' newest fetch, repeats kept, columns unchanged.

    Newest means greatest ``fetched_at``, ties to the larger ``fetch_id``.
    Rows of the same series from older fetches are dropped even when they
    carry cells the newest fetch lacks.

    Only the distinct (series, fetch) pairs are shuffled. The panel's rows stay
    where they are read: a bitmap of bounded size, sent to every task, tells which
    of them belong to a newest fetch, and the few older fetches that it takes for
    one by chance are left out by name.
    """
    keys = [*series, "fetch_id"]
    rows = rows.where(F.col("fetch_id").isNotNull() & F.col("indicator_id").isNotNull() & F.col("sub_area").isNotNull())
    fetches = rows.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    newest = F.max(newest_first_key()).over(Window.partitionBy(*series))
    fetches = fetches.select(*keys, (newest["fetch_id"] == F.col("fetch_id")).alias("is_newest"))
    marks = _marks(fetches.where("is_newest"), keys)
    mistaken = _marked(fetches.where("not is_newest"), marks, keys).select(*keys)
    return null_safe_join(_marked(rows, marks, keys), F.broadcast(mistaken), keys, "left_anti").select(*rows.columns)


def near_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """All ``rows`` of the given cells, and a few of others, told apart where they are read.

    A bitmap of bounded size finds them, so only these rows need to be shuffled for an exact
    join or a grouping by cell. Either every row of a cell comes out or none.
    """
    return _marked(rows, _marks(cells, CELL), CELL)


def newest_cells(rows: DataFrame, cell: list[str] = CELL) -> DataFrame:
    """One row per cell with the value, fetch_id and fetched_at of its newest fetch.

    Within the newest fetch, several values for one cell resolve to the
    greatest text, NULL lowest. Exact repeats collapse. The result does not
    depend on row order or partitioning.

    Rows are dealt by all but the last key before they are grouped. The cells of a
    year then lie side by side, which packs them well, and no task sorts all that it
    reads from the panel.
    """
    best = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            F.col("value").isNotNull().alias("has_value"),
            F.col("value"),
        )
    ).alias("_best")
    return rows.repartition(*cell[:-1]).groupBy(*cell).agg(best).select(
        *cell,
        F.col("_best.value").alias("value"),
        F.col("_best.fetch_id").alias("fetch_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
    )


def panel_as_of(rows: DataFrame, as_of) -> DataFrame:
    """The newest value of each cell among fetches made at or before ``as_of``."""
    return newest_cells(rows.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp")))


def cell_fetch_values(rows: DataFrame, cell: list[str] = CELL) -> DataFrame:
    """One row per (cell, fetch): the greatest value text of that fetch for the cell."""
    return rows.groupBy(*cell, "fetch_id", "fetched_at").agg(F.max("value").alias("value"))


def cell_revisions(rows: DataFrame) -> DataFrame:
    """Every change of a cell's value between successive fetches carrying it.

    NULL differs from any text. Rows are hash-partitioned by cell once; the
    per-(cell, fetch) aggregate and the window over a cell's fetches both
    reuse that partitioning, so the job shuffles the panel a single time.
    The window runs over one row per (cell, fetch), bounded by the number of
    fetches of one extract, never by the size of a geography.
    """
    per_fetch = cell_fetch_values(rows.repartition(*CELL))
    w = Window.partitionBy(*CELL).orderBy("fetched_at", "fetch_id")
    paired = per_fetch.select(
        *CELL,
        F.lag("fetch_id").over(w).alias("old_fetch_id"),
        F.col("fetch_id").alias("new_fetch_id"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
        F.col("fetched_at").alias("new_fetched_at"),
    )
    return paired.where(F.col("old_fetch_id").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))


def figure_reliability(rows: DataFrame) -> DataFrame:
    """How far figures published at each age still were from the latest ones, per indicator.

    A figure's age is the calendar year (UTC) it was fetched in less the year it is about. Every
    figure but a cell's newest is compared with that newest one. Cells without a readable year,
    value or quarter code don't count. The panel is shuffled and sorted once; rows that repeat a
    cell within a fetch follow its greatest value there and are passed over.
    """
    # The texts are judged before they are cast: a filter on cast columns would parse each of them twice.
    readable = rows.where((is_annual("quarter") | is_quarter("quarter")) & is_number_text("year") & is_number_text("value"))
    known = readable.select(
        "fetch_id",
        "fetched_at",
        *SERIES,
        F.substring_index(F.trim("year"), ".", 1).try_cast("int").alias("year"),
        "quarter",
        F.trim("value").try_cast("double").alias("value"),
    ).where(F.col("year").isNotNull())
    newest_first = Window.partitionBy(*CELL).orderBy(*(F.col(c).desc() for c in ("fetched_at", "fetch_id", "value")))
    fetch = F.struct("fetched_at", "fetch_id")
    older = known.repartition(*CELL[:-1]).select(
        "indicator_id",
        "year",
        "value",
        fetch.alias("fetch"),
        F.first("value").over(newest_first).alias("final"),
        F.lag(fetch).over(newest_first).alias("newer"),
    ).where(F.col("newer").isNotNull() & ~F.col("newer").eqNullSafe(F.col("fetch")))
    age = F.year(utc_wall_clock("fetch.fetched_at")) - F.col("year")
    revision = F.when(F.col("value") != 0, 100 * (F.col("final") / F.col("value") - 1))
    return older.groupBy("indicator_id", age.alias("age")).agg(
        F.count(F.lit(1)).alias("figures"),
        F.avg((F.col("value") != F.col("final")).cast("double")).alias("revised_share"),
        F.avg(revision).alias("mean_revision_pct"),
        F.avg(F.abs(revision)).alias("mean_abs_revision_pct"),
    )


def exact_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows repeated verbatim inside one fetch, with their copy counts."""
    return (
        rows.groupBy(*PANEL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def period_end(year: str = "year", quarter: str = "quarter"):
    """00:00 UTC on the first day after the cell's period.

    A year cell ends on 1 January of the next year, quarter q on the first
    day of the following quarter. Only 4-digit years and exact quarter codes
    have a period end.
    """
    y = F.col(year)
    q = F.col(quarter)
    valid = y.rlike(r"^[0-9]{4}\z") & q.isin("-1", "1", "2", "3", "4")
    yi = y.try_cast("int")
    qi = q.try_cast("int")
    end_year = F.when(qi == -1, yi + 1).when(qi == 4, yi + 1).otherwise(yi)
    end_month = F.when(qi == -1, F.lit(1)).when(qi == 4, F.lit(1)).otherwise(qi * 3 + 1)
    return F.when(valid, utc_midnight(end_year, end_month))


def late_published_cells(rows: DataFrame) -> DataFrame:
    """Cells first seen in a later fetch although their period had already ended
    before an earlier fetch of the same series.

    A cell is late when its series has a fetch at or after the period end and
    before the cell was first seen. ``first_seen`` is itself a fetch time of
    the series, so that holds exactly when the series' previous fetch before
    ``first_seen`` is at or after the period end. The previous fetch comes
    from a window over the distinct fetch times of each series (small), and
    cells meet it through an equi-join on (series, fetch time): no pairing of
    cells with fetches.
    """
    cells = (
        rows.select(*CELL, "fetched_at")
        .withColumn("period_end", period_end())
        .where(F.col("period_end").isNotNull())
        .groupBy(*CELL, "period_end")
        .agg(F.min("fetched_at").alias("first_seen"))
    )
    w = Window.partitionBy(*SERIES).orderBy("fetched_at")
    previous = (
        rows.select(*SERIES, "fetched_at")
        .distinct()
        .select(*SERIES, F.col("fetched_at").alias("first_seen"), F.lag("fetched_at").over(w).alias("previous_fetch"))
    )
    keys = [*SERIES, "first_seen"]
    joined = cells.join(previous, on=null_safe_condition(cells, previous, keys), how="inner").select(
        *[cells[k] for k in CELL], cells["period_end"], cells["first_seen"], previous["previous_fetch"]
    )
    return joined.where(F.col("previous_fetch") >= F.col("period_end")).select(
        *CELL,
        "period_end",
        "first_seen",
        whole_days_between("period_end", "first_seen").alias("delay_days"),
    )
