"""Reshaping operators that work on already aggregated (small) results.

They never see fact rows: every report aggregates first and reshapes after,
so the inputs here are bounded by months x departments, doctors or suppliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospark.session import materialize


def with_totals(detail: DataFrame, by: Sequence[str], measures: Sequence[str],
                flag: str = "is_total") -> DataFrame:
    """Appends one total row per ``by`` group that sums the detail rows shown.

    Detail rows get ``flag`` false; total rows get ``flag`` true and null in every
    other key column. Distinct counts are summed as shown, so a registration may
    count twice in a total, exactly as a printed sheet's SUM would. An empty
    ``by`` gives one grand total.

    Each (already aggregated) detail row is emitted twice, once as itself and
    once as a contribution to its total, and the copies are aggregated in one
    pass, so the facts behind ``detail`` are read once.
    """
    by = list(by)
    measures = list(measures)
    types = dict(detail.dtypes)
    keys = [c for c in detail.columns if c not in measures and c != flag]
    doubled = detail.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
    grouped = [F.col(c) if c in by else F.when(~F.col(flag), F.col(c)).alias(c) for c in keys]
    out = doubled.groupBy(*grouped, flag).agg(*[F.sum(m).cast(types[m]).alias(m) for m in measures])
    return out.select(*detail.columns, flag) if flag not in detail.columns else out.select(*detail.columns)


def month_trend(values: DataFrame, entity: str, month: str = "month", value: str = "value",
                flag: str = "is_total") -> DataFrame:
    """Month-over-month trend in long form.

    ``values`` has one row per entity and month with a ``value`` (an aggregated
    result, bounded by entities x months). The months shown are those present in
    ``values``; every entity gets a row for each shown month (0 when absent),
    ``delta`` against the previous shown month (null for the first) and
    ``total`` over the period. One total row per shown month holds the sum over
    entities, a null delta and the grand total. A month with no rows at all is
    not shown, so a delta spans it. A null entity is a group of its own.
    """
    # The shown months reach every entity through a window over the whole
    # aggregated result (entities x months rows, a few thousand at most), so
    # the grid is an explode of that list: no join of unrelated rows and no
    # extra job to collect the months.
    shown = F.array_sort(F.collect_set(month).over(Window.partitionBy()))
    per_entity = values.withColumn("_months", shown).groupBy(entity).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(month), F.col(value).cast("double")))).alias("_by_month"),
        F.sum(value).cast("double").alias("total"),
        F.first("_months").alias("_months"))
    grid = (per_entity.select(entity, "total", "_by_month", F.explode("_months").alias(month))
            .withColumn(value, F.coalesce(F.element_at("_by_month", F.col(month)), F.lit(0.0))))
    # Each grid cell is emitted once as itself and once towards its month's
    # total row; every month's total row sums all entities' totals, which is
    # the grand total, since every entity has a cell in every shown month.
    doubled = grid.withColumn(flag, F.explode(F.array(F.lit(False), F.lit(True))))
    cells = doubled.groupBy(F.when(~F.col(flag), F.col(entity)).alias(entity), flag, month).agg(
        F.sum(value).alias(value), F.sum("total").alias("total"))
    w = Window.partitionBy(entity, flag).orderBy(month)
    delta = F.when(~F.col(flag), F.col(value) - F.lag(value).over(w)).cast("double")
    return (cells.select(entity, flag, month, value, delta.alias("delta"), "total")
            .orderBy(F.desc("total"), F.col(flag), F.asc_nulls_last(entity), month))


def rank_top_k(groups: DataFrame, order: Sequence[Column], k: int, rank: str = "rank",
               partition: Sequence[str] = ()) -> DataFrame:
    """Numbers the first ``k`` groups 1..k in ``order`` (per ``partition``).

    Without a partition this is a global top-k (Spark plans it as a
    TakeOrderedAndProject, so only k rows per task reach the final step). With
    a partition Spark applies a per-group limit before the shuffle's sort.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return groups.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
    top = groups.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def fill_grid(values: DataFrame, series: Sequence[str], axis: str, keys: Sequence[str],
              value: str, fill=None) -> DataFrame:
    """Completes a small long-form result to the full axis x key grid per series.

    For every ``series`` group, each ``axis`` value present in that series is
    combined with each ``keys`` value present in that series; missing cells
    get ``fill`` (None keeps the gap visible as null). Each key's cells become a
    map, materialised once; the series' axis values are aggregated from the maps
    and joined back, and the grid is an explode of that list. Series values are not null.
    """
    series, keys = list(series), list(keys)
    per_key = materialize(values.groupBy(*series, *keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(axis), F.col(value)))).alias("_cells")))
    axes = (per_key.select(*series, F.explode(F.map_keys("_cells")).alias("_axis")).groupBy(*series)
            .agg(F.array_sort(F.collect_set("_axis")).alias("_axes")))
    grid = (per_key.join(axes, series)
            .select(*series, *keys, "_cells", F.explode("_axes").alias(axis))
            .withColumn(value, F.try_element_at("_cells", F.col(axis))))
    if fill is not None:
        grid = grid.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))
    return grid.drop("_cells")


def pivot_wide(long: DataFrame, index: Sequence[str], column: str, value: str,
               values: Sequence | None = None, fill=0) -> DataFrame:
    """Crosstab of a small long-form result with missing cells as ``fill``.

    Pass ``values`` to avoid the extra job that finds the pivot columns.
    """
    g = long.groupBy(*index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    wide = p.agg(F.sum(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=[c for c in wide.columns if c not in index])
    return wide


def trend_layout(trend: DataFrame, entity: str, month: str = "month", flag: str = "is_total",
                 materialized: bool = False) -> DataFrame:
    """The printed layout of a long month-over-month trend: one row per entity
    (and the total row last), then per shown month its value and, from the
    second month on, the delta, then the period total.

    Columns are named 'yyyy-MM' and 'delta yyyy-MM'. The trend (entities x
    months) is materialised before its months are read, so the facts behind it
    are not computed twice; pass ``materialized=True`` when it already is.
    """
    trend = trend.withColumn("_m", F.date_format(month, "yyyy-MM"))
    if not materialized:
        trend = materialize(trend)
    months = sorted(r[0] for r in trend.select("_m").distinct().collect())
    wide = (trend.groupBy(entity, flag, "total").pivot("_m", months)
            .agg(F.sum("value").alias("value"), F.sum("delta").alias("delta"))
            .withColumnsRenamed({f"{m}_value": m for m in months} | {f"{m}_delta": f"delta {m}" for m in months}))
    ordered = [entity, flag]
    for i, m in enumerate(months):
        ordered.append(f"`{m}`")
        if i:
            ordered.append(f"`delta {m}`")
    return wide.select(*ordered, "total").orderBy(F.col(flag), F.desc("total"), F.asc_nulls_last(entity))
