"""Reusable steps: total rows, trends, leaderboards, grids, pivots and numbering."""

from hospark.operators.numbering import number_rows
from hospark.operators.shaping import (
    fill_grid,
    month_trend,
    pivot_wide,
    rank_top_k,
    trend_layout,
    with_totals,
)

__all__ = ["fill_grid", "month_trend", "number_rows", "pivot_wide", "rank_top_k", "trend_layout", "with_totals"]
