"""Render forecast windows as SVG line charts using column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    concat,
    expr,
    format_string,
    lit,
    regexp_replace,
    size,
    transform,
)

from hourcast.functions.clock import add_hours
from hourcast.functions.numbers import finite_or_null
from hourcast.runtime import with_pushdown_barrier

_WIDTH, _HEIGHT = 560, 240

_SVG_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="-60 -40 640 320" font-family="sans-serif" font-size="12">
<rect x="-60" y="-40" width="100%%" height="100%%" fill="white"/>
<text y="-18" font-weight="bold">%s</text>
<path d="M0,0V{_HEIGHT}H{_WIDTH}" fill="none" stroke="#999"/>
<text x="-6" y="4" text-anchor="end">%.1f</text><text x="-6" y="{_HEIGHT}" text-anchor="end">%.1f</text>
<text y="{_HEIGHT + 20}">%s</text><text x="{_WIDTH}" y="{_HEIGHT + 20}" text-anchor="end">%s</text>
<text x="430" y="-18">actual</text><text x="510" y="-18">forecast</text>
<g fill="none" stroke-width="2">
<g stroke="#0072b2"><path d="M405,-22h20"/><path id="y" d="%s"/></g>
<g stroke="#d55e00" stroke-dasharray="6 3"><path d="M485,-22h20"/><path id="yhat" d="%s"/></g>
</g>
</svg>
"""


def with_chart(windows_df: DataFrame, title: Column) -> DataFrame:
    """Add an `svg` chart of each window's `y` and `yhat` for the hours after `cutoff`; missing values leave gaps."""
    value_columns = {
        "actual": transform(
            expr("slice(coalesce(y, array()), 1, size(yhat))"), finite_or_null
        ),
        "forecast": transform("yhat", finite_or_null),
    }
    all_values = concat("actual", "forecast")
    y_limits = {
        "low": coalesce(array_min(all_values), lit(0.0)),
        "high": coalesce(array_max(all_values), lit(0.0)),
    }
    x_labels = (add_hours("cutoff", step).cast("string") for step in (1, size("yhat")))
    chart = format_string(
        _SVG_TEMPLATE,
        _escape_xml(title),
        "high",
        "low",
        *x_labels,
        *map(_build_svg_path, value_columns),
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(windows_df, value_columns), y_limits
    ).select(*windows_df.columns, chart.alias("svg"))


def _build_svg_path(values: str) -> Column:
    x = f"{_WIDTH} * i / greatest(size(yhat) - 1, 1)"
    y = f"{_HEIGHT} * coalesce(try_divide(high - value, high - low), 0.5)"
    point = (
        f"format_string('%s%.1f,%.1f', nvl2(get({values}, i - 1), 'L', 'M'), {x}, {y})"
    )
    return expr(
        f"array_join(transform({values}, (value, i) -> IF(value IS NULL, NULL, {point})), '')"
    )


def _escape_xml(text: Column) -> Column:
    printable = regexp_replace(text, r"\p{Cntrl}", " ")
    return regexp_replace(regexp_replace(printable, "&", "&amp;"), "<", "&lt;")
