"""Monthly store demand index, adjusted for titles entering and leaving the store."""

import json
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.operators.reshape import literal_rows
from presstally.plans.demand import aggregate_by_product_month
from presstally.storage import materialize

_RESULT_DDL = "month_start date, products bigint, units bigint, demand_index double"


def demand_index(digital_sales: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each month's count of `products` sold, `units` and `demand_index` (scaled to mean 1).

    A product's monthly units are modelled as its level times the month's index. Each iteration
    refits all levels and then all indexes (iterative proportional fitting).

    Products that sold in the same set of months are equivalent for the fit, so they are aggregated
    first. Each iteration scans those patterns once and collects only one value per calendar month
    to the driver.
    """
    product_months = materialize(
        aggregate_by_product_month(digital_sales, units="units_sold").filter(
            "units > 0"
        )
    )
    monthly_totals = sorted(
        product_months.groupBy("month_start")
        .agg(F.count("*"), F.sum("units"))
        .collect()
    )
    if not monthly_totals:
        return literal_rows(product_months.sparkSession, [], _RESULT_DDL)

    months_sql = _array_literal_sql(
        [month.isoformat() for month, _, _ in monthly_totals], "date"
    )
    position_sql = f"int(array_position({months_sql}, month_start) - 1)"
    patterns = materialize(
        product_months.groupBy("asin")
        .agg(
            F.expr(f"sort_array(collect_list({position_sql})) AS months"),
            *sum_columns("units"),
        )
        .groupBy("months")
        .agg(*sum_columns("units"))
    )
    indexes = [1.0] * len(monthly_totals)
    for _ in range(iterations):
        exposure_sql = f"aggregate(months, 0D, (sum, m) -> sum + {_array_literal_sql(indexes, 'double')}[m])"
        levels = dict(
            patterns.selectExpr("months", f"units / {exposure_sql} AS level")
            .selectExpr("explode(months) AS month", "level")
            .groupBy("month")
            .sum("level")
            .collect()
        )
        indexes = [
            units / levels[month] for month, (_, _, units) in enumerate(monthly_totals)
        ]

    mean_index = fmean(indexes)
    rows = [
        (*totals, index / mean_index) for totals, index in zip(monthly_totals, indexes)
    ]
    return literal_rows(product_months.sparkSession, rows, _RESULT_DDL)


def _array_literal_sql(values: list, element_type: str) -> str:
    """Return SQL for a constant array."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
