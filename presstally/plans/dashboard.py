"""Dashboard metrics that track progress toward the monthly revenue goal."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstally.functions.columns import as_double
from presstally.functions.money import format_money, safe_divide, total, sum_columns
from presstally.functions.periods import DAYS_PER_YEAR, year_progress
from presstally.operators.reshape import combine_metrics, union_reports
from presstally.plans.digital import compute_digital_totals
from presstally.settings import PrintYear, Settings

# Metric name -> (caption, decimal places or None if not monetary), in display order.
DASHBOARD_METRICS = {
    "goal_usd": ("Monthly goal", 0),
    "mrr_usd": ("Monthly run rate", 0),
    "gap_usd": ("Gap to the goal", 0),
    "print_ytd_usd": ("Print revenue this year", 0),
    "digital_ytd_usd": ("Store revenue this year", 0),
    "direct_ytd_usd": ("Direct revenue this year", 0),
    "ytd_usd": ("All revenue this year", 0),
    "annualized_usd": ("Annualized revenue", 0),
    "distinct_products": ("Store products ever sold", None),
    "net_units": ("Store units ever sold", None),
    "frontlist_count": ("Title-years of new print editions", None),
    "frontlist_monthly_usd": ("Their monthly revenue", 2),
    "trimmed_mean": ("Monthly revenue of a typical new title", 2),
    "titles_needed": ("New titles needed to reach the goal", None),
}
_CHANNEL_COLUMNS = ("print_ytd_usd", "digital_ytd_usd", "direct_ytd_usd")
# Metrics that default to 0 when a business has no matching sales.
_SUM_COLUMNS = (
    *_CHANNEL_COLUMNS,
    "ytd_usd",
    "distinct_products",
    "net_units",
    "frontlist_count",
    "frontlist_monthly_usd",
)


def labelled(year: int) -> Column:
    """Return a predicate for print or digital lines whose `report_year` is exactly `year`."""
    return F.col("report_year") == str(year)


def dated(year: int) -> Column:
    """Return a predicate for direct sales dated in `year`, including future dates."""
    return F.col("sale_date").between(date(year, 1, 1), date(year, 12, 31))


def filter_current_year(df: DataFrame, as_of: date) -> DataFrame:
    """Filter sales to the year of `as_of`, by `sale_date` if present, otherwise `report_year`."""
    return df.filter((dated if "sale_date" in df.columns else labelled)(as_of.year))


def print_ytd(
    revenue: DataFrame,
    as_of: date,
    print_year: PrintYear = "current",
    per: Sequence[str] = (),
) -> DataFrame:
    """Sum `compute_title_revenue` output into one row with `print_ytd_usd`, in whole dollars.

    `print_year` selects the `current` year or the `latest` period label. Use the latter when
    this year's report has not arrived yet.
    """
    if print_year == "latest":
        per_year = revenue.groupBy(*per, "report_year").agg(*sum_columns("usd"))
        year_revenue = per_year.groupBy(*per).agg(
            F.max_by("usd", "report_year").alias("usd")
        )
    else:
        year_revenue = filter_current_year(revenue, as_of)
    rounded_usd = F.bround(total("usd"), 0).cast("decimal(30,4)")
    return year_revenue.groupBy(*per).agg(rounded_usd.alias("print_ytd_usd"))


def ytd_revenue(
    revenue: DataFrame,
    converted: DataFrame,
    direct_sales: DataFrame,
    as_of: date,
    print_year: PrintYear = "current",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row with each channel's year-to-date revenue and their sum, `ytd_usd`.

    Includes the lifetime metrics from `compute_digital_totals`, computed in the same scan.
    """
    direct = filter_current_year(direct_sales, as_of).groupBy(*per)
    channel_totals = combine_metrics(
        print_ytd(revenue, as_of, print_year, per),
        compute_digital_totals(converted, per, digital_ytd_usd=labelled(as_of.year)),
        direct.agg(*sum_columns(direct_ytd_usd="usd_revenue")),
        per=per,
    )
    return channel_totals.fillna(0, _CHANNEL_COLUMNS).withColumn(
        "ytd_usd", F.expr(" + ".join(_CHANNEL_COLUMNS))
    )


def add_run_rate_gap(
    df: DataFrame, settings: Settings, fixed_mrr: float | None = None
) -> DataFrame:
    """Add `annualized_usd`, the monthly run rate `mrr_usd`, `goal_usd` and `gap_usd`.

    Without `fixed_mrr`, all but the goal are derived from `ytd_usd` and are null on 1 January.
    """
    if fixed_mrr is None:
        days = year_progress(settings.as_of).days_elapsed
        annualized = safe_divide(as_double("ytd_usd") * DAYS_PER_YEAR, F.lit(days))
        mrr = annualized / 12
    else:
        mrr = F.lit(float(fixed_mrr))
        annualized = mrr * 12
    goal = F.lit(float(settings.monthly_goal))
    return df.withColumns(
        {
            "annualized_usd": annualized,
            "mrr_usd": mrr,
            "goal_usd": goal,
            "gap_usd": goal - mrr,
        }
    )


def titles_needed() -> Column:
    """Return the number of typical new titles needed to close the gap, truncated toward zero."""
    return safe_divide("gap_usd", "trimmed_mean").cast("bigint")


def revenue_dashboard(
    ytd: DataFrame,
    frontlist_summary: DataFrame,
    settings: Settings,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build one row of `DASHBOARD_METRICS` from `ytd_revenue` and `frontlist_summary` output."""
    return (
        add_run_rate_gap(
            combine_metrics(ytd, frontlist_summary, per=per).fillna(0, _SUM_COLUMNS),
            settings,
        )
        .withColumn("titles_needed", titles_needed())
        .select(*per, *DASHBOARD_METRICS)
    )


def review_dashboard(metrics: DataFrame, settings: Settings, mrr: float) -> DataFrame:
    """Build a condensed dashboard at the fixed run rate `mrr`, with lifetime digital revenue.

    `metrics` is one row combining `print_ytd`, `compute_digital_totals` and `frontlist_summary`.
    """
    return add_run_rate_gap(metrics, settings, fixed_mrr=mrr).select(
        "gap_usd",
        "print_ytd_usd",
        "digital_usd",
        "distinct_asins",
        "net_units",
        "frontlist_count",
        "frontlist_monthly_usd",
        "trimmed_mean",
        titles_needed().alias("titles_needed"),
    )


def dashboard_text(dashboard: DataFrame) -> DataFrame:
    """Format a `revenue_dashboard` as one row of `position`, `figure` and `value` per metric."""
    metric_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(caption).alias("figure"),
            (
                F.col(name).cast("string")
                if decimals is None
                else format_money(name, decimals)
            ).alias("value"),
        )
        for position, (name, (caption, decimals)) in enumerate(
            DASHBOARD_METRICS.items(), start=1
        )
    ]
    return dashboard.select(F.inline(F.array(*metric_structs)))


def compute_account_run_rate(
    sales: DataFrame, converted: DataFrame, direct_sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute year-to-date revenue, run rate and gap for each account with sales in any year."""
    year = settings.as_of.year
    channels = {
        "print_usd": (sales, F.when(labelled(year), F.col("usd"))),
        "digital_usd": (converted, F.when(labelled(year), F.col("usd"))),
        "direct_usd": (direct_sales, F.when(dated(year), F.col("usd_revenue"))),
    }
    amounts = [
        df.select("account_id", usd.alias(name)) for name, (df, usd) in channels.items()
    ]
    per_account = (
        union_reports(*amounts)
        .groupBy("account_id")
        .agg(*sum_columns(*channels))
        .withColumn("ytd_usd", F.expr(" + ".join(channels)))
    )
    return add_run_rate_gap(per_account, settings).drop("annualized_usd", "goal_usd")
