"""Build the monthly exchange rate table from daily quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.parsing import finite_or_null
from presstally.functions.periods import month_sequence
from presstally.operators.reshape import union_reports
from presstally.plans.currency import unpivot_rates
from presstally.sources.schemas import RATE_CURRENCIES


def build_fx_table(quotes: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return the latest quotes as of each month's first day, with one column per currency."""
    return pivot_rates(fill_missing_rates(quotes, first_month, last_month))


def fill_missing_rates(
    quotes: DataFrame,
    first_month: date,
    last_month: date,
    stored_rates: DataFrame | None = None,
) -> DataFrame:
    """Return a `usd_rate` for every currency and month in the date range or in `stored_rates`.

    Stored rates take precedence because statements may depend on them. Gaps are forward-filled
    from the latest quote on or before that day, along with its `quote_date`. The `source` column
    is `stored`, `quote`, or `missing` if neither is available.
    """
    month_spine = (
        quotes.sparkSession.sql("SELECT true AS wanted")
        .withColumn("day", F.explode(month_sequence(first_month, last_month)))
        .withColumn("currency", F.explode(F.lit(list(RATE_CURRENCIES))))
    )
    daily_quotes = quotes.filter(
        F.col("currency").isin(*RATE_CURRENCIES) & F.isnotnull("quote_date")
    )
    daily_quotes = daily_quotes.select(
        F.col("quote_date").alias("day"),
        "currency",
        finite_or_null(F.col("usd_rate")).alias("quoted"),
    )
    events = union_reports(month_spine, daily_quotes).withColumn(
        "stored", F.lit(None).cast("double")
    )
    if stored_rates is not None:
        stored_exprs = (
            "rate_month AS day",
            "currency",
            "usd_rate AS stored",
            "true AS wanted",
        )
        events = union_reports(
            events, unpivot_rates(stored_rates).selectExpr(*stored_exprs)
        )

    # Grouping by day first limits each window partition to one row per calendar day.
    currency_window = Window.partitionBy("currency").orderBy("day")
    quote = F.when(F.isnotnull("quoted"), F.struct("day", "quoted"))
    return (
        events.groupBy("currency", "day")
        .agg(*[F.max(name).alias(name) for name in ("wanted", "quoted", "stored")])
        .withColumn("latest", F.last(quote, ignorenulls=True).over(currency_window))
        .filter("wanted")
        .selectExpr(
            "day AS rate_month",
            "currency",
            "coalesce(stored, latest.quoted) AS usd_rate",
            "CASE WHEN stored IS NOT NULL THEN 'stored' WHEN latest IS NOT NULL THEN 'quote'"
            " ELSE 'missing' END AS source",
            "if(stored IS NULL, latest.day, NULL) AS quote_date",
        )
    )


def pivot_rates(rates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Pivot `usd_rate` rows, unique by `rate_month` and `currency`, to the `fx_rates` schema."""
    currency_columns = [
        F.expr(f"max(usd_rate) FILTER (WHERE currency = '{code}') AS {code.lower()}")
        for code in RATE_CURRENCIES
    ]
    return rates.groupBy(*per, "rate_month").agg(*currency_columns)


def build_rates_from_files(rate_rows: DataFrame) -> DataFrame:
    """Build `fx_rates` from rate files, keeping the last rate received per month and currency."""
    latest_rate = F.max_by("usd_rate", F.struct("received_at", "file_path", "row_no"))
    return pivot_rates(
        rate_rows.filter("rate_month IS NOT NULL AND usd_rate IS NOT NULL")
        .groupBy("rate_month", "currency")
        .agg(latest_rate.alias("usd_rate"))
    )


def build_account_rates(rate_rows: DataFrame) -> DataFrame:
    """Build `fx_rates` per account, keeping the first rate per month and currency, even if null."""
    first_rate = F.min_by("usd_rate", F.struct("file_path", "row_no")).alias("usd_rate")
    dated_rates = rate_rows.filter("rate_month IS NOT NULL")
    deduplicated = dated_rates.groupBy("account_id", "rate_month", "currency").agg(
        first_rate
    )
    return pivot_rates(deduplicated, ["account_id"])
