"""Author royalty calculations.

A print sale is attributed to the author of every catalog entry with its ISBN, and a digital sale to
the author of the first entry with its ASIN. Direct sales earn no royalty. `print_sales` comes from
`print_in_dollars`, and `digital_sales` from `convert_digital_to_usd`.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presstally.functions.money import (
    USD,
    round_cents,
    royalty_due,
    total,
    total_usd,
    sum_columns,
)
from presstally.functions.periods import parse_year
from presstally.operators.joins import fan_out_join, first_per_key, salted_join
from presstally.operators.reshape import union_reports, drop_null_rows
from presstally.plans.catalog import count_entries_per_isbn
from presstally.settings import Channels
from presstally.storage import materialize

AMOUNT_COLUMNS = ("print_usd", "digital_usd", "total_usd", "royalty_due")
# Pairs of (lifetime revenue threshold, royalty rate increase above that threshold).
ESCALATORS = ((5_000, 0.05), (25_000, 0.05))
MINIMUM_PAYOUT = 25


def filter_statement_year(lines: DataFrame, year: int) -> DataFrame:
    """Keep the lines whose period label contains `year`, so that `2020 (1)` counts toward 2020."""
    return lines.filter(_report_year_contains(year))


def roster(authors: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate authors by `author_id`, keeping the names from the first roster row."""
    return first_per_key(authors, "author_id", ["last_name", "full_name"], per=per)


def compute_product_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `lines` and `usd` by `keys`. `author_royalties` accepts this or the raw lines."""
    line_count = F.sum("lines") if "lines" in lines.columns else F.count("*")
    return lines.groupBy(*keys).agg(line_count.alias("lines"), total_usd(lines))


def compute_author_earnings(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    group_keys: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each channel's partial line counts and revenue by `author_id` and `group_keys`.

    Sales are pre-aggregated by product so that bestsellers do not skew the catalog join.
    """
    isbn_keys = [*per, "isbn_13"]
    asin_keys = [*per, "asin"]
    entry_counts = count_entries_per_isbn(catalog, [*per, "author_id"])
    print_totals = compute_product_totals(print_sales, [*isbn_keys, *group_keys]).join(
        entry_counts, isbn_keys
    )
    digital_totals = compute_product_totals(
        digital_sales, [*asin_keys, *group_keys]
    ).join(_build_asin_author_lookup(catalog, per), asin_keys)
    output_keys = [*per, "author_id", *group_keys]
    earnings = union_reports(
        print_totals.selectExpr(
            *output_keys, "lines * entries AS print_lines", "usd * entries AS print_usd"
        ),
        digital_totals.selectExpr(
            *output_keys, "lines AS digital_lines", "usd AS digital_usd"
        ),
    )
    return drop_null_rows(earnings, "author_id")


def aggregate_author_revenue(
    earnings: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum earnings by author and `group_keys` without rounding. A channel with no sales shows 0."""
    sums = sum_columns("print_lines", "digital_lines", "print_usd", "digital_usd")
    return earnings.groupBy("author_id", *group_keys).agg(*sums)


def compute_royalty_due(revenue: DataFrame, rate: float) -> DataFrame:
    """Round each channel's author revenue to cents, then add `total_usd` and `royalty_due`."""
    return (
        revenue.withColumns(
            {name: round_cents(name) for name in ("print_usd", "digital_usd")}
        )
        .withColumn("total_usd", F.expr("print_usd + digital_usd"))
        .withColumn("royalty_due", royalty_due("total_usd", rate))
    )


def filter_eligible_authors(
    revenue: DataFrame, required_channels: Channels = "both"
) -> DataFrame:
    """Filter `aggregate_author_revenue` output to rows with sales in `both` channels or `any`."""
    operator = {"both": "AND", "any": "OR"}[required_channels]
    return revenue.filter(f"print_lines > 0 {operator} digital_lines > 0")


def author_royalties(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    year: int,
    rate: float,
    required_channels: Channels = "both",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return names, line counts, revenue and `royalty_due` per eligible roster author in `year`."""
    print_sales, digital_sales = (
        filter_statement_year(lines, year) for lines in (print_sales, digital_sales)
    )
    revenue = aggregate_author_revenue(
        compute_author_earnings(print_sales, digital_sales, catalog, per=per), per
    )
    royalties = compute_royalty_due(
        filter_eligible_authors(revenue, required_channels), rate
    )
    return royalties.join(roster(authors, per), [*per, "author_id"])


def author_sales_lines(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    year: int,
    detail_columns: Sequence[str] = (),
    product_totals: Sequence[DataFrame | None] = (None, None),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the sales lines in `year` attributed to `authors`, with `author_id` and `channel`.

    `detail_columns` are extra columns of `authors` and must have one value per author. Authors are
    joined to the catalog rather than to the lines, so the lines pass through only one join.
    `product_totals` optionally supplies the year's print and digital `compute_product_totals`
    output, used to detect skewed join keys.
    """
    author_keys = [*per, "author_id"]
    author_details = authors.select(*author_keys, *detail_columns).distinct()

    def attribute_sales(
        lines: DataFrame,
        entries: DataFrame,
        join_key: str,
        units_column: str,
        key_counts,
    ):
        year_lines = filter_statement_year(lines, year).select(
            *per,
            join_key,
            "report_year",
            "title",
            "currency",
            F.col(units_column).alias("units"),
            "usd",
        )
        author_entries = salted_join(
            drop_null_rows(entries, join_key), author_details, author_keys, "inner"
        )
        return fan_out_join(
            year_lines,
            materialize(author_entries),
            [*per, join_key],
            "inner",
            key_counts,
        )

    isbn_lookup = catalog.selectExpr(*author_keys, "isbn_13", "product_id AS product")
    asin_lookup = _build_asin_author_lookup(catalog, per).withColumn(
        "product", F.col("asin")
    )
    print_lines = attribute_sales(
        print_sales, isbn_lookup, "isbn_13", "net_quantity", product_totals[0]
    )
    digital_lines = attribute_sales(
        digital_sales, asin_lookup, "asin", "net_units_sold", product_totals[1]
    )
    all_lines = union_reports(
        print_lines.withColumn("channel", F.lit("print")),
        digital_lines.withColumn("channel", F.lit("digital")),
    )
    line_columns = (
        "channel",
        "report_year",
        "title",
        "product",
        "currency",
        "units",
        "usd",
    )
    return all_lines.select(*author_keys, *line_columns, *detail_columns)


def compute_royalty_history(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    years: Sequence[int],
    rate: float,
) -> DataFrame:
    """Compute royalties per roster author and `statement_year`, with the active `channels`."""
    matching_years = F.array(
        *[F.when(_report_year_contains(year), year) for year in years]
    )
    earnings = (
        compute_author_earnings(print_sales, digital_sales, catalog, ["report_year"])
        .withColumn("statement_year", F.explode(matching_years))
        .filter("statement_year IS NOT NULL")
    )
    return (
        compute_royalty_due(
            aggregate_author_revenue(earnings, ["statement_year"]), rate
        )
        .join(roster(authors), "author_id", "left_semi")
        .selectExpr(
            "author_id",
            "statement_year",
            "CASE 0 WHEN print_lines THEN 'digital' WHEN digital_lines THEN 'print'"
            " ELSE 'both' END AS channels",
            "print_usd",
            "digital_usd",
            "royalty_due",
        )
    )


def compute_late_adjustments(
    print_sales: DataFrame,
    digital_sales: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    year: int,
    rate: float,
    issued_on: date,
) -> DataFrame:
    """Return authors whose `year` royalty was changed by reports received since `issued_on`."""
    is_on_time = F.col("received_at") < F.lit(issued_on).cast("timestamp_ntz")
    print_sales, digital_sales = (
        filter_statement_year(lines, year).withColumn("on_time", is_on_time)
        for lines in (print_sales, digital_sales)
    )
    earnings = compute_author_earnings(
        print_sales, digital_sales, catalog, ["on_time"]
    ).withColumn(
        "basis",
        F.expr("explode(if(on_time, array('issued', 'final'), array('final')))"),
    )
    due_columns = [
        total("royalty_due", where=F.col("basis") == basis).alias(f"{basis}_due")
        for basis in ("issued", "final")
    ]
    return (
        compute_royalty_due(
            filter_eligible_authors(aggregate_author_revenue(earnings, ["basis"])), rate
        )
        .groupBy("author_id")
        .agg(*due_columns)
        .withColumn("adjustment", F.expr("final_due - issued_due"))
        .filter("adjustment <> 0")
        .join(roster(authors), "author_id", "left_semi")
    )


def compute_yearly_revenue(
    print_sales: DataFrame, digital_sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum `lines` and unrounded `usd` across both channels by author and period label."""
    earnings = compute_author_earnings(
        print_sales, digital_sales, catalog, ["report_year"]
    )
    return aggregate_author_revenue(
        drop_null_rows(earnings, "report_year"), ["report_year"]
    ).selectExpr(
        "author_id",
        "report_year",
        "print_lines + digital_lines AS lines",
        "print_usd + digital_usd AS usd",
    )


def compute_escalated_royalties(
    yearly_revenue: DataFrame,
    rate: float,
    escalators: Sequence[tuple[float, float]] = ESCALATORS,
) -> DataFrame:
    """Compute unrounded royalties on `yearly_revenue` at rates tiered by `lifetime_usd`.

    Each year's royalty is the change in the cumulative royalty, so a loss is charged back at the
    rates at which it was earned.
    """

    def decimal_lit(number: float) -> Column:
        return F.lit(Decimal(str(number)))

    def tiered_royalty(revenue: Column) -> Column:
        tier_amounts = (
            F.greatest(revenue - decimal_lit(threshold), F.lit(0))
            * decimal_lit(rate_increase)
            for threshold, rate_increase in escalators
        )
        return sum(tier_amounts, revenue * decimal_lit(rate))

    lifetime_usd = F.col("lifetime_usd")
    cumulative_window = Window.partitionBy("author_id").orderBy("report_year")
    return (
        _filter_calendar_years(yearly_revenue)
        .select(
            "author_id",
            "report_year",
            "usd",
            F.sum("usd").over(cumulative_window).alias("lifetime_usd"),
        )
        .withColumn(
            "royalty_due",
            tiered_royalty(lifetime_usd) - tiered_royalty(lifetime_usd - F.col("usd")),
        )
    )


def carry_forward_balances(
    yearly_revenue: DataFrame, rate: float, min_payout: int = MINIMUM_PAYOUT
) -> DataFrame:
    """Compute yearly payouts, carrying forward balances below `min_payout`, including losses.

    Each balance depends on whether the previous one was paid, which a window function cannot
    express. Instead, each author's rows (at most one per calendar year) are reduced as an array.
    """

    def closing_balance(opening_balance: Column, year_record: Column) -> Column:
        balance = (opening_balance + year_record.earned).cast(USD)
        return F.when(balance < min_payout, balance).otherwise(0)

    year_record = F.struct("report_year", royalty_due("usd", rate).alias("earned"))
    prior_years = F.slice("years", 1, F.col("position"))
    return (
        _filter_calendar_years(yearly_revenue)
        .groupBy("author_id")
        .agg(F.sort_array(F.collect_list(year_record)).alias("years"))
        .selectExpr("*", "posexplode(years) AS (position, year)")
        .withColumn(
            "carried_in", F.aggregate(prior_years, F.lit(0).cast(USD), closing_balance)
        )
        .withColumn("carried_out", closing_balance(F.col("carried_in"), F.col("year")))
        .selectExpr(
            "author_id",
            "year.*",
            "carried_in",
            "carried_in + year.earned - carried_out AS payable",
            "carried_out",
        )
    )


def compute_unattributed_revenue(
    digital_sales: DataFrame, catalog: DataFrame, authors: DataFrame
) -> DataFrame:
    """Aggregate digital sales by year and `outcome`: `attributed`, or why no author matched."""
    roster_ids = authors.selectExpr("author_id", "true AS rostered").distinct()
    asin_outcomes = salted_join(
        _build_asin_author_lookup(catalog), roster_ids, ["author_id"]
    ).selectExpr(
        "asin",
        "CASE WHEN author_id IS NULL THEN 'no_author' WHEN rostered THEN 'attributed'"
        " ELSE 'not_rostered' END AS outcome",
    )
    outcome = F.expr("coalesce(outcome, if(asin IS NULL, 'no_asin', 'uncatalogued'))")
    return (
        digital_sales.groupBy("asin", "report_year")
        .agg(F.count("*").alias("lines"), total_usd(digital_sales))
        .join(asin_outcomes, "asin", "left")
        .groupBy("report_year", outcome.alias("outcome"))
        .agg(*sum_columns("lines", "usd"))
    )


def _report_year_contains(year: int) -> Column:
    return F.col("report_year").contains(str(year))


def statement_changes(old_royalties: DataFrame, new_royalties: DataFrame) -> DataFrame:
    """Compare line counts and amounts due per author between two `author_royalties` results.

    `action` is `issued`, `withdrawn`, `reissued` (a line count or amount differs) or `unchanged`.
    `adjustment` is the change in royalty due. A missing statement has zero lines and nothing due.
    """
    statement_struct = (
        "struct(print_lines, digital_lines, print_usd, digital_usd, royalty_due)"
    )
    return (
        old_royalties.selectExpr("author_id", f"{statement_struct} AS old")
        .join(
            new_royalties.selectExpr("author_id", f"{statement_struct} AS new"),
            "author_id",
            "full",
        )
        .selectExpr(
            "author_id",
            "CASE WHEN old IS NULL THEN 'issued' WHEN new IS NULL THEN 'withdrawn'"
            " WHEN old = new THEN 'unchanged' ELSE 'reissued' END AS action",
            "coalesce(old.print_lines + old.digital_lines, 0) AS old_lines",
            "coalesce(new.print_lines + new.digital_lines, 0) AS new_lines",
            "coalesce(old.royalty_due, 0) AS old_due",
            "coalesce(new.royalty_due, 0) AS new_due",
        )
        .withColumn("adjustment", F.expr("new_due - old_due"))
    )


def _build_asin_author_lookup(catalog: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return first_per_key(catalog, "asin", ["author_id"], per=per)


def _filter_calendar_years(yearly_revenue: DataFrame) -> DataFrame:
    return yearly_revenue.filter(parse_year().isNotNull())
