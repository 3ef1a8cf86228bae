"""Queries on author royalties."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally.jobs.statements import issue_statements
from presstally.plans import royalties
from presstally.queries.inputs import DEFAULT_SETTINGS, Inputs, query


@query
def author_royalties(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each rostered author's print and digital royalties for the statement year."""
    royalties_due = royalties.author_royalties(
        *_get_royalty_inputs(Inputs(spark, data_dir, settings)),
        settings.statement_year,
        settings.royalty_rate,
        settings.require_channels,
    )
    return royalties_due.select("author_id", "full_name", *royalties.AMOUNT_COLUMNS)


@query
def author_sales_lines(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rostered author's print and digital sales lines for the statement year."""
    sources = _get_royalty_inputs(Inputs(spark, data_dir, settings))
    return royalties.author_sales_lines(*sources, settings.statement_year)


@query
def write_royalty_statements(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS, outputs=None
) -> DataFrame:
    """Write each eligible author's text statement and return one summary row per statement."""
    statement_index = issue_statements(
        *_get_royalty_inputs(Inputs(spark, data_dir, settings)), outputs, settings
    )
    return statement_index.select(
        "author_id",
        "statement_key",
        "print_lines",
        "digital_lines",
        *royalties.AMOUNT_COLUMNS,
    )


@query
def author_royalty_history(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute royalties for every reporting year, including single-channel authors."""
    sources = _get_royalty_inputs(Inputs(spark, data_dir, settings))
    return royalties.compute_royalty_history(
        *sources, settings.years, settings.royalty_rate
    )


@query
def late_royalty_adjustments(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute adjustments for late-arriving reports that missed the 1 February statement cutoff."""
    year = settings.statement_year
    sources = _get_royalty_inputs(Inputs(spark, data_dir, settings))
    return royalties.compute_late_adjustments(
        *sources, year, settings.royalty_rate, date(year + 1, 2, 1)
    )


@query
def royalty_escalators(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly royalties with a tiered rate that rises at two lifetime revenue thresholds."""
    yearly_revenue = _compute_yearly_revenue(Inputs(spark, data_dir, settings))
    return royalties.compute_escalated_royalties(yearly_revenue, settings.royalty_rate)


@query
def royalty_carry_forward(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Compute yearly payouts, carrying negative or below-minimum balances into the next year."""
    yearly_revenue = _compute_yearly_revenue(Inputs(spark, data_dir, settings))
    return royalties.carry_forward_balances(yearly_revenue, settings.royalty_rate)


@query
def unattributed_digital_revenue(
    spark: SparkSession, data_dir: str, *, settings=DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much digital revenue is not attributed to a rostered author, by reason."""
    inputs = Inputs(spark, data_dir, settings)
    return royalties.compute_unattributed_revenue(
        inputs.converted, inputs.entries, inputs["authors"]
    )


def _get_royalty_inputs(
    inputs: Inputs,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return inputs.sales, inputs.converted, inputs.entries, inputs["authors"]


def _compute_yearly_revenue(inputs: Inputs) -> DataFrame:
    return royalties.compute_yearly_revenue(
        inputs.sales, inputs.converted, inputs.entries
    )
