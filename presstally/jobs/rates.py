"""Maintain the monthly exchange rate table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presstally.plans import rates
from presstally.sinks.outputs import Outputs
from presstally.sinks.rolling import RollingTable
from presstally.sources.files import read_folder
from presstally.sources.office import read_fx_rates
from presstally.sources.schemas import RATE_CURRENCIES
from presstally.storage import materialize


def export_fx_table(
    quotes: DataFrame, first_month: date, last_month: date, outputs: Outputs
) -> DataFrame:
    """Build monthly rates from daily quotes and export them in the rate file format."""
    fx_rates = materialize(
        rates.build_fx_table(quotes, first_month, last_month)
    ).orderBy("rate_month")
    outputs.export("fx_rates", fx_rates.toDF("", *RATE_CURRENCIES))
    return fx_rates


def update_fx_table(
    fx_rates: DataFrame,
    quotes: DataFrame,
    first_month: date,
    last_month: date,
    outputs: Outputs,
) -> DataFrame:
    """Add new months and backfill missing rates in the `updated_fx_rates` table.

    The table is seeded from `fx_rates`, and existing rates never change. Returns every rate
    with its source.
    """
    table = RollingTable(outputs, "updated_fx_rates", fx_rates.schema, seed=fx_rates)
    step = table.next_step()
    filled_df = materialize(
        rates.fill_missing_rates(quotes, first_month, last_month, table.read())
    )
    table.apply(step, lambda _: rates.pivot_rates(filled_df))
    return filled_df


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly rates from a `*.parquet` table, a rate file or a folder of rate files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return materialize(
        rates.build_rates_from_files(read_fx_rates(read_folder(spark, path)))
    )
