"""Inputs, default settings and result type handling shared by all queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from presstally.functions.money import decimals_to_doubles
from presstally.jobs.publishing import Publisher
from presstally.plans.catalog import dedupe_catalog, prepare_catalog
from presstally.plans.currency import convert_at_spot
from presstally.plans.digital import convert_digital_to_usd
from presstally.plans.titles import print_in_dollars, title_year_sales
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sources.tables import read_table
from presstally.storage import materialize

DEFAULT_SETTINGS = Settings(
    as_of=date(2021, 8, 1), statement_year=2020, spot_rates={"GBP": 1.25}
)


@dataclass(frozen=True)
class Inputs:
    """Access to a directory's source tables, via `inputs["name"]`, and to derived report inputs.

    The derived DataFrames already apply `settings`, so individual reports do not need to.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULT_SETTINGS

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def entries(self) -> DataFrame:
        """Catalog rows with all columns, deduplicated if `settings.dedupe_catalog` is set."""
        raw_catalog = self["title_catalog"]
        return (
            dedupe_catalog(raw_catalog) if self.settings.dedupe_catalog else raw_catalog
        )

    @property
    def catalog(self) -> DataFrame:
        return prepare_catalog(self.entries, self.settings.as_of)

    @property
    def sales(self) -> DataFrame:
        """Print sales in USD, with null ISBNs and quantities filled with 0."""
        return print_in_dollars(self["print_sales"], self.settings.spot_rates)

    @property
    def uncleaned_sales(self) -> DataFrame:
        """Print sales in USD, with nulls preserved."""
        return convert_at_spot(self["print_sales"], self.settings.spot_rates)

    @property
    def converted(self) -> DataFrame:
        """Digital sales in USD."""
        strict = self.settings.strict_rates
        return convert_digital_to_usd(self["digital_sales"], self["fx_rates"], strict)

    @property
    def title_years(self) -> DataFrame:
        return title_year_sales(self.sales, self.catalog)


def query(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function as a query and cast the decimal columns of its result to doubles.

    If the function accepts `outputs` and none is passed, it receives a new output location.
    """
    accepts_outputs = "outputs" in signature(build).parameters

    @wraps(build)
    def wrapper(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
        if accepts_outputs and kwargs.get("outputs") is None:
            kwargs["outputs"] = Outputs.fresh(spark)
        return decimals_to_doubles(build(spark, data_dir, **kwargs))

    wrapper.is_query = True
    return wrapper


def materialize_and_export(name: str, report: DataFrame, outputs: Outputs) -> DataFrame:
    """Materialize a report, overwrite its export, and return it."""
    report = materialize(report)
    with Publisher(outputs) as publisher:
        publisher.report(name, report)
    return report
