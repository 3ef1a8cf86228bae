"""Configuration for report runs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Literal

Channels = Literal["both", "any"]
PrintYear = Literal["current", "latest"]


@dataclass(frozen=True)
class Settings:
    """Parameters for a report run. Runs never read the system clock, so they are reproducible.

    Attributes:
        as_of: The report date, which determines title ages and the year-to-date period.
        statement_year: The year for which authors are paid.
        spot_rates: Exchange rates for converting print revenue, in USD per currency unit.
        monthly_goal: The monthly revenue target for dashboards, in USD.
        royalty_rate: The authors' share of net revenue.
        first_year: The first year with its own column in pivot tables.
        publisher: The name printed on statements.
        require_channels: Whether a statement needs sales in `both` channels or in `any`.
        print_year: Whether the dashboard shows the `current` year's print revenue or the `latest`.
        dedupe_catalog: Whether reports deduplicate the catalog by ISBN, keeping the first entry.
        strict_rates: Whether reports fail on a digital sales line whose month has no exchange rate.
    """

    as_of: date
    statement_year: int
    spot_rates: Mapping[str, float]
    monthly_goal: float = 10_000.0
    royalty_rate: float = 0.30
    first_year: int = 2015
    publisher: str = "The Publisher"
    require_channels: Channels = "both"
    print_year: PrintYear = "current"
    dedupe_catalog: bool = False
    strict_rates: bool = False

    @property
    def years(self) -> range:
        """The reporting years, from `first_year` through the `as_of` year inclusive."""
        return range(self.first_year, self.as_of.year + 1)

    @property
    def last_reported_month(self) -> date:
        """The latest month the store is guaranteed to have reported: two months before `as_of`."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 3, 12)
        return date(year, month + 1, 1)
