"""Generate annual royalty statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from presstally.plans import royalties
from presstally.plans.statements import (
    AUTHOR_DETAIL_COLUMNS,
    part_count,
    render_statements,
    statement_key,
)
from presstally.settings import Settings
from presstally.sinks.outputs import Outputs
from presstally.sinks.statements import statement_folder, write_statements
from presstally.storage import materialize


def issue_statements(
    print_usd: DataFrame,
    digital_usd: DataFrame,
    catalog: DataFrame,
    authors: DataFrame,
    outputs: Outputs,
    settings: Settings,
    per: Sequence[str] = (),
) -> DataFrame:
    """Write a statement for each eligible author and return `Earnings.index`."""
    earnings = Earnings(print_usd, digital_usd, catalog, authors, settings, per)
    earnings.write(print_usd, digital_usd, outputs)
    return earnings.index


class Earnings:
    """Royalties for the statement year, computed in a single scan of the sales.

    Accepts either line items or the output of `compute_product_totals`.

    Attributes:
        index: The totals for each statement, with its key, `folder` and number of `parts`.
    """

    def __init__(
        self,
        print_usd: DataFrame,
        digital_usd: DataFrame,
        catalog: DataFrame,
        authors: DataFrame,
        settings: Settings,
        per: Sequence[str] = (),
    ):
        self._catalog = catalog
        self._settings = settings
        self._per = per
        year = settings.statement_year

        def sum_by_product(df: DataFrame, key: str) -> DataFrame:
            year_df = royalties.filter_statement_year(df, year)
            return materialize(
                royalties.compute_product_totals(year_df, [*per, key, "report_year"])
            )

        self._sold = sum_by_product(print_usd, "isbn_13"), sum_by_product(
            digital_usd, "asin"
        )
        royalty_terms = year, settings.royalty_rate, settings.require_channels
        royalties_due = royalties.author_royalties(
            *self._sold, catalog, authors, *royalty_terms, per
        )
        self.index = materialize(
            royalties_due.withColumn("statement_key", statement_key())
            .withColumn("folder", statement_folder(per))
            .withColumn("parts", part_count())
        )

    def write(
        self,
        print_usd: DataFrame,
        digital_usd: DataFrame,
        outputs: Outputs,
        only: DataFrame | None = None,
    ) -> None:
        """Overwrite the year's folder with statements built from the given line items.

        If `only` is provided, write statements only for the authors it contains.
        """
        year = self._settings.statement_year
        per = self._per
        index = self.index
        if only is not None:
            index = materialize(index.join(only, [*per, "author_id"], "left_semi"))
        lines = royalties.author_sales_lines(
            print_usd,
            digital_usd,
            self._catalog,
            index,
            year,
            AUTHOR_DETAIL_COLUMNS,
            self._sold,
            per,
        )
        rendered = render_statements(
            index, lines, year, self._settings.publisher, per=per
        )
        write_statements(index, rendered, outputs, year, per)
