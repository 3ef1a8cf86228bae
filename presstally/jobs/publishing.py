"""Write outputs concurrently, with per-report sort orders and control totals."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from presstally.functions.money import total
from presstally.operators.reshape import literal_rows
from presstally.plans import pivots, products, titles
from presstally.sinks.outputs import Outputs

# Sort keys for each report. A "-" prefix means descending, with nulls last.
REPORT_ORDER = {
    "author_royalties": ("author_id",),
    "digital_lines_per_month": ("-lines", "report_month"),
    "digital_title_totals": ("-net_units", "title"),
    "frontlist_report": ("-monthly_avg", *titles.TIEBREAK_COLUMNS),
    "jumbo_report": ("-monthly_avg", "title"),
    "life_year_crosstab": ("-total_usd", "title"),
    "missing_fx_rates": ("month_start", "currency"),
    "prepare_catalog": ("row_ord",),
    "product_line_performance": ("-monthly_avg", "product_line"),
    "product_line_totals": ("-monthly_avg", "product_line"),
    "product_year_crosstab": ("-is_total", "-total_usd", "product_id"),
    "products_by_total": ("-total_usd", "row_ord"),
    "public_domain_editions": ("-monthly_avg", "-total_usd", "row_ord"),
    "public_domain_editions_by_total": ("-total_usd", "row_ord"),
    "public_domain_lines": ("-monthly_avg", "product_line"),
    "public_domain_report": ("-monthly_avg", "row_ord"),
    "royaltied_report": ("-monthly_avg", "row_ord"),
    "sales_by_life_year": ("-total_usd", "title", "life_year"),
    "title_year_pivot": ("-is_total", "-total_usd", "title"),
    "title_year_sales": titles.TIEBREAK_COLUMNS,
    "top_digital_titles": ("rank",),
    "top_title_years": ("rank",),
    "units_by_title": ("-net_units_sold", "title"),
}
# Columns used to sort a report but excluded from its export.
EXPORT_EXCLUDED_COLUMNS = {"title_year_pivot": ("total_usd",)}

CONCURRENT_WRITES = 12


def sort_keys(name: str) -> list[Column | str]:
    """Return the sort keys for report `name`, or an empty list if it has none."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else key
        for key in REPORT_ORDER.get(name, ())
    ]


def sort_report(name: str, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sort `df` by `group_cols`, then by the sort keys for report `name`, if any."""
    keys = [*group_cols, *sort_keys(name)]
    return df.orderBy(*keys) if keys else df


class Publisher:
    """Run writes as concurrent Spark jobs. Exiting the `with` block waits for all of them.

    A write with a `control` column also records its row count and the sum of that column,
    without an extra pass over the data.
    """

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self._pool = ThreadPoolExecutor(CONCURRENT_WRITES)
        self._started: list[Future] = []
        self._controls: dict[str, Observation] = {}

    def __enter__(self) -> "Publisher":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            # The list may grow during iteration, because a running task can submit others.
            for future in self._started if error is None else ():
                future.result()
        finally:
            self._pool.shutdown(cancel_futures=True)

    def start(self, task: Callable, *args) -> Future:
        """Run `task` in the background, within the caller's job group and scheduler pool."""
        thread_target = inheritable_thread_target(self.outputs.spark)(task)
        future = self._pool.submit(copy_context().run, thread_target, *args)
        self._started.append(future)
        return future

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Future:
        """Overwrite a table in the background. The future resolves to the saved DataFrame."""
        return self.start(self.outputs.save_table, name, df, partition_by)

    def report(self, name: str, df: DataFrame, control: str | None = None) -> None:
        """Sort and export a report in the background, overwriting any previous export."""
        df = sort_report(name, df)
        if control:
            df = self.controlled(name, df, control)
        self.start(
            self.outputs.export, name, df.drop(*EXPORT_EXCLUDED_COLUMNS.get(name, ()))
        )

    def controlled(self, name: str, df: DataFrame, control: str) -> DataFrame:
        """Attach an observation that adds `df` to `control_totals` under `name` once written."""
        self._controls[name] = Observation()
        metrics = (
            F.count("*").alias("row_count"),
            total(control).alias("control_total"),
        )
        return df.observe(self._controls[name], *metrics)

    def control_totals(self) -> DataFrame:
        """Return `row_count` and `control_total` per `output`. Call after the `with` block."""
        observed = {
            name: observation.get
            for name, observation in sorted(self._controls.items())
        }
        return literal_rows(
            self.outputs.spark,
            [
                (name, metrics["row_count"], float(metrics["control_total"]))
                for name, metrics in observed.items()
            ],
            "output string, row_count bigint, control_total double",
        )


def publish_life_year_crosstab(publisher: Publisher, life_years: DataFrame) -> None:
    """Export the output of `align_life_years` in wide format."""
    publisher.report("life_year_crosstab", pivots.life_year_crosstab(life_years))


def publish_public_domain(publisher: Publisher, performance: DataFrame) -> DataFrame:
    """Save product performance as the `public_domain` table; export its report and statistics."""
    saved_df = publisher.outputs.save_table("public_domain", performance)
    report = products.public_domain_report(saved_df)
    publisher.report("public_domain_report", report, control="total_usd")
    publisher.report(
        "public_domain_statistics", products.compute_performance_statistics(report)
    )
    return saved_df


def publish_royaltied(publisher: Publisher, performance: DataFrame) -> DataFrame:
    """Save product performance as the `royaltied` table and export its report."""
    saved_df = publisher.outputs.save_table("royaltied", performance)
    publisher.report(
        "royaltied_report", products.royaltied_report(saved_df), control="total_usd"
    )
    return saved_df


def publish_jumbo(publisher: Publisher, jumbo: DataFrame) -> None:
    """Export a `jumbo_report` and its statistics."""
    publisher.report("jumbo_report", jumbo, control="usd")
    publisher.report("jumbo_statistics", titles.jumbo_statistics(jumbo))
