"""Rules for merging incoming data into the stored tables.

Each rule is idempotent: reapplying the same delivery leaves the table unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presstally.functions.money import sum_columns
from presstally.operators.joins import fan_out_join, salted_join
from presstally.operators.reshape import union_reports, drop_null_rows
from presstally.plans.catalog import flags_as_text
from presstally.plans.quality import ACCOUNT_MONTH, WORKBOOK
from presstally.storage import materialize

EDITION_KEYS = ("account_id", "isbn_13")
# Catalog columns that an upsert may overwrite.
UPDATABLE_COLUMNS = ("title", "product_line", "pub_date", "author_id", "list_price")


def replace_reports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming print lines, replacing all stored lines with the same `file_path`."""
    # Materialize, or Spark would estimate the few distinct paths to be as large as their source.
    paths = materialize(incoming.select("file_path").distinct())
    return union_reports(
        salted_join(stored, paths, ["file_path"], "left_anti"), incoming
    )


def summarize_report_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each file's `action`, previous line count and new totals after `replace_reports`."""

    def aggregate_by_file(lines: DataFrame, alias: str) -> DataFrame:
        totals = F.struct(
            F.count("*").alias("lines"),
            *sum_columns(units="net_quantity", amount="amount"),
        )
        return lines.groupBy("file_path").agg(totals.alias(alias))

    return (
        aggregate_by_file(stored, "old")
        .join(aggregate_by_file(incoming, "new"), "file_path", "full")
        .withColumn("merged", F.coalesce("new", "old"))
        .selectExpr(
            "file_path",
            _merge_action_sql(
                was_stored="old IS NOT NULL", is_delivered="new IS NOT NULL"
            ),
            "coalesce(old.lines, 0) AS old_lines",
            "merged.*",
        )
    )


def compute_workbook_totals(dated_lines: DataFrame) -> DataFrame:
    """Compute the latest `received_at`, `lines` and `net_units` per workbook.

    Expects deduplicated lines with a valid month.
    """
    return dated_lines.groupBy(*WORKBOOK).agg(
        F.max("received_at").alias("received_at"),
        F.count("*").alias("lines"),
        *sum_columns(net_units="net_units_sold"),
    )


def select_latest_workbooks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Select one `file_path` per account and month, with its merge `action`.

    Incoming files take precedence over stored ones, with ties broken by latest `received_at`,
    then greatest path. `rivals` counts the other candidate files, and `stored_lines` counts
    the month's lines across all its stored files.
    """

    def summarize_workbooks(lines: DataFrame, is_new: bool) -> DataFrame:
        last_received = F.max("received_at").alias("received_at")
        count = F.count("*").alias("lines")
        return lines.groupBy(*WORKBOOK).agg(
            last_received, count, F.lit(is_new).alias("is_new")
        )

    return (
        union_reports(
            summarize_workbooks(stored, False), summarize_workbooks(incoming, True)
        )
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            F.expr("max(struct(is_new, received_at, file_path)) AS best"),
            F.expr("any(NOT is_new) AS was_stored"),
            F.expr("count(*) - 1 AS rivals"),
            F.expr("sum(if(is_new, 0, lines)) AS stored_lines"),
        )
        .selectExpr(
            *ACCOUNT_MONTH,
            "best.file_path",
            _merge_action_sql(was_stored="was_stored", is_delivered="best.is_new"),
            "rivals",
            "stored_lines",
        )
    )


def merge_workbook_lines(
    stored: DataFrame, incoming: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return the lines of the files chosen by `select_latest_workbooks`.

    Only months with conflicting files are looked up. `stored` is evaluated only once because
    `selected` already provides the line counts needed to detect skewed months.
    """
    conflicts = materialize(
        selected.filter("rivals > 0").selectExpr(
            *ACCOUNT_MONTH, "file_path AS winner", "action"
        )
    )
    counts = selected.selectExpr(*ACCOUNT_MONTH, "stored_lines AS lines")
    stored_joined = fan_out_join(stored, conflicts, ACCOUNT_MONTH, line_counts=counts)
    incoming_joined = salted_join(incoming, conflicts, ACCOUNT_MONTH)

    def filter_selected(lines: DataFrame, action_condition: str) -> DataFrame:
        return lines.filter(
            f"winner IS NULL OR winner = file_path AND {action_condition}"
        )

    return union_reports(
        filter_selected(stored_joined, "action = 'kept'").select(stored.columns),
        filter_selected(incoming_joined, "action <> 'kept'").select(incoming.columns),
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate rows.

    Spark cannot group by maps, so they are temporarily converted to arrays of entries.
    """
    map_cols = [
        name for name, data_type in lines.dtypes if data_type.startswith("map<")
    ]
    return (
        lines.withColumns({name: F.map_entries(name) for name in map_cols})
        .distinct()
        .withColumns({name: F.map_from_entries(name) for name in map_cols})
    )


def latest_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return the latest workbook and the number of `versions` per account and month.

    `workbooks` is the output of `compute_workbook_totals`.
    """
    return (
        workbooks.groupBy(*ACCOUNT_MONTH)
        .agg(
            F.expr("max(struct(received_at, file_path, lines, net_units)) AS last"),
            F.count("*").alias("versions"),
        )
        .select(
            *ACCOUNT_MONTH, "last.file_path", "versions", "last.lines", "last.net_units"
        )
    )


def upsert_catalog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` rows from `read_catalog` into the catalog and add each row's `action`.

    The first incoming row per account and ISBN updates every matching entry with its non-null
    `UPDATABLE_COLUMNS` values. If no entry matches, the row is inserted with a null `row_ord`
    and its source file and row number as `origin`.
    """
    value_cols = [
        name for name in incoming.drop(*EDITION_KEYS).columns if name in stored.columns
    ]
    origin = F.struct("file_path", "row_no")
    updates = (
        drop_null_rows(flags_as_text(incoming), "isbn_13")
        .groupBy(*EDITION_KEYS)
        .agg(
            F.min_by(F.struct(*value_cols, origin.alias("origin")), origin).alias("new")
        )
    )
    merge_exprs = {name: f"coalesce(new.{name}, {name})" for name in UPDATABLE_COLUMNS}
    is_unchanged = " AND ".join(
        f"{expr} <=> {name}" for name, expr in merge_exprs.items()
    )
    merge_exprs["action"] = f"if({is_unchanged}, 'unchanged', 'updated')"
    existing = salted_join(stored, updates, EDITION_KEYS).withColumns(
        {name: F.expr(expr) for name, expr in merge_exprs.items()}
    )
    inserted = updates.join(
        stored.select(*EDITION_KEYS).distinct(), list(EDITION_KEYS), "left_anti"
    )
    return union_reports(
        existing.select(*stored.columns, "action"),
        inserted.selectExpr(*EDITION_KEYS, "new.*", "'inserted' AS action"),
    )


def _merge_action_sql(was_stored: str, is_delivered: str) -> str:
    return (
        f"CASE WHEN NOT ({is_delivered}) THEN 'kept' WHEN {was_stored} THEN 'replaced'"
        " ELSE 'added' END AS action"
    )
