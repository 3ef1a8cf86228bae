"""DuckDB SQL for the royalty queries."""

from presstally.queries.inputs_sql import WITH_INPUTS, round_to_cents, sum_money


def _royalty_totals_sql(lines_sql: str, group_keys: str = "author_id") -> str:
    """Build SQL for the line counts, revenue and royalties of rostered authors in `lines_sql`."""
    return f"""
    SELECT *, {round_to_cents("total_usd::DOUBLE * 0.3::DOUBLE")} AS royalty_due FROM (
        SELECT *, {round_to_cents("print_usd::DOUBLE + digital_usd::DOUBLE")} AS total_usd FROM (
            SELECT {group_keys},
                count(*) FILTER (channel = 'print') AS print_lines,
                count(*) FILTER (channel = 'digital') AS digital_lines,
                {round_to_cents("coalesce(sum(usd) FILTER (channel = 'print'), 0)")} AS print_usd,
                {round_to_cents("coalesce(sum(usd) FILTER (channel = 'digital'), 0)")} AS digital_usd
            FROM ({lines_sql}) SEMI JOIN authors USING (author_id) GROUP BY {group_keys}
        )
    )"""


_STATEMENT_YEAR_LINES = "FROM author_lines WHERE contains(report_year, '2020')"
_HAS_BOTH_CHANNELS = "print_lines > 0 AND digital_lines > 0"
_AMOUNT_SELECT_LIST = """print_usd::DOUBLE AS print_usd, digital_usd::DOUBLE AS digital_usd,
    total_usd::DOUBLE AS total_usd, royalty_due::DOUBLE AS royalty_due"""

AUTHOR_ROYALTIES = f"""{WITH_INPUTS}
SELECT author_id, full_name, {_AMOUNT_SELECT_LIST}
FROM ({_royalty_totals_sql(_STATEMENT_YEAR_LINES)}) JOIN roster USING (author_id) WHERE {_HAS_BOTH_CHANNELS}
"""

AUTHOR_SALES_LINES = f"""{WITH_INPUTS}
SELECT * EXCLUDE (received_at) REPLACE (usd::DOUBLE AS usd)
FROM ({_STATEMENT_YEAR_LINES}) SEMI JOIN authors USING (author_id)
"""

WRITE_ROYALTY_STATEMENTS = f"""{WITH_INPUTS}
SELECT author_id, concat(author_id, last_name) AS statement_key, print_lines, digital_lines,
    {_AMOUNT_SELECT_LIST}
FROM ({_royalty_totals_sql(_STATEMENT_YEAR_LINES)}) JOIN roster USING (author_id) WHERE {_HAS_BOTH_CHANNELS}
"""

_LINES_BY_YEAR = """
    FROM (SELECT *, unnest(range(2015, 2022))::INT AS statement_year FROM author_lines)
    WHERE contains(report_year, statement_year::VARCHAR)"""

AUTHOR_ROYALTY_HISTORY = f"""{WITH_INPUTS}
SELECT * EXCLUDE (total_usd) FROM (
    SELECT author_id, statement_year,
        CASE WHEN {_HAS_BOTH_CHANNELS} THEN 'both' WHEN print_lines > 0 THEN 'print' ELSE 'digital' END
            AS channels,
        {_AMOUNT_SELECT_LIST}
    FROM ({_royalty_totals_sql(_LINES_BY_YEAR, "author_id, statement_year")})
)
"""

LATE_ROYALTY_ADJUSTMENTS = f"""{WITH_INPUTS},
issued AS ({_royalty_totals_sql(_STATEMENT_YEAR_LINES + " AND received_at < TIMESTAMP '2021-02-01'")} WHERE {_HAS_BOTH_CHANNELS}),
settled AS ({_royalty_totals_sql(_STATEMENT_YEAR_LINES)} WHERE {_HAS_BOTH_CHANNELS})
SELECT author_id, coalesce(issued.royalty_due, 0)::DOUBLE AS issued_due,
    settled.royalty_due::DOUBLE AS final_due,
    (settled.royalty_due - coalesce(issued.royalty_due, 0))::DOUBLE AS adjustment
FROM settled LEFT JOIN issued USING (author_id) WHERE adjustment <> 0
"""

_WITH_YEARS = f"""{WITH_INPUTS},
years AS MATERIALIZED (
    SELECT *, row_number() OVER so_far AS position, sum(revenue) OVER so_far AS lifetime
    FROM (
        SELECT author_id, report_year, coalesce(sum(usd), 0) AS revenue FROM author_lines
        WHERE regexp_full_match(report_year, '[0-9]{{4}}') GROUP BY ALL
    )
    WINDOW so_far AS (PARTITION BY author_id ORDER BY report_year)
)"""


def _escalated_royalty_sql(revenue: str) -> str:
    return f"(0.30 * {revenue} + 0.05 * greatest({revenue} - 5000, 0) + 0.05 * greatest({revenue} - 25000, 0))"


ROYALTY_ESCALATORS = f"""{_WITH_YEARS}
SELECT author_id, report_year, revenue::DOUBLE AS usd, lifetime::DOUBLE AS lifetime_usd,
    ({_escalated_royalty_sql("lifetime")} - {_escalated_royalty_sql("(lifetime - revenue)")})::DOUBLE AS royalty_due
FROM years
"""

ROYALTY_CARRY_FORWARD = f"""{_WITH_YEARS},
earnings AS (SELECT *, {round_to_cents("0.3::DOUBLE * revenue::DOUBLE")} AS earned FROM years),
carried(author_id, position, carried_in) AS (
    SELECT author_id, position, 0::DECIMAL(28, 4) FROM earnings WHERE position = 1
    UNION ALL
    SELECT author_id, position + 1,
        CASE WHEN carried_in + earned >= 25 THEN 0 ELSE carried_in + earned END
    FROM carried JOIN earnings USING (author_id, position)
),
balances AS (
    SELECT *, (carried_in + earned)::DOUBLE AS balance
    FROM earnings JOIN carried USING (author_id, position)
)
SELECT author_id, report_year, earned::DOUBLE AS earned, carried_in::DOUBLE AS carried_in,
    if(balance >= 25, balance, 0) AS payable, if(balance >= 25, 0, balance) AS carried_out
FROM balances
"""

UNATTRIBUTED_DIGITAL_REVENUE = f"""{WITH_INPUTS}
SELECT report_year,
    CASE WHEN d.asin IS NULL THEN 'no_asin' WHEN c.row_ord IS NULL THEN 'uncatalogued'
        WHEN c.author_id IS NULL THEN 'no_author' WHEN r.row_ord IS NULL THEN 'not_rostered'
        ELSE 'attributed' END AS outcome,
    count(*) AS lines, {sum_money("usd")} AS usd
FROM store_lines d LEFT JOIN first_by_asin c USING (asin) LEFT JOIN roster r USING (author_id)
GROUP BY 1, 2
"""
