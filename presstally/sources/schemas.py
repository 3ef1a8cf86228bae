"""Schema definitions for the stored tables."""

from presstally.functions.money import AMOUNT

# Foreign currencies that have a column in the monthly exchange rate table.
RATE_CURRENCIES = ("GBP", "EUR", "JPY", "INR", "CAD", "BRL", "MXN", "AUD")

# Deduplication key for `digital_sales`.
DIGITAL_LINE_KEY = ("file_path", "sheet", "row_no")

# Metadata columns of a delivered file.
FILE_COLUMNS = ("file_path", "account_id", "received_at")

# Optional free-text columns, read as null when missing from a stored table.
OPTIONAL_COLUMNS = ("blurb", "note")

_FILE_COLUMNS_DDL = "file_path string, account_id bigint, received_at timestamp_ntz"

SCHEMAS = {
    "print_sales": f"""
        file_path string, row_no bigint, account_id bigint, received_at timestamp_ntz,
        report_year string, isbn_13 bigint, title string, author string, page_count bigint,
        currency string, net_quantity bigint, amount {AMOUNT}""",
    "digital_sales": f"""
        file_path string, sheet string, row_no bigint, account_id bigint,
        received_at timestamp_ntz, report_month string, report_year string, title string,
        author string, asin string, isbn string, marketplace string, units_sold bigint,
        units_refunded bigint, net_units_sold bigint, offer_price {AMOUNT}, currency string,
        amount {AMOUNT}""",
    "direct_sales": f"""
        account_id bigint, entered_at timestamp_ntz, sale_date date, isbn_13 bigint,
        quantity bigint, usd_revenue {AMOUNT}, note string""",
    "title_catalog": f"""
        row_ord bigint, account_id bigint, isbn_13 bigint, asin string, product_id string,
        title string, product_line string, pub_date date, royaltied string, public_domain string,
        author_id bigint, list_price {AMOUNT}, blurb string""",
    "authors": "row_ord bigint, author_id bigint, last_name string, full_name string",
    "fx_rates": ", ".join(
        ["rate_month date", *(f"{c.lower()} double" for c in RATE_CURRENCIES)]
    ),
    "fx_quotes": "quote_date date, currency string, usd_rate double",
    "print_report_files": f"{_FILE_COLUMNS_DDL}, content binary",
    "royalty_workbooks": f"{_FILE_COLUMNS_DDL}, content binary",
    "office_files": f"{_FILE_COLUMNS_DDL}, kind string, content binary",
}
