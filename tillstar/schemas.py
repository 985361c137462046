"""Column names, types and fixed vocabularies shared by every module."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# The sixteen raw columns of a feed row, as stored in the sales_feed table.
FEED_COLUMNS = [
    "invoice_id", "branch", "city", "first_name", "last_name",
    "salesman_firstname", "salesman_lastname", "email", "phone_number",
    "product", "product_line", "unit_price", "quantity", "sale_date",
    "sale_time", "payment",
]

# The header a landed CSV file must carry, in this order, because staging
# loads columns by position.
EXPECTED_HEADER = [
    "Invoice_ID", "Branch", "City", "First_name", "Last_name",
    "Salesman_firstname", "Salesman_lastname", "Email", "Phone_number",
    "product", "Product_line", "Unit_price", "Quantity", "Date", "Time",
    "Payment",
]

# CSV header name -> feed column name, position by position.
HEADER_TO_FEED = dict(zip(EXPECTED_HEADER, FEED_COLUMNS))

# Staging columns: the feed columns renamed by position, with their types.
STAGING_FIELDS = [
    ("invoice_id", T.IntegerType()),
    ("branch_name", T.StringType()),
    ("city", T.StringType()),
    ("client_fname", T.StringType()),
    ("client_lname", T.StringType()),
    ("salesman_fname", T.StringType()),
    ("salesman_lname", T.StringType()),
    ("client_email", T.StringType()),
    ("client_phone", T.StringType()),
    ("product_name", T.StringType()),
    ("product_line", T.StringType()),
    ("product_price", T.FloatType()),
    ("amount", T.IntegerType()),
    ("order_date", T.DateType()),
    ("order_time", T.StringType()),
    ("payment_method", T.StringType()),
]
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STAGING_FIELDS])

FEED_TO_STAGING = dict(zip(FEED_COLUMNS, STAGING_COLUMNS))

# Cell texts a CSV reader treats as missing values (compared exactly:
# case-sensitive, no trimming). The empty string is one of them.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Error names and their numeric codes, in code order.
ERROR_CODES = {
    "duplicate": 1,
    "missing_value": 2,
    "invalid_email": 3,
    "invalid_phone": 4,
    "negative_value": 5,
    "invalid_date": 6,
    "invalid_time": 7,
    "invalid_person_name": 8,
    "invalid_invoice_id": 9,
    "invalid_price": 10,
    "invalid_quantity": 11,
}

# Patterns of the text rules. Email and name rules are searches; the phone
# rule must match the whole value.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"
PHONE_PATTERN = r"^\+?1?\d*$"

# Open end of a price validity interval.
OPEN_END = _dt.date(9999, 12, 31)

# Declared widths of warehouse text columns, in characters.
COLUMN_WIDTHS = {
    "clients": {"first_name": 20, "last_name": 20},
    "salesmen": {"first_name": 20, "last_name": 20},
    "client_phones": {"phone_number": 15},
    "client_emails": {"email": 30},
    "products": {"product_name": 20, "product_line": 20, "product_description": 50},
}
# The same widths applied to staged rows before a load.
STAGING_WIDTHS = {
    "client_fname": 20, "client_lname": 20, "salesman_fname": 20,
    "salesman_lname": 20, "client_phone": 15, "client_email": 30,
    "product_name": 20, "product_line": 20,
}

# Warehouse tables and their columns.
WAREHOUSE_SCHEMAS = {
    "branches": T.StructType([
        T.StructField("branch_id", T.LongType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "salesmen": T.StructType([
        T.StructField("salesman_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]),
    "clients": T.StructType([
        T.StructField("client_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]),
    "client_phones": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("phone_number", T.StringType()),
    ]),
    "client_emails": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("email", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]),
    "etl_batch": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("finish_time", T.TimestampNTZType()),
        T.StructField("etl_errors", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("invoice_id", T.IntegerType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salesman_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("invoice_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_amount", T.DecimalType(10, 2)),
    ]),
}

WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
