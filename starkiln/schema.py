"""Column names, widths and the two load profiles.

The strict profile binds CSV fields by header name and refuses the whole load
when one record is bad. The lenient profile binds fields by position, sets bad
records aside and keeps the sales date as text until the date dimension is
built. Both write the same nine staging columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Header names of the nine delivered CSV fields, in their usual file order,
# paired with the staging column each one loads into.
CSV_HEADER_TO_COLUMN = (
    ("Transaction ID", "transaction_id"),
    ("Date", "transaction_date"),
    ("Customer ID", "customer_id"),
    ("Gender", "gender"),
    ("Age", "age"),
    ("Product Category", "product_category"),
    ("Quantity", "quantity"),
    ("Price per Unit", "price_per_unit"),
    ("Total Amount", "total_amount"),
)

STAGING_COLUMNS = tuple(column for _, column in CSV_HEADER_TO_COLUMN)
TEXT_COLUMNS = ("transaction_id", "transaction_date", "customer_id", "gender", "product_category")
INTEGER_COLUMNS = ("age", "quantity")
MONEY_COLUMNS = ("price_per_unit", "total_amount")

# Natural keys looked up when the fact is built.
CUSTOMER_ATTRIBUTES = ("customer_id", "gender", "age")
FACT_KEYS = ("date_key", "customer_key", "product_key")
MEASURES = ("quantity", "price_per_unit", "total_amount")

# Stored warehouse tables under their report names.
TABLE_NAMES = {
    "staging": "STAGING",
    "dim_customer": "DIM_CUSTOMER",
    "dim_product": "DIM_PRODUCT",
    "dim_date": "DIM_DATE",
    "fact_sales": "FACT_SALES",
    "rejects": "REJECTS",
}


@dataclass(frozen=True)
class Profile:
    """Widths (in UTF-8 bytes) and decimal precisions of one load profile."""

    name: str
    text_bytes: dict
    price_precision: int
    total_precision: int
    date_as_text: bool

    def money_precision(self, column: str) -> int:
        return self.price_precision if column == "price_per_unit" else self.total_precision


STRICT = Profile(
    name="strict",
    text_bytes={"transaction_id": 50, "customer_id": 50, "gender": 10, "product_category": 50},
    price_precision=10,
    total_precision=10,
    date_as_text=False,
)

LENIENT = Profile(
    name="lenient",
    text_bytes={
        "transaction_id": 50,
        "transaction_date": 50,
        "customer_id": 50,
        "gender": 10,
        "product_category": 100,
    },
    price_precision=10,
    total_precision=12,
    date_as_text=True,
)

MONEY_SCALE = 2


def struct(ddl: str):
    """A StructType from 'name type, ...' text, built without a Spark session.

    Types: string, bigint, int, double, boolean, date, timestamp, decimal(p,s).
    """
    import re

    from pyspark.sql import types as T

    simple = {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "boolean": T.BooleanType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
    }
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.split(None, 1)
        kind = kind.strip().lower()
        match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(match.group(1)), int(match.group(2))) if match else simple[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# Declared table schemas of the two profiles, in column order. Writes select
# columns by these names and cast to these types, so a stored table always has
# its declared layout whatever order or types a query produced.
_CUSTOMER = "customer_key bigint, customer_id string, gender string, age bigint"
_STAGED_TAIL = (
    "customer_id string, gender string, age bigint, product_category string, "
    "quantity bigint, price_per_unit decimal(10,2)"
)
TABLES = {
    "strict": {
        "staging": f"transaction_id string, transaction_date date, {_STAGED_TAIL}, total_amount decimal(10,2)",
        "dim_customer": _CUSTOMER,
        "dim_product": "product_key bigint, product_category string",
        "dim_date": "date_key bigint, full_date date, year int, month int, day int",
        "fact_sales": (
            "sales_key bigint, date_key bigint, customer_key bigint, product_key bigint, quantity bigint, "
            "price_per_unit decimal(10,2), total_amount decimal(10,2)"
        ),
    },
    "lenient": {
        "staging": f"transaction_id string, transaction_date string, {_STAGED_TAIL}, total_amount decimal(12,2)",
        "dim_customer": _CUSTOMER,
        "dim_product": "product_key bigint, product_category string",
        "dim_date": "date_key bigint, full_date date, year int, month int, day int, weekday string",
        "fact_sales": (
            "sales_key bigint, transaction_id string, customer_key bigint, product_key bigint, date_key bigint, "
            "quantity bigint, price_per_unit decimal(10,2), total_amount decimal(12,2)"
        ),
    },
}


def table_schema(profile: str, table: str):
    """The declared StructType of a profile's table."""
    return struct(TABLES[profile][table])
