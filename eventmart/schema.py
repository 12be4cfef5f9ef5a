"""Column names, schemas and event-type names shared by every layer."""

from pyspark.sql import types as T

# The seven fields of a feed line, with the sender's header names, in file order.
RAW_FIELDS = ["UserID", "SessionID", "Timestamp", "EventType", "ProductID", "Amount", "Outcome"]

# Audit columns that landing adds to every raw line.
AUDIT_FIELDS = ["ingestion_timestamp", "source_file", "ingestion_date"]

# Raw CSV schema: every field nullable text, so nothing is inferred or coerced on read.
RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingestion_date", T.DateType(), True),
    ]
)

# Money is kept exact: two decimal places, and sums widen to 28 digits.
AMOUNT_TYPE = T.DecimalType(18, 2)
MONEY_SUM_TYPE = T.DecimalType(28, 2)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("amount", AMOUNT_TYPE, True),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingestion_date", T.DateType(), True),
    ]
)

# Event types the reports know by name; any other type passes cleaning untouched.
PAGE_VIEW = "page_view"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"

# Event types that must name a product to be kept.
PRODUCT_EVENT_TYPES = [PRODUCT_VIEW, ADD_TO_CART, PURCHASE]

# Columns of the events fact, and the order that numbers it (all ascending, NULLs first).
FACT_COLUMNS = ["event_id", "user_id", "session_id", "product_id", "event_type", "amount", "outcome", "timestamp"]
FACT_ORDER = ["timestamp", "user_id", "session_id", "event_type", "product_id", "amount", "outcome"]

# Names of the six gold tables, in publishing order.
GOLD_TABLES = ["users", "sessions", "products", "event_types", "time", "events"]
