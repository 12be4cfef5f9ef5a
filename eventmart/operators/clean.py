"""Silver cleaning: three row rules on the raw text, then typing of time and money.

A row is rejected when it has no user, no event type, is a product event without a product,
or is a purchase without an amount. The rules look only at presence (NULL or empty), never
trim or re-case: ``Purchase`` is an ordinary unknown type and passes. One ordered rule list
drives both the filter and the violation report, so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.parsing import is_missing, parse_amount, parse_timestamp
from eventmart.schema import PRODUCT_EVENT_TYPES, PURCHASE


def _missing_user() -> Column:
    return is_missing("UserID")


def _missing_event_type() -> Column:
    return is_missing("EventType")


def _missing_product(types=tuple(PRODUCT_EVENT_TYPES)) -> Column:
    return F.col("EventType").isin(list(types)) & is_missing("ProductID")


def _missing_amount() -> Column:
    return (F.col("EventType") == PURCHASE) & is_missing("Amount")


# The silver rules, in the order a rejected row is attributed to them.
RULES = [
    ("missing_user", _missing_user),
    ("missing_event_type", _missing_event_type),
    ("missing_product", _missing_product),
    ("missing_amount", _missing_amount),
]


def rule_names() -> list[str]:
    return [name for name, _ in RULES]


def rejected_condition() -> Column:
    """True for a bronze row that fails any silver rule (never NULL)."""
    cond = F.lit(False)
    for _, rule in RULES:
        cond = cond | F.coalesce(rule(), F.lit(False))
    return cond


def first_failed_rule() -> Column:
    """Name of the first rule a bronze row fails, NULL for a kept row."""
    expr = None
    for name, rule in RULES:
        hit = F.coalesce(rule(), F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr


def clean_required_fields(bronze: DataFrame) -> DataFrame:
    """Drop rows missing the user or the event type."""
    return bronze.where(~(F.coalesce(_missing_user(), F.lit(False)) | F.coalesce(_missing_event_type(), F.lit(False))))


def clean_product_rule(bronze: DataFrame, types=tuple(PRODUCT_EVENT_TYPES)) -> DataFrame:
    """Product views, carts and purchases need a product; other types pass."""
    return bronze.where(~F.coalesce(_missing_product(types), F.lit(False)))


def clean_amount_rule(bronze: DataFrame) -> DataFrame:
    """Purchases need an amount; other types pass."""
    return bronze.where(~F.coalesce(_missing_amount(), F.lit(False)))


def type_silver(kept: DataFrame) -> DataFrame:
    """Snake-case columns, text copied unchanged, time and money parsed (NULL when unparseable)."""
    return kept.select(
        F.col("UserID").alias("user_id"),
        F.col("SessionID").alias("session_id"),
        parse_timestamp("Timestamp").alias("timestamp"),
        F.col("EventType").alias("event_type"),
        F.col("ProductID").alias("product_id"),
        parse_amount("Amount").alias("amount"),
        F.col("Outcome").alias("outcome"),
        "ingestion_timestamp",
        "source_file",
        "ingestion_date",
    )


def clean(bronze: DataFrame) -> DataFrame:
    """Silver rows from bronze rows: one fused filter over all rules, then typing."""
    return type_silver(bronze.where(~rejected_condition()))


def rejected(bronze: DataFrame) -> DataFrame:
    """Bronze rows that fail a rule, with the first rule they fail in ``rule``."""
    return bronze.where(rejected_condition()).withColumn("rule", first_failed_rule())


# Reference SQL (DuckDB) for silver rows built from the two delivery-log tables; later
# reference queries start from these common table expressions.
SILVER_FROM_FEED_SQL = r"""
bronze AS (
  SELECT NULLIF(l.UserID, '') AS UserID, NULLIF(l.SessionID, '') AS SessionID,
         NULLIF(l.Timestamp, '') AS Timestamp, NULLIF(l.EventType, '') AS EventType,
         NULLIF(l.ProductID, '') AS ProductID, NULLIF(l.Amount, '') AS Amount,
         NULLIF(l.Outcome, '') AS Outcome, f.file_name AS source_file, f.batch_date AS ingestion_date,
         l.file_id, l.line_no
  FROM feed_lines l JOIN feed_files f ON l.file_id = f.file_id
),
silver AS (
  SELECT UserID AS user_id, SessionID AS session_id,
         CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
              THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS timestamp,
         EventType AS event_type, ProductID AS product_id,
         CASE WHEN regexp_full_match(Amount, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(Amount AS DECIMAL(18,2)) END AS amount,
         Outcome AS outcome, source_file, ingestion_date
  FROM bronze
  WHERE UserID IS NOT NULL AND EventType IS NOT NULL
    AND NOT (EventType IN ('product_view', 'add_to_cart', 'purchase') AND ProductID IS NULL)
    AND NOT (EventType = 'purchase' AND Amount IS NULL)
)"""
