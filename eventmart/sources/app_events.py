"""A second event source: typed app events, brought into the raw fields that the shop feed delivers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.schema import ADD_TO_CART, PAGE_VIEW, PRODUCT_VIEW, PURCHASE

SOURCE = "app-events"
EVENT_TYPES = {"view": PRODUCT_VIEW, "click": ADD_TO_CART, "signup": PAGE_VIEW}


def bronze_from_app_events(events: DataFrame, ingestion_date: dt.date, user_prefix: str = "s2-") -> DataFrame:
    """Bronze rows, one per event, for ``events`` (``ts``, ``user_id``, ``event_type``, ``value``, ``props``).

    User ids get a prefix, as both sources count from one. Event types take the shop's names, other
    types stay. Views, clicks and purchases name the product whose whole number stands under ``k`` in
    the JSON text ``props``. Only purchases have an amount: ``value`` in cents, NULL if it is no finite number.
    """
    kind = F.col("event_type")
    number = F.get_json_object("props", "$.k")
    product = F.when(kind.isin("view", "click", PURCHASE) & number.rlike(r"^-?[0-9]+$"), F.concat(F.lit("prod_"), number))
    named = F.coalesce(*[F.when(kind == theirs, F.lit(ours)) for theirs, ours in EVENT_TYPES.items()], kind)
    return events.select(
        F.concat(F.lit(user_prefix), F.col("user_id").cast("string")).alias("UserID"),
        F.lit(None).cast("string").alias("SessionID"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("Timestamp"),
        named.alias("EventType"),
        product.alias("ProductID"),
        F.when(kind == PURCHASE, F.col("value").try_cast("decimal(18,2)").cast("string")).alias("Amount"),
        F.when(kind == PURCHASE, F.lit("success")).when(kind == "error", F.lit("failure")).alias("Outcome"),
        F.current_timestamp().alias("ingestion_timestamp"),
        F.lit(SOURCE).alias("source_file"),
        F.lit(ingestion_date).alias("ingestion_date"),
    )


# Reference SQL (DuckDB) for the silver rows of this source over the table ``events``.
APP_EVENTS_SILVER_SQL = """WITH e AS (
  SELECT 's2-' || user_id AS user_id, CAST(NULL AS VARCHAR) AS session_id, ts AS timestamp,
         CASE event_type WHEN 'view' THEN 'product_view' WHEN 'click' THEN 'add_to_cart' WHEN 'signup' THEN 'page_view'
                         ELSE event_type END AS event_type,
         CASE WHEN event_type IN ('view', 'click', 'purchase')
              THEN 'prod_' || nullif(regexp_extract(props, '"k": *(-?[0-9]+) *[,}]', 1), '') END AS product_id,
         CASE WHEN event_type = 'purchase' AND isfinite(value) THEN CAST(value AS DECIMAL(18, 2)) END AS amount,
         CASE event_type WHEN 'purchase' THEN 'success' WHEN 'error' THEN 'failure' END AS outcome,
         DATE '2026-05-31' AS ingestion_date FROM events)
SELECT * FROM e WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  AND NOT (event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL)
  AND NOT (event_type = 'purchase' AND amount IS NULL)"""
