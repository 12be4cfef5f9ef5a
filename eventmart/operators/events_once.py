"""One row per real event: spellings unified before typing, copies of an event merged.

Collectors write the same event in several ways (padded ids, upper-case types, amounts with
thousands separators) and may send it twice. Events are compared only after every field has one
canonical form, so a re-delivered file or a double fire adds a copy, never an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.parsing import parse_amount
from eventmart.operators.clean import SILVER_FROM_FEED_SQL, first_failed_rule, type_silver
from eventmart.schema import AUDIT_FIELDS, RAW_FIELDS

EVENT = ["user_id", "session_id", "timestamp", "event_type", "product_id", "amount", "outcome"]

GROUPED_AMOUNT = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"


def _present(c: Column) -> Column:
    """The text without outer blanks; NULL when nothing or the word ``null`` is left."""
    text = F.trim(c)
    return F.when(~F.lower(text).isin("", "null"), text)


def unified_fields() -> dict[str, Column]:
    """The seven raw fields in their canonical spelling; an amount that is no number becomes NULL."""
    field = {name: _present(F.col(name)) for name in RAW_FIELDS}
    field["ProductID"] = F.upper(_present(F.substring_index("ProductID", "?", 1)))
    field["UserID"] = F.regexp_replace(field["UserID"], r"^([0-9]+)\.0$", "$1")
    field["EventType"], field["Outcome"] = F.lower(field["EventType"]), F.lower(field["Outcome"])
    field["Timestamp"] = F.regexp_replace(field["Timestamp"], DAY_FIRST_TIME, "$3-$2-$1 $4:00")
    amount = field["Amount"]
    amount = F.when(amount.rlike(GROUPED_AMOUNT), F.replace(amount, F.lit(","), F.lit(""))).otherwise(amount)
    field["Amount"] = F.when(parse_amount(amount).isNotNull(), amount)
    return field


def unify(bronze: DataFrame) -> DataFrame:
    """Bronze rows in canonical spelling, with the first rule that each fails in ``rule`` and the row as landed in ``landed``."""
    landed = F.struct(*RAW_FIELDS, *AUDIT_FIELDS)
    fields = [c.alias(name) for name, c in unified_fields().items()]
    return bronze.select(*fields, *AUDIT_FIELDS, landed.alias("landed")).withColumn("rule", first_failed_rule())


def rejected_as_landed(unified: DataFrame) -> DataFrame:
    """The bronze rows that fail a rule even in canonical spelling, unchanged, with that ``rule``."""
    return unified.where("rule IS NOT NULL").select("landed.*", "rule")


def merge_copies(unified: DataFrame) -> DataFrame:
    """One row per event: its seven values, how many rows reported it, and the earliest batch that did.

    NULL equals NULL. Rows go to the task of their event before they are counted, so that no task
    holds all the events of the files it reads; an event sent very often takes that task time, not memory.
    """
    typed = type_silver(unified.where("rule IS NULL")).select(*EVENT, "ingestion_date")
    return typed.repartition(*EVENT).groupBy(*EVENT).agg(F.count(F.lit(1)).alias("copies"), F.min("ingestion_date").alias("first_ingestion_date"))


# Reference SQL (DuckDB) over the delivery-log tables.
EVENTS_ONCE_SQL = (
    "WITH"
    + SILVER_FROM_FEED_SQL
    + r""",
trimmed AS (
  SELECT ingestion_date, trim(UserID, ' ') AS u, trim(SessionID, ' ') AS s, trim(Timestamp, ' ') AS t, trim(EventType, ' ') AS e,
         trim(split_part(ProductID, '?', 1), ' ') AS p, trim(Amount, ' ') AS a, trim(Outcome, ' ') AS o
  FROM bronze
),
unified AS (
  SELECT ingestion_date,
         CASE WHEN lower(u) NOT IN ('', 'null') THEN regexp_replace(u, '^([0-9]+)\.0$', '\1') END AS user_id,
         CASE WHEN lower(s) NOT IN ('', 'null') THEN s END AS session_id,
         CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]')
              THEN TRY_CAST(t[7:10] || '-' || t[4:5] || '-' || t[1:2] || ' ' || t[12:16] || ':00' AS TIMESTAMP)
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
              THEN TRY_CAST(t AS TIMESTAMP) END AS timestamp,
         CASE WHEN lower(e) NOT IN ('', 'null') THEN lower(e) END AS event_type,
         CASE WHEN lower(p) NOT IN ('', 'null') THEN upper(p) END AS product_id,
         CASE WHEN regexp_full_match(a, '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{1,2})?') THEN TRY_CAST(replace(a, ',', '') AS DECIMAL(18,2))
              WHEN regexp_full_match(a, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS amount,
         CASE WHEN lower(o) NOT IN ('', 'null') THEN lower(o) END AS outcome
  FROM trimmed
)
SELECT user_id, session_id, timestamp, event_type, product_id, amount, outcome,
       count(*) AS copies, min(ingestion_date) AS first_ingestion_date
FROM unified
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  AND NOT (event_type IN ('product_view', 'add_to_cart', 'purchase') AND product_id IS NULL)
  AND NOT (event_type = 'purchase' AND amount IS NULL)
GROUP BY ALL"""
)
