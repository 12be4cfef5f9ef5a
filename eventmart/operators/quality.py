"""Data-quality checks on every layer, each returning a small table of measured values.

Checks report; they never filter or repair data. Most run as a single aggregate over one
layer (conditional counts), so a check costs one scan of the layer it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.parsing import is_missing
from eventmart.functions.ratios import half_up_pct, pct_sql
from eventmart.operators.clean import RULES, first_failed_rule, rejected_condition
from eventmart.operators.star import with_star
from eventmart.schema import PURCHASE, RAW_FIELDS


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def _stack(one_row: DataFrame, names: list[str], label: str, value_cols: dict[str, list[str]]) -> DataFrame:
    """Turn a one-row aggregate into one row per name (an unpivot of a single row)."""
    items = []
    for i, name in enumerate(names):
        fields = [F.lit(i + 1).alias("_ord"), F.lit(name).alias(label)]
        fields += [F.col(cols[i]).alias(out) for out, cols in value_cols.items()]
        items.append(F.struct(*fields))
    return one_row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def dq_record_counts(raw: DataFrame, bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows per layer: raw, bronze, silver, rejected and fact; reported, not forced to agree."""
    layer_counts = bronze.agg(F.count(F.lit(1)).alias("bronze"), _count_if(rejected_condition()).alias("rejected"))
    raw_n = raw.select(F.count(F.lit(1))).scalar()
    silver_n = silver.select(F.count(F.lit(1))).scalar()
    fact_n = fact.select(F.count(F.lit(1))).scalar()
    row = layer_counts.select(raw_n.alias("raw"), "bronze", silver_n.alias("silver"), "rejected", fact_n.alias("fact"))
    names = ["raw", "bronze", "silver", "rejected", "fact"]
    return _stack(row, names, "layer", {"row_count": names}).select("layer", F.col("row_count").cast("bigint"))


def dq_column_profile(bronze: DataFrame) -> DataFrame:
    """Per raw field: rows, missing values (NULL or empty) and percent filled, in one scan."""
    row = bronze.agg(
        F.count(F.lit(1)).alias("rows"), *[_count_if(is_missing(c)).alias(f"m_{c}") for c in RAW_FIELDS]
    )
    stacked = _stack(
        row.select(*[F.col("rows").alias(f"r_{c}") for c in RAW_FIELDS], *[f"m_{c}" for c in RAW_FIELDS]),
        RAW_FIELDS,
        "column_name",
        {"row_count": [f"r_{c}" for c in RAW_FIELDS], "missing_count": [f"m_{c}" for c in RAW_FIELDS]},
    )
    return stacked.select(
        "column_name",
        "row_count",
        "missing_count",
        half_up_pct(F.col("row_count") - F.col("missing_count"), F.col("row_count")).alias("completeness_pct"),
    )


def dq_rule_violations(bronze: DataFrame) -> DataFrame:
    """Rejected rows counted by the first rule they fail; four rows, zero counts included."""
    names = [name for name, _ in RULES]
    first = first_failed_rule()
    row = bronze.agg(F.count(F.lit(1)).alias("_rows"), *[_count_if(first == F.lit(n)).alias(n) for n in names])
    stacked = _stack(
        row.select("_rows", *names, *[F.col("_rows").alias(f"_rows_{i}") for i in range(len(names))]),
        names,
        "rule",
        {"rejected_rows": names, "_all": [f"_rows_{i}" for i in range(len(names))]},
    )
    return stacked.select(
        F.col("_ord").cast("int").alias("rule_order"),
        "rule",
        "rejected_rows",
        half_up_pct("rejected_rows", "_all").alias("pct_of_rows"),
    )


# Dimensions with their key columns and whether a NULL key counts as a value.
DIMENSION_KEYS = [
    ("users", ["user_id"], True),
    ("sessions", ["session_id", "user_id"], True),
    ("products", ["product_id"], False),
    ("event_types", ["event_type"], True),
    ("time", ["timestamp"], True),
]


def _distinct_keys(df: DataFrame, keys: list[str], null_is_value: bool):
    if null_is_value:
        return F.count_distinct(F.struct(*keys))
    return F.count_distinct(*keys)


def dq_dimension_cardinality(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, distinct keys in it, and distinct keys the fact uses."""
    fact = star["events"]
    parts = []
    for name, keys, null_is_value in DIMENSION_KEYS:
        dim = star[name]
        dim_stats = dim.agg(
            F.count(F.lit(1)).alias("row_count"), _distinct_keys(dim, keys, null_is_value).alias("distinct_keys")
        )
        fact_keys = fact.select(_distinct_keys(fact, keys, null_is_value)).scalar()
        parts.append(dim_stats.select(F.lit(name).alias("dimension"), "row_count", "distinct_keys", fact_keys.alias("fact_distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_fact_integrity(fact: DataFrame) -> DataFrame:
    """Duplicate and missing ids, NULL required keys, NULL times and purchases without an amount."""
    stats = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("event_id").alias("_distinct"),
        F.max("event_id").alias("_max"),
        _count_if(F.col("user_id").isNull()).alias("null_user_ids"),
        _count_if(F.col("event_type").isNull()).alias("null_event_types"),
        _count_if(F.col("timestamp").isNull()).alias("null_times"),
        _count_if((F.col("event_type") == PURCHASE) & F.col("amount").isNull()).alias("purchases_without_amount"),
    )
    return stats.select(
        "fact_rows",
        (F.col("fact_rows") - F.col("_distinct")).alias("duplicate_ids"),
        F.coalesce(F.col("_max") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("missing_ids"),
        "null_user_ids",
        "null_event_types",
        "null_times",
        "purchases_without_amount",
    )


def dq_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows whose non-NULL key has no matching dimension row (anti-joins)."""
    fact = star["events"]
    parts = []
    for name, keys, _ in DIMENSION_KEYS:
        rows = fact.select(*keys)
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
        dim = star[name].select(*keys)
        for k in keys:
            dim = dim.where(F.col(k).isNotNull())
        orphans = rows.join(dim.distinct(), keys, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(F.lit(name).alias("dimension"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_faults(star: dict[str, DataFrame]) -> DataFrame:
    """Per gold table: repeated keys, keys that the fact uses but the table lacks, and fact rows left without one.

    For the fact itself the keys are its ids, which must run from 1 without gaps. ``passed`` is true
    when nothing was found. A publish that was cut off or ran twice shows up here.
    """
    fact, parts = star["events"], []
    for name, keys, _ in DIMENSION_KEYS:
        known = star[name].select(*keys).dropna().distinct()
        missing = fact.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).join(known, keys, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("missing_keys"), F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows")).withColumn("table_name", F.lit(name)))
    unmatched = parts[0]
    for part in parts[1:]:
        unmatched = unmatched.unionByName(part)
    repeated = dq_dimension_cardinality(star).select(
        F.col("dimension").alias("table_name"), (F.col("row_count") - F.col("distinct_keys")).alias("duplicate_keys")
    )
    ids = dq_fact_integrity(fact).select(
        F.lit("events").alias("table_name"), F.col("duplicate_ids").alias("duplicate_keys"), F.col("missing_ids").alias("missing_keys"),
        F.lit(0).cast("bigint").alias("orphan_rows"),
    )
    counts = ["duplicate_keys", "missing_keys", "orphan_rows"]
    found = repeated.join(unmatched, "table_name").select("table_name", *counts).unionByName(ids)
    return found.withColumn("passed", F.greatest(*counts) == 0)


def dq_late_events(silver: DataFrame) -> DataFrame:
    """Per batch: rows older than the same user's latest event delivered in an earlier batch.

    The bar is computed on (user, batch) maxima, a table with one row per user and batch,
    and joined back to the rows; NULL times never count and never set the bar.
    """
    timed = silver.where(F.col("timestamp").isNotNull())
    per_batch = timed.groupBy("user_id", "ingestion_date").agg(F.max("timestamp").alias("_max"))
    earlier = Window.partitionBy("user_id").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    bars = per_batch.select("user_id", "ingestion_date", F.max("_max").over(earlier).alias("_bar")).where(
        F.col("_bar").isNotNull()
    )
    late = (
        timed.join(bars, ["user_id", "ingestion_date"])
        .where(F.col("timestamp") < F.col("_bar"))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    rows = silver.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(late, "ingestion_date", "left")
    return out.select(
        "ingestion_date",
        "rows",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        half_up_pct(F.coalesce("late_rows", F.lit(0)), F.col("rows")).alias("late_pct"),
    ).orderBy("ingestion_date")


def short_files(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Deliveries that hold fewer lines than their sender declared, each delivery counted by itself."""
    landed = feed_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    return feed_files.join(landed, "file_id", "left").where(F.coalesce("landed_rows", F.lit(0)) < F.col("declared_rows"))


def _line_digest() -> list:
    """128 bits that tell raw lines apart; a line is many times as long. Hashes skip NULLs, so their places are hashed too."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in RAW_FIELDS])
    return [F.xxhash64(missing, *RAW_FIELDS), F.xxhash64(F.lit(1), missing, *RAW_FIELDS)]


def quality_metrics(
    bronze: DataFrame, silver: DataFrame, late: DataFrame, foreign_keys: DataFrame, short: DataFrame
) -> DataFrame:
    """The measured value of every data-quality metric, one row per metric; ``short`` as from ``short_files``."""
    b = bronze.agg(
        F.count(F.lit(1)).alias("_bronze"),
        _count_if(rejected_condition()).alias("_rejected"),
    )
    distinct_lines = bronze.select(F.count_distinct(*_line_digest())).scalar()
    s = silver.agg(
        F.count(F.lit(1)).alias("_silver"),
        _count_if(F.col("timestamp").isNull()).alias("_null_time"),
        _count_if(F.col("event_type") == PURCHASE).alias("_purchases"),
        _count_if((F.col("event_type") == PURCHASE) & F.col("amount").isNull()).alias("_bad_amount"),
        _count_if(F.col("session_id").isNull()).alias("_null_session"),
    )
    late_rows = late.select(F.sum("late_rows")).scalar()
    orphans = foreign_keys.select(F.sum("orphan_rows")).scalar()

    def rate(num, den):
        return F.when(den != 0, num.cast("double") / den.cast("double"))

    row = b.select("_bronze", "_rejected", *[s.select(F.col(c)).scalar().alias(c) for c in s.columns])
    values = {
        "reject_rate": rate(F.col("_rejected"), F.col("_bronze")),
        "unparseable_time_rate": rate(F.col("_null_time"), F.col("_silver")),
        "unusable_amount_rate": rate(F.col("_bad_amount"), F.col("_purchases")),
        "late_event_rate": rate(F.coalesce(late_rows, F.lit(0)), F.col("_silver")),
        "orphan_fact_rows": F.coalesce(orphans, F.lit(0)).cast("double"),
        "duplicate_line_rate": rate(F.col("_bronze") - distinct_lines, F.col("_bronze")),
        "short_file_count": short.select(F.count(F.lit(1))).scalar().cast("double"),
        "null_session_rate": rate(F.col("_null_session"), F.col("_silver")),
    }
    names = list(values)
    wide = row.select(*[v.alias(n) for n, v in values.items()])
    return _stack(wide, names, "metric", {"value": names}).select("metric", F.col("value").cast("double"))


def dq_thresholds(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per configured limit: the metric's value, the limit, severity and pass/fail.

    Passing means no limit is set, or the value is at most the limit; a missing value fails.
    The limits table is small configuration, so it drives a left join onto the metrics.
    """
    joined = limits.join(metrics, "metric", "left")
    passed = F.when(F.col("limit_value").isNull() | F.isnan("limit_value"), F.lit(True)).otherwise(
        F.coalesce(F.col("value") <= F.col("limit_value"), F.lit(False))
    )
    return joined.select(
        "metric",
        "value",
        F.when(~F.isnan("limit_value"), F.col("limit_value")).cast("double").alias("limit_value"),
        "severity",
        passed.alias("passed"),
    )


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------

_REJECT_RULE_SQL = """CASE WHEN UserID IS NULL THEN 'missing_user'
     WHEN EventType IS NULL THEN 'missing_event_type'
     WHEN EventType IN ('product_view', 'add_to_cart', 'purchase') AND ProductID IS NULL THEN 'missing_product'
     WHEN EventType = 'purchase' AND Amount IS NULL THEN 'missing_amount' END"""

DQ_RECORD_COUNTS_SQL = with_star(
    f"""SELECT layer, row_count FROM (
  SELECT 1 AS o, 'raw' AS layer, (SELECT count(*) FROM feed_lines) AS row_count
  UNION ALL SELECT 2, 'bronze', (SELECT count(*) FROM bronze)
  UNION ALL SELECT 3, 'silver', (SELECT count(*) FROM silver)
  UNION ALL SELECT 4, 'rejected', (SELECT count(*) FROM bronze WHERE ({_REJECT_RULE_SQL}) IS NOT NULL)
  UNION ALL SELECT 5, 'fact', (SELECT count(*) FROM fact))"""
)

DQ_COLUMN_PROFILE_SQL = with_star(
    "SELECT column_name, row_count, missing_count, "
    + pct_sql("row_count - missing_count", "row_count")
    + " AS completeness_pct FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS missing_count FROM bronze"
        for c in RAW_FIELDS
    )
    + ")"
)

DQ_RULE_VIOLATIONS_SQL = with_star(
    f""", r AS (SELECT {_REJECT_RULE_SQL} AS rule FROM bronze),
names AS (SELECT * FROM (VALUES (1, 'missing_user'), (2, 'missing_event_type'), (3, 'missing_product'),
                                (4, 'missing_amount')) t(rule_order, rule))
SELECT CAST(names.rule_order AS INTEGER) AS rule_order, names.rule,
       (SELECT count(*) FROM r WHERE r.rule = names.rule) AS rejected_rows,
       {pct_sql('(SELECT count(*) FROM r WHERE r.rule = names.rule)', '(SELECT count(*) FROM r)')} AS pct_of_rows
FROM names"""
)

_DIMS_SQL = """, users AS (SELECT user_id, min(timestamp) AS f, max(timestamp) AS l, count(session_id) AS n FROM silver GROUP BY 1),
sessions AS (SELECT session_id, user_id FROM silver GROUP BY 1, 2),
products AS (SELECT DISTINCT product_id FROM silver WHERE product_id IS NOT NULL),
event_types AS (SELECT DISTINCT event_type FROM silver),
times AS (SELECT DISTINCT timestamp FROM silver)"""

DQ_DIMENSION_CARDINALITY_SQL = with_star(
    _DIMS_SQL
    + """
SELECT 'users' AS dimension, (SELECT count(*) FROM users) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM users)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM fact)) AS fact_distinct_keys
UNION ALL SELECT 'sessions', (SELECT count(*) FROM sessions),
       (SELECT count(*) FROM (SELECT DISTINCT session_id, user_id FROM sessions)),
       (SELECT count(*) FROM (SELECT DISTINCT session_id, user_id FROM fact))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(DISTINCT product_id) FROM products),
       (SELECT count(DISTINCT product_id) FROM fact)
UNION ALL SELECT 'event_types', (SELECT count(*) FROM event_types),
       (SELECT count(*) FROM (SELECT DISTINCT event_type FROM event_types)),
       (SELECT count(*) FROM (SELECT DISTINCT event_type FROM fact))
UNION ALL SELECT 'time', (SELECT count(*) FROM times), (SELECT count(*) FROM (SELECT DISTINCT timestamp FROM times)),
       (SELECT count(*) FROM (SELECT DISTINCT timestamp FROM fact))"""
)

DQ_FACT_INTEGRITY_SQL = with_star(
    """SELECT count(*) AS fact_rows, count(*) - count(DISTINCT event_id) AS duplicate_ids,
       coalesce(max(event_id) - count(DISTINCT event_id), 0) AS missing_ids,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids,
       count(*) FILTER (WHERE event_type IS NULL) AS null_event_types,
       count(*) FILTER (WHERE timestamp IS NULL) AS null_times,
       count(*) FILTER (WHERE event_type = 'purchase' AND amount IS NULL) AS purchases_without_amount FROM fact"""
)

DQ_FOREIGN_KEYS_SQL = with_star(
    _DIMS_SQL
    + """
SELECT 'users' AS dimension, (SELECT count(*) FROM fact f WHERE f.user_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM users d WHERE d.user_id = f.user_id)) AS orphan_rows
UNION ALL SELECT 'sessions', (SELECT count(*) FROM fact f WHERE f.session_id IS NOT NULL AND f.user_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM sessions d WHERE d.session_id = f.session_id AND d.user_id = f.user_id))
UNION ALL SELECT 'products', (SELECT count(*) FROM fact f WHERE f.product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM products d WHERE d.product_id = f.product_id))
UNION ALL SELECT 'event_types', (SELECT count(*) FROM fact f WHERE f.event_type IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM event_types d WHERE d.event_type = f.event_type))
UNION ALL SELECT 'time', (SELECT count(*) FROM fact f WHERE f.timestamp IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM times d WHERE d.timestamp = f.timestamp))"""
)

_LATE_CTES = """, t AS (SELECT * FROM silver WHERE timestamp IS NOT NULL),
pb AS (SELECT user_id, ingestion_date, max(timestamp) AS m FROM t GROUP BY 1, 2),
bars AS (SELECT user_id, ingestion_date,
                max(m) OVER (PARTITION BY user_id ORDER BY ingestion_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bar
         FROM pb),
late AS (SELECT t.ingestion_date, count(*) AS n FROM t JOIN bars USING (user_id, ingestion_date)
         WHERE t.timestamp < bars.bar GROUP BY 1),
per_batch AS (SELECT ingestion_date, count(*) AS rows FROM silver GROUP BY 1)"""

DQ_LATE_EVENTS_SQL = with_star(
    _LATE_CTES
    + f"""
SELECT p.ingestion_date, p.rows, coalesce(late.n, 0) AS late_rows, {pct_sql('coalesce(late.n, 0)', 'p.rows')} AS late_pct
FROM per_batch p LEFT JOIN late USING (ingestion_date)"""
)

DQ_THRESHOLDS_SQL = with_star(
    _LATE_CTES
    + _DIMS_SQL
    + f""", m AS (
  SELECT 'reject_rate' AS metric,
         (SELECT count(*) FROM bronze WHERE ({_REJECT_RULE_SQL}) IS NOT NULL) / nullif((SELECT count(*) FROM bronze), 0) AS value
  UNION ALL SELECT 'unparseable_time_rate',
         (SELECT count(*) FROM silver WHERE timestamp IS NULL) / nullif((SELECT count(*) FROM silver), 0)
  UNION ALL SELECT 'unusable_amount_rate',
         (SELECT count(*) FROM silver WHERE event_type = 'purchase' AND amount IS NULL)
         / nullif((SELECT count(*) FROM silver WHERE event_type = 'purchase'), 0)
  UNION ALL SELECT 'late_event_rate', (SELECT coalesce(sum(n), 0) FROM late) / nullif((SELECT count(*) FROM silver), 0)
  UNION ALL SELECT 'orphan_fact_rows', CAST(
         (SELECT count(*) FROM fact f WHERE f.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users d WHERE d.user_id = f.user_id))
       + (SELECT count(*) FROM fact f WHERE f.session_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM sessions d WHERE d.session_id = f.session_id AND d.user_id = f.user_id))
       + (SELECT count(*) FROM fact f WHERE f.product_id IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM products d WHERE d.product_id = f.product_id))
       + (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM event_types d WHERE d.event_type = f.event_type))
       + (SELECT count(*) FROM fact f WHERE f.timestamp IS NOT NULL AND NOT EXISTS
            (SELECT 1 FROM times d WHERE d.timestamp = f.timestamp)) AS DOUBLE)
  UNION ALL SELECT 'duplicate_line_rate',
         ((SELECT count(*) FROM bronze) - (SELECT count(*) FROM (SELECT DISTINCT UserID, SessionID, Timestamp, EventType,
             ProductID, Amount, Outcome FROM bronze))) / nullif((SELECT count(*) FROM bronze), 0)
  UNION ALL SELECT 'short_file_count', CAST((SELECT count(*) FROM feed_files f WHERE f.declared_rows IS NOT NULL
         AND (SELECT count(*) FROM feed_lines l WHERE l.file_id = f.file_id) < f.declared_rows) AS DOUBLE)
  UNION ALL SELECT 'null_session_rate',
         (SELECT count(*) FROM silver WHERE session_id IS NULL) / nullif((SELECT count(*) FROM silver), 0))
SELECT q.metric, CAST(m.value AS DOUBLE) AS value, CASE WHEN isnan(q.limit_value) THEN NULL ELSE q.limit_value END AS limit_value,
       q.severity,
       CASE WHEN q.limit_value IS NULL OR isnan(q.limit_value) THEN true
            ELSE coalesce(m.value <= q.limit_value, false) END AS passed
FROM quality_limits q LEFT JOIN m USING (metric)"""
)
