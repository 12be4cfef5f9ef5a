"""Ordered behaviour inside a user or a session: funnels, paths, transitions, abandonment.

"Earlier" and "later" always mean the fact's event order. On a numbered fact that is
``event_id``; on the unnumbered fact rows it is the same order spelled out as a struct of
the numbering columns, which within one user or session gives identical results. Per-user
steps are aggregates and joins in which the rows of each user are spread over several
tasks, so one very active user cannot overload a task. Per-session sequences number the rows in session order over
balanced ranges and join each row to its neighbours, so no session is one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.ratios import half_up_pct, pct_sql
from eventmart.operators.numbering import number_rows, running_max
from eventmart.operators.star import with_star
from eventmart.schema import ADD_TO_CART, FACT_ORDER, PRODUCT_VIEW, PURCHASE

FUNNEL_STEPS = [PRODUCT_VIEW, ADD_TO_CART, PURCHASE]
#: Tasks over which the rows of one user (or session) are spread.
SPREAD = 16


def order_key(fact: DataFrame) -> Column:
    """A comparable column giving the fact's event order."""
    if "event_id" in fact.columns:
        return F.col("event_id")
    return F.struct(*[F.col(c) for c in FACT_ORDER])


def _with_unit_values(rows: DataFrame, per_unit: DataFrame, unit: list[str]) -> DataFrame:
    """``rows`` joined to the one row of their unit, each unit spread over ``SPREAD`` values of ``_part``.

    Group the result by the unit and ``_part`` first: that needs no shuffle and leaves at most
    ``SPREAD`` rows per unit.
    """
    copies = per_unit.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64("_k"), F.lit(SPREAD)).cast("int"))
    return parted.join(copies, [*unit, "_part"])


def _funnel_table(reached: list[DataFrame], steps: list[str]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("users_reached")).select(
            F.lit(i + 1).alias("step"), F.lit(step).alias("event_type"), "users_reached"
        )
        for i, (df, step) in enumerate(zip(reached, steps))
    ]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    # A handful of rows, one per step.
    w = Window.orderBy("step")
    first = F.first("users_reached").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users_reached").over(w)
    return table.select(
        F.col("step").cast("int").alias("step"),
        "event_type",
        "users_reached",
        F.coalesce(prev - F.col("users_reached"), F.lit(0)).cast("bigint").alias("drop_off"),
        half_up_pct(F.col("users_reached"), first).alias("pct_of_first"),
    ).orderBy("step")


def ordered_funnel(fact: DataFrame, steps: list[str] = FUNNEL_STEPS, unit: list[str] = ("user_id",)) -> DataFrame:
    """Units reaching each step in order: step s+1 needs a later row than the first qualifying row of step s.

    Each step is one grouped aggregate (first qualifying row per unit) and one join of that
    per-unit result back to the next step's rows, spread so that no unit is one task's work.
    """
    unit = list(unit)
    rows = fact.where(F.col("timestamp").isNotNull())
    for c in unit:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.select(*unit, "event_type", order_key(fact).alias("_k"))
    reached = []
    current = rows.where(F.col("event_type") == steps[0]).groupBy(*unit).agg(F.min("_k").alias("_first"))
    reached.append(current)
    for step in steps[1:]:
        nxt = (
            _with_unit_values(rows.where(F.col("event_type") == step), current.withColumnRenamed("_first", "_prev"), unit)
            .where(F.col("_k") > F.col("_prev"))
            .groupBy(*unit, "_part")
            .agg(F.min("_k").alias("_first"))
            .groupBy(*unit)
            .agg(F.min("_first").alias("_first"))
        )
        reached.append(nxt)
        current = nxt
    return _funnel_table(reached, steps)


def session_funnel(fact: DataFrame, steps: list[str] = FUNNEL_STEPS) -> DataFrame:
    """The ordered funnel with (session, user) pairs as the unit; rows without a session are left out."""
    return ordered_funnel(fact, steps, unit=("session_id", "user_id"))


def _session_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())


def event_transitions(fact: DataFrame) -> DataFrame:
    """Counts of each event type followed by each type within a (session, user) pair.

    Rows are numbered in (session, user, event order) with the range-partitioned numbering
    and each is joined to the next number, so even a session holding a large share of all
    rows is spread over many tasks; the join key is unique, so it cannot skew.
    """
    tail = ["event_id"] if "event_id" in fact.columns else [c for c in FACT_ORDER if c not in ("user_id", "session_id")]
    rows = _session_rows(fact).select("session_id", "user_id", "event_type", *[c for c in tail if c != "event_type"])
    numbered = number_rows(rows, ["session_id", "user_id", *tail], "_n", 0)
    cur = numbered.select("_n", "session_id", "user_id", F.col("event_type").alias("from_type"))
    nxt = numbered.select(
        (F.col("_n") - 1).alias("_n"),
        F.col("session_id").alias("_s2"),
        F.col("user_id").alias("_u2"),
        F.col("event_type").alias("to_type"),
    )
    pairs = cur.join(nxt, "_n").where((F.col("session_id") == F.col("_s2")) & (F.col("user_id") == F.col("_u2")))
    counts = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))
    # One row per pair of types: a small table.
    leaving = F.sum("transitions").over(Window.partitionBy("from_type"))
    return counts.select(
        "from_type", "to_type", "transitions", half_up_pct(F.col("transitions"), leaving).alias("pct_of_from")
    )


def purchase_paths(fact: DataFrame, depth: int = 3) -> DataFrame:
    """Purchases counted by the types of the ``depth`` rows before them in the session.

    Also counts purchases whose product equals the latest earlier product view in the
    session. Rows are numbered in (session, user, event order), so a session's rows are
    consecutive numbers: the rows before a purchase are found by joining on its number
    minus 1..depth, and the latest earlier view by a running maximum of view numbers over
    the numbering order. Both are joins on unique numbers and balanced ranges, so no
    session, however large, is handled by a single task.
    """
    unit = ["session_id", "user_id"]
    tail = ["event_id"] if "event_id" in fact.columns else [c for c in FACT_ORDER if c not in unit]
    cols = list(dict.fromkeys([*unit, "event_type", "product_id", *tail]))
    rows = _session_rows(fact).select(*cols)
    numbered = number_rows(rows, [*unit, *tail], "_n", 0, keep_ranges=True)
    scanned = running_max(numbered, F.when(F.col("event_type") == PRODUCT_VIEW, F.col("_n")), "_last_view_n")
    buys = scanned.where(F.col("event_type") == PURCHASE).select(
        F.col("_n").alias("_buy"), *unit, F.col("product_id").alias("_bought"), "_last_view_n"
    )
    cells = numbered.select("_n", F.col("session_id").alias("_s"), F.col("user_id").alias("_u"), "event_type", "product_id")
    same_unit = (F.col("_s") == F.col("session_id")) & (F.col("_u") == F.col("user_id"))
    steps = buys.select("_buy", *unit, F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("_k"))
    before = (
        steps.join(cells, steps["_buy"] - steps["_k"] == cells["_n"])
        .where(same_unit)
        .groupBy("_buy")
        .agg(*[F.max(F.when(F.col("_k") == k, F.col("event_type"))).alias(f"_t{k}") for k in range(1, depth + 1)])
    )
    last_view = (
        buys.join(cells, buys["_last_view_n"] == cells["_n"])
        .where(same_unit)
        .select("_buy", F.col("product_id").alias("_viewed"))
    )
    joined = buys.join(before, "_buy", "left").join(last_view, "_buy", "left")
    path = F.concat_ws(" > ", *[F.col(f"_t{k}") for k in range(depth, 0, -1)])
    return joined.groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.when(F.col("_viewed") == F.col("_bought"), F.lit(1))).alias("last_view_matches"),
    )


def cart_abandonment(fact: DataFrame) -> DataFrame:
    """Per product: (session, user, product) units that carted it, and those not buying it afterwards.

    One grouped aggregate per unit (first cart row, last purchase row) decides conversion.
    """
    k = order_key(fact)
    units = (
        fact.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("session_id", "user_id", "product_id")
        .agg(
            F.min(F.when(F.col("event_type") == ADD_TO_CART, k)).alias("_first_cart"),
            F.max(F.when(F.col("event_type") == PURCHASE, k)).alias("_last_buy"),
        )
        .where(F.col("_first_cart").isNotNull())
    )
    abandoned = F.coalesce(F.col("_last_buy") <= F.col("_first_cart"), F.lit(True))
    per_product = units.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carted_sessions"),
        F.count(F.when(abandoned, F.lit(1))).alias("abandoned_sessions"),
    )
    return per_product.select(
        "product_id",
        "carted_sessions",
        "abandoned_sessions",
        half_up_pct("abandoned_sessions", "carted_sessions").alias("abandonment_pct"),
    )


def time_to_first_purchase(fact: DataFrame) -> DataFrame:
    """Per buyer: first activity, first purchase, hours between them and events before the purchase.

    One aggregate finds each user's first time and first purchase; one join of that
    per-user row back to the user's rows counts the earlier events and reads the purchase time.
    """
    rows = fact.where(F.col("timestamp").isNotNull()).select("user_id", "event_type", "timestamp", order_key(fact).alias("_k"))
    firsts = (
        rows.groupBy("user_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.min(F.when(F.col("event_type") == PURCHASE, F.col("_k"))).alias("_first_buy"),
        )
        .where(F.col("_first_buy").isNotNull())
    )
    per_user = (
        _with_unit_values(rows, firsts, ["user_id"])
        .groupBy("user_id", "_part", "first_seen")
        .agg(
            F.count(F.when(F.col("_k") < F.col("_first_buy"), F.lit(1))).alias("_before"),
            F.min(F.when(F.col("_k") == F.col("_first_buy"), F.col("timestamp"))).alias("_bought_at"),
        )
        .groupBy("user_id", "first_seen")
        .agg(F.sum("_before").alias("events_before_first_purchase"), F.min("_bought_at").alias("first_purchase_time"))
    )
    return per_user.select(
        "user_id",
        "first_seen",
        "first_purchase_time",
        (F.timestamp_diff("MICROSECOND", "first_seen", "first_purchase_time") / F.lit(3_600_000_000.0)).alias(
            "hours_to_first_purchase"
        ),
        F.col("events_before_first_purchase").cast("bigint"),
    )


def repeat_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Distribution of whole days between a buyer's consecutive positive purchases.

    Purchases are numbered in (user, time, event order) with the range-partitioned numbering,
    and each is joined to the next number: a buyer with very many purchases is spread over
    several tasks instead of one window partition.
    """
    buys = fact.where(
        (F.col("event_type") == PURCHASE) & (F.col("amount") > 0) & F.col("timestamp").isNotNull()
    )
    tail = ["event_id"] if "event_id" in fact.columns else [c for c in FACT_ORDER if c not in ("timestamp", "user_id")]
    buys = buys.select("user_id", "timestamp", *tail)
    numbered = number_rows(buys, ["user_id", "timestamp", *tail], "_n", 0)
    cur = numbered.select("user_id", "timestamp", "_n")
    nxt = numbered.select(F.col("user_id").alias("_u2"), F.col("timestamp").alias("_t2"), (F.col("_n") - 1).alias("_n"))
    gaps = cur.join(nxt, "_n").where(F.col("user_id") == F.col("_u2"))
    gap_days = F.floor(F.timestamp_diff("SECOND", "timestamp", "_t2") / F.lit(86400)).cast("int")
    return gaps.groupBy(gap_days.alias("gap_days")).agg(
        F.count(F.lit(1)).alias("gaps"), F.count_distinct("user_id").alias("buyers")
    )


# Reference SQL (DuckDB) over the delivery-log tables ---------------------------------------


def _funnel_sql(unit: list[str], extra_filter: str) -> str:
    on = " AND ".join(f"f.{c} = s.{c}" for c in unit)
    cols = ", ".join(unit)
    fcols = ", ".join(f"f.{c}" for c in unit)
    return with_star(
        f""", f AS (SELECT * FROM fact WHERE timestamp IS NOT NULL {extra_filter}),
s1 AS (SELECT {cols}, min(event_id) AS k FROM f WHERE event_type = 'product_view' GROUP BY {cols}),
s2 AS (SELECT {fcols}, min(f.event_id) AS k FROM f JOIN s1 s ON {on} AND f.event_id > s.k
       WHERE f.event_type = 'add_to_cart' GROUP BY {fcols}),
s3 AS (SELECT {fcols}, min(f.event_id) AS k FROM f JOIN s2 s ON {on} AND f.event_id > s.k
       WHERE f.event_type = 'purchase' GROUP BY {fcols}),
c AS (SELECT 1 AS step, 'product_view' AS event_type, (SELECT count(*) FROM s1) AS n
      UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM s3))
SELECT CAST(step AS INTEGER) AS step, event_type, n AS users_reached,
       CAST(coalesce(lag(n) OVER (ORDER BY step) - n, 0) AS BIGINT) AS drop_off,
       {pct_sql('n', 'first_n')} AS pct_of_first
FROM c, (SELECT n AS first_n FROM c WHERE step = 1)"""
    )


ORDERED_FUNNEL_SQL = _funnel_sql(["user_id"], "")
SESSION_FUNNEL_SQL = _funnel_sql(["session_id", "user_id"], "AND session_id IS NOT NULL")

EVENT_TRANSITIONS_SQL = with_star(
    f""", t AS (SELECT event_type AS from_type,
                   lead(event_type) OVER (PARTITION BY session_id, user_id ORDER BY event_id) AS to_type
            FROM fact WHERE timestamp IS NOT NULL AND session_id IS NOT NULL),
c AS (SELECT from_type, to_type, count(*) AS transitions FROM t WHERE to_type IS NOT NULL GROUP BY 1, 2)
SELECT from_type, to_type, transitions,
       {pct_sql('transitions', 'sum(transitions) OVER (PARTITION BY from_type)')} AS pct_of_from FROM c"""
)

PURCHASE_PATHS_SQL = with_star(
    """, r AS (SELECT *,
         concat_ws(' > ', lag(event_type, 3) OVER w, lag(event_type, 2) OVER w, lag(event_type, 1) OVER w) AS path,
         (SELECT p.product_id FROM fact p WHERE p.session_id = fact.session_id AND p.user_id = fact.user_id
            AND p.timestamp IS NOT NULL AND p.event_type = 'product_view' AND p.event_id < fact.event_id
          ORDER BY p.event_id DESC LIMIT 1) AS last_view
       FROM fact WHERE timestamp IS NOT NULL AND session_id IS NOT NULL
       WINDOW w AS (PARTITION BY session_id, user_id ORDER BY event_id))
SELECT path, count(*) AS purchases, count(*) FILTER (WHERE last_view = product_id) AS last_view_matches
FROM r WHERE event_type = 'purchase' GROUP BY path"""
)

CART_ABANDONMENT_SQL = with_star(
    f""", u AS (SELECT session_id, user_id, product_id,
              min(event_id) FILTER (WHERE event_type = 'add_to_cart') AS first_cart,
              max(event_id) FILTER (WHERE event_type = 'purchase') AS last_buy
       FROM fact WHERE timestamp IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
       GROUP BY 1, 2, 3)
SELECT product_id, count(*) AS carted_sessions,
       count(*) FILTER (WHERE last_buy IS NULL OR last_buy < first_cart) AS abandoned_sessions,
       {pct_sql("count(*) FILTER (WHERE last_buy IS NULL OR last_buy < first_cart)", "count(*)")} AS abandonment_pct
FROM u WHERE first_cart IS NOT NULL GROUP BY product_id"""
)

TIME_TO_FIRST_PURCHASE_SQL = with_star(
    """, f AS (SELECT * FROM fact WHERE timestamp IS NOT NULL),
u AS (SELECT user_id, min(timestamp) AS first_seen,
             min(event_id) FILTER (WHERE event_type = 'purchase') AS first_buy FROM f GROUP BY 1)
SELECT u.user_id, u.first_seen, b.timestamp AS first_purchase_time,
       epoch_us(b.timestamp - u.first_seen) / 3600000000.0 AS hours_to_first_purchase,
       (SELECT count(*) FROM f x WHERE x.user_id = u.user_id AND x.event_id < u.first_buy) AS events_before_first_purchase
FROM u JOIN fact b ON b.event_id = u.first_buy"""
)

REPEAT_PURCHASE_GAPS_SQL = with_star(
    """, p AS (SELECT user_id, timestamp,
              lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, event_id) AS nxt
       FROM fact WHERE event_type = 'purchase' AND amount > 0 AND timestamp IS NOT NULL)
SELECT CAST(floor(epoch_us(nxt - timestamp) / 1000000 / 86400) AS INTEGER) AS gap_days,
       count(*) AS gaps, count(DISTINCT user_id) AS buyers
FROM p WHERE nxt IS NOT NULL GROUP BY 1"""
)
