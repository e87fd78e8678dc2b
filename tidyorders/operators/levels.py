"""Reports over time and over every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyorders.operators.dedup import keep_top
from tidyorders.operators.dimensions import SENTINEL_DATE
from tidyorders.operators.reports import line_value, revenue_sum

ACTIVE_DAYS = 28


def revenue_cube(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, lines and exact distinct customers at each of the eight levels of category, state and month.

    Lines are first added up per customer and cell. A customer has several cells in most rows of a
    level and counts in the first of them only. Sorting a customer's cells in three ways finds these
    for all levels, so no task has to remember every customer at every level.
    """
    dims = ["category", "state", "month"]
    lines = (
        items.join(products.select("product_id", "category"), "product_id")
        .join(orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month")), "order_id")
        .join(customers.select("customer_id", "state"), "customer_id")
    )
    cells = lines.groupBy("customer_id", *dims).agg(F.sum(line_value()).alias("revenue"), F.count("*").alias("lines"))
    # Each order of the dimensions serves the levels that it begins with.
    for order in (["category", "state", "month"], ["state", "month", "category"], ["month", "category", "state"]):
        for kept in range(len(dims)):
            first = _first([d for d in dims if d in order[:kept]])
            if first not in cells.columns:
                place = F.row_number().over(Window.partitionBy("customer_id", *order[:kept]).orderBy(*order[kept:]))
                cells = cells.withColumn(first, (place == 1).cast("long"))
    cells = cells.withColumn(_first(dims), F.lit(1).cast("long"))
    levels = [[d for n, d in enumerate(dims) if kept >> n & 1] for kept in range(8)]
    chosen = [F.struct(F.struct(F.lit(",".join(level) or "total").alias("level"), *(F.col(d) if d in level else F.lit(None).cast(cells.schema[d].dataType).alias(d) for d in dims)).alias("at"), F.col(_first(level)).alias("first")) for level in levels]
    placed = cells.select("revenue", "lines", F.inline(F.array(*chosen)))
    totals = placed.groupBy("at").agg(
        revenue_sum(F.col("revenue")).alias("revenue"), F.sum("lines").alias("lines"), F.sum("first").alias("customers")
    )
    return totals.select("at.*", "revenue", "lines", "customers")


def _first(level: list[str]) -> str:
    """The column that marks a customer's first cell in each row of a level."""
    return "_".join(["first", *level])


def _calendar(days: DataFrame, day: str) -> DataFrame:
    """Every day from the first to the last."""
    ends = days.agg(F.min(day).alias("a"), F.max(day).alias("b")).where("a IS NOT NULL")
    return ends.select(F.explode(F.sequence("a", "b")).alias(day))


def active_customers_by_day(orders: DataFrame) -> DataFrame:
    """Customers with an order in the last 28 days, for each day, with those gained and lost since the day before.

    Each customer's order days are merged into spans of activity. Only the ends of the spans are counted per
    day and added up, so no day looks at the orders of 28 days.
    """
    days = orders.where(F.col("order_date") != SENTINEL_DATE).select("customer_id", F.col("order_date").alias("day")).distinct()
    own = Window.partitionBy("customer_id").orderBy("day")
    before, after = F.datediff("day", F.lag("day").over(own)), F.datediff(F.lead("day").over(own), "day")
    ends = days.select(
        "day",
        F.coalesce(before > ACTIVE_DAYS, F.lit(True)).alias("starts"),
        F.coalesce(after > ACTIVE_DAYS, F.lit(True)).alias("ends"),
    )
    gained = ends.where("starts").groupBy("day").agg(F.count("*").alias("gained"))
    lost = ends.where("ends").groupBy(F.date_add("day", ACTIVE_DAYS).alias("day")).agg(F.count("*").alias("lost"))
    counts = _calendar(days, "day").join(gained, "day", "left").join(lost, "day", "left").fillna(0, ["gained", "lost"])
    # One row per day of the calendar, so a single task can add them up.
    active = F.sum(F.col("gained") - F.col("lost")).over(Window.orderBy("day"))
    return counts.select("day", active.alias("active_customers"), "gained", "lost").where("active_customers > 0 OR lost > 0")


def order_status_by_day(staged: DataFrame, files: DataFrame) -> DataFrame:
    """How many orders stood in each status at the end of every day on which a file came.

    An order only counts on days that change its status, as a step up there and a step down where it was.
    The steps are then added up over the days.
    """
    meta = files.select("file_id", "received_at", F.to_date("received_at").alias("day"))
    lines = staged.where("order_id IS NOT NULL").select("order_id", "row_seq", "file_id", "clean_status").join(meta, "file_id")
    last = keep_top(lines, ["order_id", "day"], [F.col("received_at").desc(), F.col("row_seq").desc()])
    before = F.lag("clean_status").over(Window.partitionBy("order_id").orderBy("day"))
    moves = last.select("day", F.col("clean_status").alias("to"), before.alias("from"))
    step = F.explode(F.array(F.struct(F.col("to").alias("status"), F.lit(1).alias("n")), F.struct(F.col("from").alias("status"), F.lit(-1).alias("n"))))
    steps = moves.select("day", step.alias("s")).select("day", "s.*").where("status IS NOT NULL").groupBy("day", "status").agg(F.sum("n").alias("n"))
    # Four statuses and the days of the calendar: small, whatever the number of orders.
    grid = meta.select("day").distinct().join(F.broadcast(steps.select("status").distinct()), how="cross")
    total = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("status").orderBy("day"))
    return grid.join(steps, ["day", "status"], "left").select("day", "status", total.alias("orders")).where("orders > 0")


def delivery_gaps(staged: DataFrame, files: DataFrame, days: int = 7) -> DataFrame:
    """Periods of more than ``days`` days in which a source delivered nothing, and what came later of their orders.

    The gaps of a source don't overlap, so each of their days leads to one gap, and lines find it by an
    equal date instead of a comparison with every gap.
    """
    order = Window.partitionBy("source_system").orderBy("received_at", "file_id")
    gaps = (
        files.select("source_system", F.col("received_at").alias("gap_start"), F.lead("received_at").over(order).alias("gap_end"))
        .where(F.col("gap_end") > F.col("gap_start") + F.make_dt_interval(F.lit(days)))
    )
    inside = F.explode(F.sequence(F.date_add(F.to_date("gap_start"), 1), F.date_sub(F.to_date("gap_end"), 1)))
    dated = gaps.select("source_system", "gap_start", inside.alias("clean_order_date"))
    lines = staged.select("file_id", "order_id", "clean_order_date").join(files.select("file_id", "source_system", "received_at"), "file_id")
    found = lines.join(dated, ["source_system", "clean_order_date"]).groupBy("source_system", "gap_start").agg(
        F.count("*").alias("lines"), F.countDistinct("order_id").alias("orders"), F.min("received_at").alias("first_received_at")
    )
    return gaps.join(found, ["source_system", "gap_start"], "left").select(
        "source_system", "gap_start", "gap_end", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("lines", "orders")), "first_received_at"
    )
