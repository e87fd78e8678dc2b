"""Make a dirty flat export from clean star tables, to exercise the cleaner.

The noise is chosen from each row's integer key with modular arithmetic, never
``rand()``, so the output does not depend on partitioning and the same input
always gives the same export. Every step is a projection or a filter plus
union; the only join is the flattening itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyorders.functions.standardize import DATE_FORMATS, STATUS_VOCABULARY, TWO_DIGIT_YEAR_PIVOT

# Linear congruential multiplier and modulus used to scramble arrival order.
SEQ_MULTIPLIER = 1103515245
SEQ_MODULUS = 2147483647

# Order ids start here; each source order k gets 1001 + 2k (re-keyed copies +1).
ORDER_ID_BASE = 1001

STATUSES = tuple(sorted(set(STATUS_VOCABULARY.values())))

# First digits of every generated ten-digit phone and the per-customer step.
PHONE_BASE = 2000000000
PHONE_STEP = 7919


def _pick(key: Column, options: list[Column]) -> Column:
    """The option at index ``key mod len(options)``."""
    return F.element_at(F.array(*options), (F.pmod(key, F.lit(len(options))) + 1).cast("int"))


def flatten_export(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                   part: DataFrame) -> DataFrame:
    """One clean row per order with customer and product attributes repeated.

    The product of order ``k`` is part ``k mod (part row count)``. nation and
    region are tiny fixed tables and are broadcast; the part count is one
    scalar aggregate.
    """
    n_parts = part.count()
    geo = F.broadcast(
        nation.join(F.broadcast(region), nation["n_regionkey"] == region["r_regionkey"])
        .select("n_nationkey", "n_name", "r_name")
    )
    cust = customer.join(geo, customer["c_nationkey"] == geo["n_nationkey"]).select(
        "c_custkey", "c_name", "n_name", "r_name"
    )
    flat = (
        orders.select("o_orderkey", "o_custkey", "o_orderdate")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
        .join(part.select("p_partkey", "p_name", "p_type", "p_retailprice"),
              F.pmod(F.col("o_orderkey"), F.lit(n_parts)) == F.col("p_partkey"))
    )
    return flat.select(
        F.col("o_orderkey").cast("bigint").alias("order_key"),
        F.col("c_custkey").cast("bigint").alias("customer_key"),
        F.regexp_replace("c_name", "#", " ").alias("customer_name"),
        F.col("n_name").alias("city"),
        F.substring("r_name", 1, 2).alias("state"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.round(F.col("p_retailprice").cast("decimal(38,10)"), 2).cast("decimal(18,2)").alias("unit_price"),
        F.to_date("o_orderdate").alias("order_date"),
    )


def inject_duplicates(flat: DataFrame, resend_every: int = 13, rekey_every: int = 25) -> DataFrame:
    """Add re-sent (copy 1) and re-keyed (copy 2) rows and a scrambled ``seq``.

    Copy 0 is every row; copy 1 is added when ``order_key mod resend_every``
    is 0 and copy 2 when ``order_key mod rekey_every`` is 0. ``seq`` is
    ``(3k + copy) * 1103515245 mod 2147483647`` in exact decimal arithmetic.
    """
    k = F.col("order_key")
    copies = F.filter(
        F.array(F.lit(0), F.lit(1), F.lit(2)),
        lambda c: (c == 0)
        | ((c == 1) & (F.pmod(k, F.lit(resend_every)) == 0))
        | ((c == 2) & (F.pmod(k, F.lit(rekey_every)) == 0)),
    )
    out = flat.withColumn("copy", F.explode(copies)).withColumn("copy", F.col("copy").cast("bigint"))
    r = F.lit(3) * k + F.col("copy")
    seq = F.pmod(r.cast("decimal(38,0)") * F.lit(SEQ_MULTIPLIER).cast("decimal(38,0)"),
                 F.lit(SEQ_MODULUS).cast("decimal(38,0)")).cast("bigint")
    order_id = (F.lit(ORDER_ID_BASE) + F.lit(2) * k + F.when(F.col("copy") == 2, 1).otherwise(0)).cast("string")
    return out.withColumn("seq", seq).withColumn("order_id", order_id)


def missing_flags(k: Column, copy: Column) -> tuple[Column, Column, Column]:
    """(email N/A, phone empty, quantity empty) for r = 3k + copy."""
    r = F.lit(3) * k + copy
    return (F.pmod(r, F.lit(47)) == 0, F.pmod(r, F.lit(31)) == 0, F.pmod(r, F.lit(67)) == 0)


def inject_missing(copied: DataFrame) -> DataFrame:
    """Flag the rows whose email, phone and quantity get blanked after copying."""
    email_na, phone_empty, quantity_empty = missing_flags(F.col("order_key"), F.col("copy"))
    return copied.withColumn("email_na", email_na).withColumn("phone_empty", phone_empty).withColumn(
        "quantity_empty", quantity_empty
    )


def _same_letters(styled: Column, text: Column) -> Column:
    """The text in another case, or as it is where that case spells it with other letters."""
    return F.when(F.lower(styled) == F.lower(text), styled).otherwise(text)


def _styled(text: Column, key: Column) -> Column:
    """The text in title, upper or lower case by the key's last base-3 digit, padded by the next one."""
    cased = _pick(key, [_same_letters(styled, text) for styled in (F.initcap(text), F.upper(text), F.lower(text))])
    side = F.floor(key / 3)
    return _pick(side, [cased, F.concat(cased, F.lit(" ")), F.concat(F.lit(" "), cased)])


def _phone_text(c: Column, r: Column) -> Column:
    """The customer's number, written in any way that the phone standardizer reads.

    It keeps the digits alone and drops a leading 1. So the key decides whether a 1 comes first, and
    which characters stand at each of the three borders. Now and then the area code or all is missing.
    """
    digits = (F.lit(PHONE_BASE) + F.lit(PHONE_STEP) * c).cast("string")
    between = [F.lit(text) for text in ("", " ", "-", "/", ".", " - ")]
    borders = [_pick(F.floor(c / divisor), between) for divisor in (1, 6, 36)]
    country = F.when(F.pmod(c, F.lit(3)) == 0, F.concat(F.lit("1"), borders[0])).otherwise(F.lit(""))
    written = F.concat(country, F.substring(digits, 1, 3), borders[1], F.substring(digits, 4, 3), borders[2], F.substring(digits, 7, 4))
    return (
        F.when(F.pmod(r, F.lit(31)) == 0, F.lit(""))
        .when(F.pmod(r, F.lit(101)) == 0, F.substring(digits, 4, 7))
        .otherwise(written)
    )


def _date_text(d: Column, k: Column) -> Column:
    """The date in one of the formats that the date standardizer knows.

    Two digits only stand for the years that they are read back as.
    """
    clear = F.year(d).between(1900 + TWO_DIGIT_YEAR_PIVOT, 1999 + TWO_DIGIT_YEAR_PIVOT)
    written = []
    for name, *_parts, two_digits in DATE_FORMATS:
        text = F.date_format(d, name)
        written.append(F.when(clear, text).otherwise(F.date_format(d, DATE_FORMATS[0][0])) if two_digits else text)
    return _pick(k, written)


def noisy_fields() -> list[Column]:
    """Every export field of a copied row as text with key-chosen noise.

    Names and emails vary in case and padding, phones take other separators (or
    are blank or cut to seven digits), dates four formats, statuses any
    case and padding, product names are upper-cased or space-doubled, categories
    lower-cased, cities lower-cased or padded, states lower-cased.
    """
    k, c, copy = F.col("order_key"), F.col("customer_key"), F.col("copy")
    r = F.lit(3) * k + copy
    email = F.concat(F.lit("user"), c.cast("string"), F.lit("@example.com"))
    email_text = F.when(F.pmod(r, F.lit(47)) == 0, F.lit("N/A")).otherwise(
        _pick(k, [email, F.upper(email), F.concat(F.lit(" "), email, F.lit(" "))])
    )
    city = F.when(F.pmod(c, F.lit(7)) == 0, F.lower("city")).otherwise(F.col("city"))
    city = F.when(F.pmod(c, F.lit(11)) == 0, F.concat(city, F.lit(" "))).otherwise(city)
    name = F.col("product_name")
    name = F.when(F.pmod(k, F.lit(11)) == 0, _same_letters(F.upper(name), name)).otherwise(name)
    # Spaces that are double already would not come back from another doubling.
    doubled = (F.pmod(k, F.lit(7)) == 0) & ~name.contains("  ")
    name = F.when(doubled, F.replace(name, F.lit(" "), F.lit("  "))).otherwise(name)
    quantity = F.when(F.pmod(r, F.lit(67)) == 0, F.lit("")).otherwise(
        (F.lit(1) + F.pmod(F.pmod(k, F.lit(19)), F.lit(5))).cast("string")
    )
    status = F.when(F.pmod(k, F.lit(97)) == 0, F.lit("on hold")).otherwise(
        _styled(_pick(F.floor(k / 9), [F.lit(s) for s in STATUSES]), k)
    )
    return [
        F.col("order_id"),
        _styled(F.col("customer_name"), k).alias("customer_name"),
        email_text.alias("email"),
        _phone_text(c, r).alias("phone"),
        city.alias("city"),
        F.when(F.pmod(c, F.lit(7)) == 0, F.lower("state")).otherwise(F.col("state")).alias("state"),
        name.alias("product_name"),
        F.when(F.pmod(k, F.lit(17)) == 0, F.lower("category")).otherwise(F.col("category")).alias("category"),
        F.col("unit_price").cast("string").alias("unit_price"),
        quantity.alias("quantity"),
        _date_text(F.col("order_date"), k).alias("order_date"),
        status.alias("status"),
    ]


def inject_format_noise(copied: DataFrame) -> DataFrame:
    """The copied rows with noise in how their fields are written, and their arrival position ``_seq``."""
    return copied.select(F.col("seq").alias("_seq"), *noisy_fields())


def dirty_export(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                 part: DataFrame) -> DataFrame:
    """The full twelve-column dirty export with its arrival position ``_seq``; a few dates are lost."""
    copied = inject_duplicates(flatten_export(orders, customer, nation, region, part))
    lost = F.pmod("order_key", F.lit(211)) == 0
    noisy = copied.select(F.col("seq").alias("_seq"), *noisy_fields(), lost.alias("_lost"))
    return noisy.withColumn("order_date", F.when(F.col("_lost"), "unknown").otherwise(F.col("order_date"))).drop("_lost")
