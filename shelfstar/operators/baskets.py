"""What customers put into one basket together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.text import basket_key, is_blank


def basket_products(sales: DataFrame, products: DataFrame, tasks: int) -> DataFrame:
    """(basket, product): each known product once for every basket that holds it, dealt by basket to ``tasks`` tasks.

    Lines without a receipt belong to no basket, and returned or uncounted
    lines put nothing into one.
    """
    lines = sales.where(~is_blank("receipt") & (F.col("unitsSold") > 0)).select(basket_key().alias("basket"), F.col("idProduct").alias("product"))
    return lines.join(products.select(F.col("id").alias("product")).distinct(), "product", "left_semi").select("basket", "product").repartition(tasks, "basket").distinct()


def products_bought_together(sales: DataFrame, products: DataFrame, most: int = 1000, lines_per_task: int = 1_000_000) -> DataFrame:
    """(product_a, product_b, baskets, lift) of each pair of products that share a basket.

    ``lift`` is how much more often they do than if customers chose products
    independently. Lines are dealt by basket once, into more tasks the more
    lines there are, and a basket is paired up where it lies. The products of a
    basket with more than ``most`` of them are dealt into parts, and each pair of parts is
    joined on its own, so a huge basket is spread over tasks. Pairs are counted on each task before the shuffle.
    """
    tasks = max(int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sales.count() // lines_per_task))
    bought = basket_products(sales, products, tasks)
    held = bought.groupBy("basket").agg(F.sort_array(F.collect_set("product")).alias("held"))
    n = F.size("held")
    later = held.where(n.between(2, most)).select("held", F.posexplode("held").alias("at", "product_a"))
    pairs = later.select("product_a", F.explode(F.slice("held", F.col("at") + 2, n)).alias("product_b"))

    dealt = held.where(n > most).select("basket", F.explode("held").alias("product"), F.ceil(n / most).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("product"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    a = dealt.select("basket", F.col("product").alias("product_a"), own.alias("i"), every.alias("j"))
    b = dealt.select("basket", F.col("product").alias("product_b"), own.alias("j"), every.alias("i"))
    pairs = pairs.union(a.join(b, ["basket", "i", "j"]).where("product_a < product_b").select("product_a", "product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))

    sold = bought.groupBy("product").agg(F.count("*").cast("double").alias("n"))
    total = bought.select(F.countDistinct("basket").cast("double")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "baskets", (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))
