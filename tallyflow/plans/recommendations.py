"""Products that users may like, learned from the click log.

A user's products show how much each category means to them; within a category, the products that most
users clicked come first. What is popular with all users is added to that, and weighs the more, the fewer
products a user has.

So a user's recommendations lie at the top of few lists, only as far down as they may know the products
already. The work grows with the number of clicks, not with users times products. The lists are short, and
all that concerns one user is worked out in one place: what they might like is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.relational import spread
from tallyflow.plans.clicks import parse_click_lines
from tallyflow.plans.visits import filled_clicks
from tallyflow.session import read_table, run_folder

#: As many products of a user's own say as much about them as what all users click.
GENERAL_TASTE = 50.0
#: Stands for all categories together; a real one is never empty.
_EVERYTHING = ""


def user_products(parsed: DataFrame) -> DataFrame:
    """``(user, product, category, held_back)``, one row per product of a user and category.

    Of users with several products, the one that they found last is held back, to see whether it would have
    been recommended. If several were found at that moment, it is the last by name.
    """
    found = filled_clicks(parsed).groupBy("user", "product", "category").agg(F.min("received_at").alias("found"))
    products = found.groupBy("user", "product").agg(F.min("found").alias("found"))
    last = products.groupBy("user").agg(F.count(F.lit(1)).alias("products"), F.max(F.struct("found", "product")).alias("last"))
    last = last.where("products > 1").select("user", F.col("last.product").alias("last_product"))
    return found.join(last, "user", "left").select(
        "user", "product", "category", F.coalesce(F.col("product") == F.col("last_product"), F.lit(False)).alias("held_back"))


def recommend_products(owned: DataFrame, k: int = 10, general_taste: float = GENERAL_TASTE) -> DataFrame:
    """``(user, rank, product)``: the ``k`` best products for each user that are new to them.

    ``owned`` has the columns of :func:`user_products`. Nothing is learned from what is held back, which counts
    as new. A user gets fewer than ``k`` only if fewer products are new to them.
    """
    spark = owned.sparkSession
    own = spread(owned, k * owned.count(), "user")  # each product of a user may bring k candidates
    everything = own.groupBy("user", "product").agg(F.first("held_back").alias("held_back")).withColumn(
        "category", F.lit(_EVERYTHING))
    learned = F.sum(F.when(F.col("held_back"), 0).otherwise(1))
    known = own.groupBy("user", "category").agg(learned.alias("known")).unionByName(
        everything.groupBy("user", "category").agg(learned.alias("known")))

    # No list is read further than to the user who knows most of it.
    deepest = known.agg(F.max("known")).first()[0] or 0
    users = owned.groupBy("category", "product").agg(learned.alias("users")).unionByName(
        everything.groupBy("category", "product").agg(learned.alias("users")))
    folder = run_folder(spark, "product-lists")
    users.write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    sizes = users.groupBy("category").agg(F.sum("users").alias("all_users"))
    popular = Window.partitionBy("category").orderBy(F.col("users").desc(), "product")
    all_clicks = F.lit(sizes.where(F.col("category") == _EVERYTHING).agg(F.max("all_users")).first()[0] or 1)
    of_category = F.when(F.col("category") == _EVERYTHING, 0).otherwise(F.col("users") / F.greatest("all_users", F.lit(1)))
    lists = users.withColumn("place", F.row_number().over(popular)).where(F.col("place") <= deepest + k).join(sizes, "category").select(
        "category", F.col("place").cast("bigint").alias("place"), "product", of_category.alias("share"),
        (F.col("users") / all_clicks).alias("popularity"))
    lists.write.parquet(f"{folder}/lists")  # Spark knows the size of files, and hands small ones to every task
    lists = spark.read.parquet(f"{folder}/lists")

    wanted = known.select("user", "category", "known", F.explode(F.sequence(F.lit(1), F.col("known") + k)).alias("place"))
    worth = F.col("known") * F.col("share") + general_taste * F.col("popularity")
    listed = wanted.join(lists, ["category", "place"]).select("user", "product", worth.alias("worth"), F.lit(False).alias("owned"))
    mine = own.where("not held_back").select("user", "product", F.lit(None).cast("double").alias("worth"), F.lit(True).alias("owned"))
    new = listed.unionByName(mine).groupBy("user", "product").agg(
        F.max("worth").alias("worth"), F.max("owned").alias("owned")).where("not owned")
    order = Window.partitionBy("user").orderBy(F.col("worth").desc(), "product")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "product")


def share_found(recommended: DataFrame, owned: DataFrame) -> float | None:
    """The share of held-back products that were recommended to their users; None if nothing was held back."""
    held_back = owned.where("held_back").select("user", "product").distinct()
    hits = held_back.join(recommended.withColumn("hit", F.lit(1)), ["user", "product"], "left")
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def recommend_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user, rank, product)``: ten products for every user that are new to them. Prints the share of held-back
    products that were recommended. Reads product_clicks from ``tables_dir``."""
    folder = run_folder(spark, "recommendations")
    user_products(parse_click_lines(read_table(spark, tables_dir, "product_clicks"))).write.parquet(f"{folder}/owned")
    owned = spark.read.parquet(f"{folder}/owned")
    recommend_products(owned).write.parquet(f"{folder}/recommended")
    recommended = spark.read.parquet(f"{folder}/recommended")
    share = share_found(recommended, owned)
    print("No product was held back." if share is None else f"Held-back products that were recommended: {share:.1%}")
    return recommended
