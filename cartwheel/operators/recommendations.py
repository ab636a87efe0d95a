"""Products to recommend to each user, by popularity and by how much interest the user has shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.labels import is_purchase
from cartwheel.sources.scratch import stored

#: Interest in a product is the number of its events, interest in a category that of its products with events; up to this many.
MOST_INTEREST = 5

#: Purchases by which a measured preference is drawn towards none.
PRIOR_PURCHASES = 5


def _interest(events: DataFrame) -> DataFrame:
    """Per user and product of their events: `interest`, and whether the user `bought` it."""
    return events.where("user_id IS NOT NULL AND product_id IS NOT NULL").groupBy("user_id", "product_id").agg(
        F.least(F.count(F.lit(1)), F.lit(MOST_INTEREST)).cast("int").alias("interest"),
        F.coalesce(F.bool_or(is_purchase(F.col("event_type"))), F.lit(False)).alias("bought"))


def _category_interest(touched: DataFrame, active: DataFrame) -> DataFrame:
    """Per user and category of active products: `interest`."""
    return touched.join(active, "product_id").where("product_category IS NOT NULL").groupBy("user_id", "product_category").agg(
        F.least(F.count(F.lit(1)), F.lit(MOST_INTEREST)).cast("int").alias("interest"))


def preferences(events: DataFrame, active: DataFrame, days: int = 90) -> DataFrame:
    """`kind` ("product" or "category"), `interest` and `times`: how much more often than by popularity users then bought.

    Measured on the purchases of the last `days` days, against the interest shown
    before them. What a buyer would have bought by popularity follows from the number
    of their purchases, so that interest does not stand for being active. Products
    that a user had bought before do not count.
    """
    timed = events.where("event_time IS NOT NULL").withColumn("day", F.to_date("event_time"))
    cut = F.date_sub(F.lit(timed.agg(F.max("day")).first()[0]).cast("date"), days)
    before = stored(_interest(timed.where(F.col("day") < cut)), "interest-before")
    users = before.select("user_id").distinct()
    after = _interest(timed.where(F.col("day") >= cut)).where("bought").select("user_id", "product_id").join(users, "user_id", "left_semi")
    new = stored(after.join(before.where("bought"), ["user_id", "product_id"], "left_anti").join(active, "product_id"), "new-purchases")
    volumes = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("volume"))
    shares = new.groupBy("product_id", "product_category").agg((F.count(F.lit(1)) / F.lit(new.count() or 1)).alias("share"))
    by_category = new.groupBy("user_id", "product_category").agg(F.count(F.lit(1)).alias("found"))
    of_products = before.where("NOT bought").join(shares, "product_id").join(
        new.select("user_id", "product_id", F.lit(1).alias("found")), ["user_id", "product_id"], "left")
    of_categories = _category_interest(before, active).join(shares.groupBy("product_category").agg(F.sum("share").alias("share")), "product_category").join(
        by_category, ["user_id", "product_category"], "left")
    columns = ["user_id", "interest", "share", F.coalesce("found", F.lit(0)).alias("found")]
    both = of_products.select(F.lit("product").alias("kind"), *columns).union(of_categories.select(F.lit("category").alias("kind"), *columns))
    expected = F.sum(F.col("share") * F.col("volume"))
    return both.join(volumes, "user_id").groupBy("kind", "interest").agg(((F.sum("found") + PRIOR_PURCHASES) / (expected + PRIOR_PURCHASES)).alias("times"))


def product_recommendations(events: DataFrame, catalog: DataFrame, top: int = 10, days: int = 90) -> DataFrame:
    """Per user: up to `top` active products that they have not bought, the most promising first.

    A product's `score` is the share of users who bought it, times how much more
    often users with the same interest in it or in its category went on to buy (see
    `preferences`; the greater of the two counts, none is 1). Offered are the
    products that a user has seen, the best selling ones of each category that they
    have looked into, and the best selling ones of all. The last two lists have
    `2 * top` products each, as some are bought already.

    Of the best sellers of all, a user can lack at most those that they bought. So
    the one that many places after the first `top` has a score that every
    recommendation reaches, and offers below it are dropped before they are compared.
    """
    active = catalog.where("is_active").select("product_id", "product_category")
    liked = {(r.kind, r.interest): r.times for r in preferences(events, active, days).collect()}  # ten rows at most
    touched = stored(_interest(events), "interest")
    users = stored(events.where("user_id IS NOT NULL").select("user_id").distinct(), "users")
    popular = stored(
        touched.where("bought").join(active, "product_id").groupBy("product_id", "product_category").agg(
            (F.count(F.lit(1)) / F.lit(users.count() or 1)).alias("popularity")), "popular-products")

    best = F.row_number().over(Window.partitionBy("product_category").orderBy(F.desc("popularity"), "product_id"))
    best_of_category = popular.withColumn("place", best).where(F.col("place") <= 2 * top)
    best_of_all = popular.orderBy(F.desc("popularity"), "product_id").limit(2 * top).collect()
    sellers: dict[int, float] = {}
    for p in best_of_all:
        sellers.setdefault(p.product_id, p.popularity)
    enough = F.array(*[F.lit(score) for score in [*list(sellers.values())[top - 1:], 0.0]])
    own = touched.where("bought").groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("own"))
    place = F.least(F.coalesce("own", F.lit(0)) + 1, F.size(enough))
    users = stored(users.join(own, "user_id", "left").select("user_id", F.element_at(enough, place).alias("enough")), "scores-to-reach")

    def offer(rows: DataFrame, kind: str) -> DataFrame:
        times = F.array(*[F.lit(float(liked.get((kind, n), 1.0))) for n in range(1, MOST_INTEREST + 1)])
        score = F.col("popularity") * F.element_at(times, F.col("interest"))
        return rows.where(score >= F.col("enough")).select("user_id", "product_id", score.alias("score"))

    found = offer(touched.where("NOT bought").join(users, "user_id").join(popular, "product_id"), "product").union(
        offer(_category_interest(touched, active).join(users, "user_id").join(best_of_category, "product_category"), "category"))
    if best_of_all:
        offers = F.array(*[F.struct(F.lit(p.product_id).alias("product_id"), F.lit(p.popularity).alias("score")) for p in best_of_all])
        found = found.union(users.select("user_id", "enough", F.inline(offers)).where("score >= enough").drop("enough"))
    rated = found.groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    fresh = rated.join(touched.where("bought"), ["user_id", "product_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return fresh.select("user_id", position.alias("position"), "product_id", "score").where(F.col("position") <= top)
