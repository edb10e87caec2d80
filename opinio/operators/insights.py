"""Category, product and reviewer analytics over reviews and the catalog.

Wherever a measure is defined over reviews joined to catalog rows, reviews
are first reduced per product code (partial aggregation runs before the
shuffle, so a hot product collapses early) and only that reduced table is
joined to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.columns import review_month
from opinio.operators.joins import product_categories
from opinio.operators.summary import merge_parts, monthly_product_parts, summary_measures
from opinio.schemas import PRODUCT_KEY

STARS = [1, 2, 3, 4, 5]


def _categories(catalog: DataFrame) -> DataFrame:
    return product_categories(catalog, PRODUCT_KEY, "maincat_10")


def verified_gap(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Verified minus unverified mean rating per (month, category).

    Only (month, category) pairs where both means exist are kept; rows with
    NULL ``verified`` are ignored.
    """
    parts = monthly_product_parts(reviews).join(_categories(catalog), "asin")
    v = F.col("verified")
    rolled = parts.groupBy("date", "maincat_10").agg(
        F.sum(F.when(v, F.col("_s"))).alias("_vs"), F.sum(F.when(v, F.col("_n"))).alias("_vn"),
        F.sum(F.when(~v, F.col("_s"))).alias("_us"), F.sum(F.when(~v, F.col("_n"))).alias("_un"))
    out = rolled.select(
        "date", "maincat_10",
        F.when(F.col("_vn") > 0, F.col("_vs") / F.col("_vn")).alias("verified_avg"),
        F.when(F.col("_un") > 0, F.col("_us") / F.col("_un")).alias("unverified_avg"))
    return (out.where(F.col("verified_avg").isNotNull() & F.col("unverified_avg").isNotNull())
            .withColumn("gap", F.col("verified_avg") - F.col("unverified_avg")))


def rolling_category_average(reviews: DataFrame, catalog: DataFrame, months: int = 3) -> DataFrame:
    """Rolling mean rating over the current and previous ``months - 1`` months.

    Computed per (category, verified) over monthly parts, so each window
    partition holds one row per month with data, not one row per review.
    """
    timed = reviews.where(F.col("unixReviewTime").isNotNull())
    parts = monthly_product_parts(timed).join(_categories(catalog), "asin")
    monthly = merge_parts(parts, ["maincat_10", "verified", "date"])
    idx = F.year("date") * 12 + F.month("date")
    w = (Window.partitionBy("maincat_10", "verified").orderBy("_m")
         .rangeBetween(-(months - 1), 0))
    rolled = (monthly.withColumn("_m", idx)
              .withColumn("_rn", F.sum("_n").over(w))
              .withColumn("_rs", F.sum("_s").over(w)))
    return rolled.select(
        "maincat_10", "verified", "date",
        F.coalesce(F.col("_rn"), F.lit(0)).cast("long").alias("rolling_qty"),
        F.when(F.col("_rn") > 0, F.col("_rs") / F.col("_rn")).alias("rolling_avg"))


def rating_histogram(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Star-rating histogram per main category (rows of the product join)."""
    r = F.col("overall")
    per_code = reviews.groupBy("asin").agg(
        *[F.count_if(r == F.lit(float(s))).alias(f"star_{s}") for s in STARS],
        F.count_if(r.isNull()).alias("unrated"),
        F.count_if(r.isNotNull() & ~r.isin(*[float(s) for s in STARS])).alias("other_rating"))
    names = [f"star_{s}" for s in STARS] + ["unrated", "other_rating"]
    joined = per_code.join(_categories(catalog), "asin")
    return joined.groupBy("maincat_10").agg(*[F.sum(n).cast("long").alias(n) for n in names])


def top_products(reviews: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed products of each main category.

    ``review_count`` counts review rows once per product even when the
    product is listed several times in one category (each review row is one
    distinct review). Ranking uses a row-number window filtered to ``k``,
    which Spark turns into a per-partition group limit before the shuffle.
    """
    per_code = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    cats = _categories(catalog).where(F.col("maincat_10").isNotNull()).distinct()
    ranked_in = per_code.join(cats, "asin")
    w = Window.partitionBy("maincat_10").orderBy(F.col("review_count").desc(), F.col("asin").asc())
    return (ranked_in.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("maincat_10", F.col("rank").cast("int"), "asin",
                    F.col("review_count").cast("long")))


def product_stats(reviews: DataFrame) -> DataFrame:
    """Per product code: rows, rated rows, mean/min/max rating, first/last time."""
    r = F.col("overall")
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(r).alias("Qty"),
        F.avg(r).alias("avg_rating"), F.min(r).alias("min_rating"), F.max(r).alias("max_rating"),
        F.min("unixReviewTime").alias("first_time"), F.max("unixReviewTime").alias("last_time"))


def scorecard(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalog product with title, brand, category and review stats."""
    products = catalog.groupBy(PRODUCT_KEY).agg(
        F.min("title_16").alias("title_16"), F.min("brand_3").alias("brand_3"),
        F.min("maincat_10").alias("maincat_10"))
    r = F.col("overall")
    stats = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("_rows"), F.count(r).alias("_qty"), F.sum(r).alias("_sum"),
        F.count_if(F.col("verified")).alias("_ver"))
    joined = products.join(stats, products[PRODUCT_KEY] == stats["asin"], "left")
    n = F.coalesce(F.col("_rows"), F.lit(0))
    q = F.coalesce(F.col("_qty"), F.lit(0))
    return joined.select(
        PRODUCT_KEY, "title_16", "brand_3", "maincat_10",
        n.cast("long").alias("reviews"), q.cast("long").alias("Qty"),
        F.when(q > 0, F.col("_sum") / q).alias("avg_rating"),
        F.when(n > 0, F.col("_ver") / n).alias("verified_share"))


def reviewer_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, verified reviews, products, mean rating, active period."""
    return (reviews.where(F.col("reviewerID").isNotNull())
            .groupBy("reviewerID").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count_if(F.col("verified")).alias("verified_reviews"),
                F.count_distinct("asin").alias("products"),
                F.avg("overall").alias("avg_rating"),
                F.min("unixReviewTime").alias("first_time"),
                F.max("unixReviewTime").alias("last_time")))


def approx_reviewers(reviews: DataFrame, catalog: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct reviewers per (month, category), exact review rows.

    Each (product, month) keeps a mergeable HyperLogLog sketch of reviewer
    codes; sketches are unioned per (month, category) after the join, so no
    reviewer list is ever gathered in one place. Sketches skip empty text, so
    codes are counted with a letter before them.
    """
    per_code = (reviews.select("asin", review_month("unixReviewTime").alias("date"), "reviewerID")
                .groupBy("asin", "date")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.hll_sketch_agg(F.concat(F.lit("r"), "reviewerID"), lg_config_k).alias("_sk")))
    joined = per_code.join(_categories(catalog), "asin")
    rolled = joined.groupBy("date", "maincat_10").agg(
        F.sum("_rows").cast("long").alias("reviews"),
        F.hll_union_agg("_sk", True).alias("_u"))
    return rolled.select("date", "maincat_10", "reviews",
                         F.hll_sketch_estimate("_u").cast("long").alias("approx_reviewers"))


def rating_quartiles(reviews: DataFrame, catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Lower quartile, median and upper quartile rating per main category.

    Computed over the rows of the product join with a rating, using
    mergeable quantile sketches (partial aggregation before the shuffle,
    bounded memory per category): each quartile is a rating present in the
    category, at a rank within ``1/accuracy`` of the row count of the exact
    rank. Only the two columns the answer needs take part in the join.
    """
    rated = reviews.where(F.col("overall").isNotNull()).select("asin", "overall")
    joined = rated.join(_categories(catalog), "asin")
    q = F.percentile_approx("overall", [0.25, 0.5, 0.75], accuracy)
    out = joined.groupBy("maincat_10").agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q"))
    return out.select("maincat_10", "ratings", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))


def delivery_lag(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery-lag count, approximate percentiles and exact maximum per partition."""
    lag = (F.unix_micros("received_at") - F.unix_micros("enqueued_at")) / F.lit(1e6)
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = events.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("deliveries"), pct.alias("_p"), F.max(lag).alias("max_lag_s"))
    return out.select("partition_id", "deliveries",
                      F.col("_p")[0].alias("p50_lag_s"), F.col("_p")[1].alias("p95_lag_s"),
                      F.col("_p")[2].alias("p99_lag_s"), "max_lag_s")


def verified_share(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Verified and unverified review rows per (month, category) and their share.

    ``verified_share`` is verified rows over rows with a known flag, NULL
    when no row has one.
    """
    v = F.col("verified")
    per_code = (reviews.groupBy("asin", review_month("unixReviewTime").alias("date"))
                .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(v).alias("_v"),
                     F.count_if(~v).alias("_u")))
    rolled = (per_code.join(_categories(catalog), "asin").groupBy("date", "maincat_10")
              .agg(F.sum("_rows").cast("long").alias("reviews"),
                   F.sum("_v").cast("long").alias("verified_reviews"),
                   F.sum("_u").cast("long").alias("unverified_reviews")))
    known = F.col("verified_reviews") + F.col("unverified_reviews")
    return rolled.withColumn("verified_share",
                             F.when(known > 0, F.col("verified_reviews") / known))


def monthly_rating_summary(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """The summary measures per (month, verified) over all categories together."""
    parts = monthly_product_parts(reviews).join(_categories(catalog), "asin")
    rolled = merge_parts(parts, ["date", "verified"])
    return (rolled.select("date", "verified", *summary_measures())
            .orderBy(F.col("date").asc_nulls_first()))


# White space around a text: tab to carriage return, space and non-breaking space.
_PADDING = "[\\t-\\r \\u00a0]+"


def text_lengths(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distribution of review text lengths per (main category, rating).

    Lengths are code points without white space around the text. Reviews are
    reduced to counts per length before the join, so quantiles are exact and
    no group's texts meet in one task.
    """
    text = F.regexp_replace("reviewText", f"^{_PADDING}|{_PADDING}\\z", "")
    counted = (reviews.select("asin", "overall", F.length(text).cast("long").alias("length"), F.length("reviewText").alias("raw"))
               .groupBy("asin", "overall", "length")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("raw") > F.col("length")).alias("padded"))
               .join(_categories(catalog), "asin")
               .groupBy("maincat_10", "overall", "length").agg(F.sum("n").alias("n"), F.sum("padded").alias("padded")))
    group = Window.partitionBy("maincat_10", "overall")
    has = F.col("length").isNotNull()
    texts = F.when(has, F.col("n")).otherwise(0)
    up_to = F.sum(texts).over(group.orderBy(F.col("length").asc_nulls_first()))
    placed = counted.withColumns({"up_to": up_to, "total": F.sum(texts).over(group), "longest": F.max("length").over(group), "counted": texts})
    quantile = lambda q: F.min(F.when(has & (F.col("up_to") >= q * F.col("total")), F.col("length")))
    return placed.groupBy("maincat_10", "overall").agg(
        F.sum("n").alias("reviews"), F.sum("counted").cast("long").alias("texts"),
        F.coalesce(F.sum(F.when(F.col("length") == 0, F.col("n"))), F.lit(0)).alias("empty_texts"),
        F.coalesce(F.sum("padded"), F.lit(0)).alias("padded_texts"), F.min("length").alias("min_length"),
        quantile(0.25).alias("p25_length"), quantile(0.5).alias("p50_length"), quantile(0.75).alias("p75_length"),
        F.max("length").alias("max_length"),
        F.coalesce(F.sum(F.when(F.col("length") == F.col("longest"), F.col("n"))), F.lit(0)).alias("at_max_length"),
        (F.sum(F.col("length") * F.col("n")) / F.sum(F.when(has, F.col("n")))).alias("avg_length"))
