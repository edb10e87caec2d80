"""Declared schemas of the stored tables and of event bodies."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored review columns, in table order.
REVIEW_COLUMNS = [
    "asin", "image", "overall", "reviewText", "reviewerID", "reviewerName",
    "style", "summary", "unixReviewTime", "verified", "vote",
]

REVIEW_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("vote", T.StringType()),
])

NUMBERED_REVIEW_SCHEMA = T.StructType(
    REVIEW_SCHEMA.fields + [T.StructField("ID", T.LongType())])

# Raw review records as stored in the Parquet source table.
RAW_REVIEW_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
    T.StructField("overall", T.DoubleType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("vote", T.StringType()),
])

# Raw review records as delivered in batch files; every field is read as
# text or JSON so that numbers written as strings still load.
RAW_REVIEW_JSON_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
    T.StructField("overall", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.StringType()),
    T.StructField("verified", T.StringType()),
    T.StructField("vote", T.StringType()),
])

# Raw product records in JSON files. ``details`` is read as a map so that
# keys differing only in case or spacing are all kept.
RAW_PRODUCT_JSON_SCHEMA = T.StructType([
    T.StructField("also_buy", T.ArrayType(T.StringType())),
    T.StructField("also_view", T.ArrayType(T.StringType())),
    T.StructField("asin", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("date", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("details", T.MapType(T.StringType(), T.StringType())),
    T.StructField("feature", T.ArrayType(T.StringType())),
    T.StructField("fit", T.StringType()),
    T.StructField("image", T.ArrayType(T.StringType())),
    T.StructField("main_cat", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("similar_item", T.StringType()),
    T.StructField("tech1", T.StringType()),
    T.StructField("tech2", T.StringType()),
    T.StructField("title", T.StringType()),
])

# Detail keys that the catalog's columns are named for, in their raw spelling.
DETAIL_KEYS = [
    "\n Item Weight:", "\n Package Dimensions:", "\n Product Dimensions:", " Date first listed:", " UNSPSC Code:",
    "ASIN:", "ASIN: ", "ISBN-10:", "Language:", "Shipping Weight:",
]

# Review fields of an event body. Values are read as raw JSON text so that
# numbers, booleans and their quoted forms can all be interpreted.
EVENT_BODY_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("overall", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("style", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("verified", T.StringType()),
    T.StructField("vote", T.StringType()),
    T.StructField("partition_number", T.StringType()),
])

# The captured event table: one row per delivery.
REVIEW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("maincat_10", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("Average", T.DoubleType()),
    T.StructField("Min_rate", T.DoubleType()),
    T.StructField("Max_rate", T.DoubleType()),
    T.StructField("efficiency_rate", T.DoubleType()),
    T.StructField("Qty", T.LongType()),
    T.StructField("sDeviation", T.DoubleType()),
])

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# The 22 product columns that the joined review table carries (positions 0
# to 21 of the cleaned catalog).
JOINED_PRODUCT_COLUMNS = [
    "alsobuy_0", "alsoview_1", "asin_2", "brand_3", "category_4", "date_5",
    "description_6", "feature_7", "fit_8", "image_9", "maincat_10",
    "price_11", "rank_12", "similaritem_13", "tech1_14", "tech2_15",
    "title_16", "ItemWeight_17", "PackageDimensions_18",
    "ProductDimensions_19", "Datefirstlisted_20", "UNSPSCCode_21",
]

PRODUCT_KEY = "asin_2"
PRODUCT_CATEGORY = "maincat_10"

# Labels the sentiment model may give, and the marker of a failed call.
SENTIMENT_LABELS = ["POS", "NEG", "NEU"]
NO_RESPONSE = "NO RESPONSE"
SENTIMENTS = ("POS", "NEG", "NEU")

# The four problem classes a complaint is sorted into.
PROBLEM_CLASSES = [
    "Product Quality Problem", "Shipping Problem", "Disliked Product", "High Price",
]
