"""Reference SQL fragments used by the oracle statements beside each plan.

The statements are written for DuckDB over the raw source tables
(``reviews``, ``products``, ``review_events``, ``dashboard_categories``)
and restate each job's result independently of the Spark code.
"""

# First day of the UTC month of an epoch-seconds column.
def month_of(col: str) -> str:
    return (f"CAST(date_trunc('month', DATE '1970-01-01' + "
            f"CAST(floor({col} / 86400) AS INTEGER)) AS DATE)")


# Reviews conformed to the stored columns (image list as JSON text).
CONFORMED_REVIEWS = """
SELECT asin, CASE WHEN image IS NULL THEN NULL ELSE CAST(to_json(image) AS VARCHAR) END AS image,
       CAST(overall AS DOUBLE) AS overall, reviewText, reviewerID, reviewerName, style, summary,
       CAST(unixReviewTime AS BIGINT) AS unixReviewTime, verified, vote
FROM reviews
"""

# Reviews joined to catalog rows on the exact product code (repeats multiply).
JOINED_ROWS = """
SELECT r.asin, r.overall, r.unixReviewTime, r.verified, r.reviewerID, r.summary,
       p.main_cat AS maincat_10
FROM reviews r JOIN products p ON r.asin = p.asin
"""


def half_up(num: str, den: str) -> str:
    """num/den rounded half-up to 2 places, exactly, for whole-number inputs."""
    return f"floor((200 * ({num}) + ({den})) / nullif(2 * ({den}), 0)) / 100"
