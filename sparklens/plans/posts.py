"""Page posts and their reach measures: profiling and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import clean, profile
from sparklens.sources.tables import load

LIFETIME = ["lifetime_post_total_reach", "lifetime_post_total_impressions", "lifetime_engaged_users",
            "lifetime_post_consumers", "lifetime_post_consumptions", "lifetime_impressions_by_page_likers",
            "lifetime_engaged_page_likers"]
MEASURES = ["category", "post_month", "post_weekday", "post_hour", "paid", *LIFETIME, "comments", "likes", "shares"]
# Numeric codes of the post types.
POST_TYPE_CODES = {"Photo": 0, "Status": 1, "Link": 2, "Video": 3}
# Column names of the exported semicolon-separated file, mapped to table names.
EXPORT_NAMES = {
    "Type": "post_type", "Category": "category", "Post Month": "post_month", "Post Weekday": "post_weekday",
    "Post Hour": "post_hour", "Paid": "paid",
    "Lifetime Post Total Reach": "lifetime_post_total_reach",
    "Lifetime Post Total Impressions": "lifetime_post_total_impressions",
    "Lifetime Engaged Users": "lifetime_engaged_users", "Lifetime Post Consumers": "lifetime_post_consumers",
    "Lifetime Post Consumptions": "lifetime_post_consumptions",
    "Lifetime Post Impressions by people who have liked your Page": "lifetime_impressions_by_page_likers",
    "Lifetime People who have liked your Page and engaged with your post": "lifetime_engaged_page_likers",
    "comment": "comments", "like": "likes", "share": "shares",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated post export under the table's names."""
    from sparklens.sources.delimited import read_delimited

    return read_delimited(spark, path, sep=";", rename=EXPORT_NAMES)


def post_describe_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of every numeric measure per post type."""
    long = profile.unpivot_values(load(spark, root, "posts"), ["post_type"], MEASURES, name="column")
    return profile.describe(long, ["post_type", "column"], "value")


def post_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of all numeric measures, pairwise deletion."""
    out = profile.corr_matrix(load(spark, root, "posts"), MEASURES)
    return out.withColumn("r", F.when((F.col("col_a") == F.col("col_b")) & F.col("r").isNotNull(), F.lit(1.0))
                          .otherwise(F.col("r")))


def post_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the lifetime measures per post type."""
    long = profile.unpivot_values(load(spark, root, "posts"), ["post_type"], LIFETIME, name="measure")
    return profile.box_stats(long, ["post_type", "measure"], "value").select(
        "post_type", "measure", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers")


def mean_filled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace nulls of numeric columns with the column mean (as double)."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in cols})


def post_like_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of mean-filled likes, empty bins kept."""
    df = mean_filled(load(spark, root, "posts"), ["likes"])
    return profile.histogram(df, "likes", bins)


def post_time_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Post counts by weekday, month and hour."""
    f = profile.frequency(load(spark, root, "posts"), ["post_weekday", "post_month", "post_hour"], cumulative=False)
    return f.select("variable", F.col("value").cast("int").alias("value"), "count", "percent")


def post_engagement_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Mean-filled measures, total interactions and a numeric post type."""
    df = mean_filled(load(spark, root, "posts"), MEASURES)
    return df.select(
        "post_id", clean.recode(F.col("post_type"), POST_TYPE_CODES).cast("int").alias("post_type_code"),
        "likes", "shares", "comments", "paid",
        (F.col("likes") + F.col("shares") + F.col("comments")).alias("total_interactions"))


# ---------------------------------------------------------------- SQL stating each result

def _long_sql(cols: list[str], name: str) -> str:
    return "\nUNION ALL ".join(f"SELECT post_type, '{c}' AS {name}, CAST({c} AS DOUBLE) AS v FROM posts" for c in cols)


POST_DESCRIBE_BY_TYPE_SQL = f"""
WITH long AS ({_long_sql(MEASURES, '"column"')})
SELECT post_type, "column", count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY post_type, "column"
"""

POST_BOX_STATS_SQL = f"""
WITH long AS ({_long_sql(LIFETIME, 'measure')}),
q AS (SELECT post_type, measure, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY post_type, measure)
SELECT q.post_type, q.measure, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l ON q.post_type = l.post_type AND q.measure = l.measure AND l.v IS NOT NULL
GROUP BY q.post_type, q.measure, q.n, q.q1, q.median, q.q3
"""


def _corr_sql() -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            cond = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (f"CASE WHEN count(*) FILTER (WHERE {cond}) >= 2 AND var_pop({a}) FILTER (WHERE {cond}) > 0 "
                 f"AND var_pop({b}) FILTER (WHERE {cond}) > 0 THEN "
                 + ("1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b}) FILTER (WHERE {cond})))")
                 + " END")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {cond}) AS n, {r} AS r FROM posts")
    return "\nUNION ALL ".join(parts)


POST_CORR_MATRIX_SQL = _corr_sql()

POST_LIKE_HISTOGRAM_SQL = """
WITH f AS (SELECT coalesce(likes, (SELECT avg(likes) FROM posts)) AS v FROM posts),
r0 AS (SELECT min(v) AS lo, max(v) AS hi FROM f),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 20)) AS INTEGER), 19) AS bin FROM f, r),
g AS (SELECT CAST(unnest(range(0, 20)) AS INTEGER) AS bin)
SELECT g.bin, r.lo + g.bin * (r.hi - r.lo) / 20 AS lower,
       CASE WHEN g.bin = 19 THEN r.hi ELSE r.lo + (g.bin + 1) * (r.hi - r.lo) / 20 END AS upper,
       CAST(count(b.bin) AS BIGINT) AS count
FROM g CROSS JOIN r LEFT JOIN b ON g.bin = b.bin GROUP BY g.bin, r.lo, r.hi
"""

POST_TIME_FREQUENCY_SQL = """
WITH long AS (SELECT 'post_weekday' AS variable, post_weekday AS value FROM posts
              UNION ALL SELECT 'post_month', post_month FROM posts UNION ALL SELECT 'post_hour', post_hour FROM posts)
SELECT variable, CAST(value AS INTEGER) AS value, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS percent
FROM long WHERE value IS NOT NULL GROUP BY variable, value
"""

POST_ENGAGEMENT_PREPARE_SQL = """
WITH m AS (SELECT avg(likes) AS likes, avg(shares) AS shares, avg(comments) AS comments, avg(paid) AS paid FROM posts),
f AS (SELECT post_id, post_type, coalesce(p.likes, m.likes) AS likes, coalesce(p.shares, m.shares) AS shares,
        coalesce(p.comments, m.comments) AS comments, CAST(coalesce(p.paid, m.paid) AS DOUBLE) AS paid
      FROM posts p, m)
SELECT post_id, CAST(CASE post_type WHEN 'Photo' THEN 0 WHEN 'Status' THEN 1 WHEN 'Link' THEN 2
                     WHEN 'Video' THEN 3 END AS INTEGER) AS post_type_code,
       likes, shares, comments, paid, likes + shares + comments AS total_interactions
FROM f
"""
