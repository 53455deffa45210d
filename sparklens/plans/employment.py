"""Job postings and the employee productivity survey.

The cleaning recipe: cut postings to their declared text widths, count
missing values per row, replace the 'Not Avilable' sentinel, keep on-site and
remote postings, align them with survey rows by employment type and global
position, drop incomplete rows, and summarise. The survey alone feeds the
hypothesis tests (t, chi-square, Fisher, ANOVA, Tukey, correlation, OLS).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklens.operators import clean, profile, relational, stats
from sparklens.session import stored
from sparklens.sources.tables import load, load_ordered

# Declared widths of the posting text fields.
JOB_WIDTHS = {"job_title": 31, "comp_name": 70, "work_type": 7, "involvement": 10,
              "job_details": 12569, "industry": 51, "level": 16, "City": 26, "State": 17}
JOB_NUMERIC = ["job_ID", "company_id", "employees_count", "total_applicants", "linkedin_followers", "details_id"]
JOB_TEXT = ["job_title", "comp_name", "work_type", "involvement", "job_details", "industry", "level", "City", "State"]
# The missing-value sentinel as it is spelled in the postings.
SENTINEL = "Not Avilable"
KEPT_WORK_TYPES = ["On-site", "Remote"]

# Well-being score bands and weekly-hours bands (closed ranges).
WELLBEING_BANDS = [(None, 25, "Bad"), (26, 50, "Below_Average"), (51, 75, "Above_Average"), (76, 100, "Good")]
WELLBEING_OTHER = "Insufficient_Data"
HOURS_BANDS = [(None, 30, "Short"), (31, 40, "Medium"), (41, None, "Long")]

SCORES = ["Hours_Worked_Per_Week", "Productivity_Score", "Well_Being_Score"]


def clean_postings(jobs: DataFrame) -> DataFrame:
    """Widths, per-row missing count, sentinel replacement, type filter."""
    df = clean.cut_widths(jobs, JOB_WIDTHS)
    df = clean.row_missing_count(df, JOB_NUMERIC, JOB_TEXT)
    df = clean.replace_text(df, SENTINEL, ".", JOB_TEXT)
    wt = F.rtrim(F.col("work_type"))
    return df.where(wt.isin(*KEPT_WORK_TYPES)).withColumn("Employment_Type", wt)


def job_postings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned on-site and remote postings with their missing-value count."""
    df = clean_postings(load(spark, root, "jobs"))
    return df.select("job_title", "comp_name", "Employment_Type", "total_applicants", "industry", "missing_count")


def job_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and non-null count of every posting column."""
    return profile.schema_profile(load(spark, root, "jobs"))


def survey(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    df = load_ordered(spark, root, "productivity") if ordered else load(spark, root, "productivity")
    return df


def align_jobs_survey(spark: SparkSession, root: str) -> DataFrame:
    """Left-join cleaned postings to survey rows on (type, global row number).

    Both sides are numbered 1..n over the whole side in the order
    (Employment_Type nulls first, table order), as a sorted merge does.
    """
    jobs = clean_postings(load_ordered(spark, root, "jobs"))
    prod = survey(spark, root, ordered=True).withColumn(
        "Employment_Type",
        F.when(F.col("Employment_Type") == "In-Office", "On-site").otherwise(F.col("Employment_Type")))
    key = lambda: [F.col("Employment_Type").asc_nulls_first(), F.col("_file"), F.col("_row")]
    j = relational.global_row_index(jobs.select("Employment_Type", "job_title", "comp_name", "total_applicants",
                                                "industry", "_file", "_row"), key(), "Row_Index")
    p = relational.global_row_index(prod.select("Employment_Type", *SCORES, "_file", "_row"), key(), "Row_Index")
    # Null types never match, as in an SQL equi-join.
    return (j.drop("_file", "_row")
            .join(p.drop("_file", "_row"), ["Employment_Type", "Row_Index"], "left")
            .select("Employment_Type", "Row_Index", "job_title", "comp_name", "total_applicants", "industry",
                    *SCORES))


def job_productivity_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Postings aligned with survey rows by type and global row number."""
    return align_jobs_survey(spark, root)


def complete_rows(merged: DataFrame) -> DataFrame:
    """Rows with all three scores and non-blank type, title, company, industry."""
    cond = F.lit(True)
    for c in SCORES:
        cond = cond & F.col(c).isNotNull()
    for c in ["Employment_Type", "job_title", "comp_name", "industry"]:
        cond = cond & ~clean.is_blank(F.col(c))
    return merged.where(cond)


def employment_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The final table for the tests: aligned, complete and each row once.

    It is written to the shared checkpoint folder and read back; a written row
    with a missing value in a required column is an error.
    """
    hours = F.col("Hours_Worked_Per_Week")
    rows = complete_rows(align_jobs_survey(spark, root)).drop("Row_Index")
    table = stored(rows.withColumn("Productivity_Per_Hour", F.when(hours > 0, F.col("Productivity_Score") / hours)).distinct(),
                   "employment-clean")
    if complete_rows(table).count() != table.count():
        raise ValueError("the written table has missing values")
    return table


def employment_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Statistics before and after dropping incomplete rows, and rows removed."""
    merged = align_jobs_survey(spark, root).cache()
    cleaned = complete_rows(merged)
    variables = SCORES + ["total_applicants"]

    def stage(df: DataFrame, name: str) -> DataFrame:
        long = profile.unpivot_values(df, [], variables)
        return (long.groupBy("variable").agg(
            F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"))
            .select(F.lit(name).alias("stage"), "variable", "n", "mean",
                    F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "max"))

    removed = (merged.select(F.lit(1).alias("d")).unionByName(cleaned.select(F.lit(-1).alias("d")))
               .agg(F.sum("d").cast("bigint").alias("n"))
               .select(F.lit("removed").alias("stage"), F.lit("rows").alias("variable"), "n",
                       *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "max"]]))
    return stage(merged, "merged").unionByName(stage(cleaned, "cleaned")).unionByName(removed)


def employment_clean_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean scores per employment type after the full cleaning."""
    cleaned = complete_rows(align_jobs_survey(spark, root))
    return cleaned.groupBy("Employment_Type").agg(
        F.count(F.lit(1)).alias("Count_Records"),
        F.avg("Productivity_Score").alias("Avg_Productivity"),
        F.avg("Well_Being_Score").alias("Avg_Well_Being"),
        F.avg("Hours_Worked_Per_Week").alias("Avg_Hours"))


def employment_type_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Employment_Type counts of the merged rows and of the cleaned rows, missing included."""
    merged = align_jobs_survey(spark, root).cache()
    both = (merged.select(F.lit("merged").alias("stage"), "Employment_Type")
            .unionByName(complete_rows(merged).select(F.lit("cleaned").alias("stage"), "Employment_Type")))
    counts = both.groupBy("stage", "Employment_Type").agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window

    w = Window.partitionBy("stage")
    return counts.withColumn("percent", 100.0 * F.col("count") / F.sum("count").over(w))


def write_clean_recipe(spark: SparkSession, root: str, out: str) -> dict:
    """Run the cleaning recipe and write its tables under ``out``.

    Writes the cleaned joined table with Productivity_Per_Hour, the same
    table without duplicate rows, the audit and the summary; returns the
    number of rows removed by cleaning.
    """
    merged = align_jobs_survey(spark, root).cache()
    cleaned = complete_rows(merged).withColumn(
        "Productivity_Per_Hour",
        F.when(F.col("Hours_Worked_Per_Week") > 0, F.col("Productivity_Score") / F.col("Hours_Worked_Per_Week")))
    cleaned.write.mode("overwrite").parquet(f"{out}/cleaned")
    cleaned.drop("Row_Index").dropDuplicates().write.mode("overwrite").parquet(f"{out}/cleaned_nodup")
    employment_cleaning_audit(spark, root).write.mode("overwrite").parquet(f"{out}/audit")
    employment_clean_summary(spark, root).write.mode("overwrite").parquet(f"{out}/summary")
    freq = (merged.select(F.lit("merged").alias("stage"), "Employment_Type")
            .unionByName(complete_rows(merged).select(F.lit("cleaned").alias("stage"), "Employment_Type"))
            .groupBy("stage", "Employment_Type").count())
    freq.write.mode("overwrite").parquet(f"{out}/type_frequency")
    removed = merged.count() - complete_rows(merged).count()
    return {"rows_removed": removed}


def employment_class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean productivity per employment type plus the grand-total row."""
    df = survey(spark, root).where(F.col("Employment_Type").isNotNull())
    return (df.rollup("Employment_Type").agg(
        (1 - F.grouping_id()).cast("int").alias("type"),
        F.count(F.lit(1)).alias("freq"), F.count("Productivity_Score").alias("n"),
        F.avg("Productivity_Score").alias("Avg_Productivity"))
        .select("Employment_Type", "type", "freq", "n", "Avg_Productivity"))


def with_bands(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "well_being_status": clean.bin_ranges(F.col("Well_Being_Score"), WELLBEING_BANDS, WELLBEING_OTHER),
        "hours_category": clean.bin_ranges(F.col("Hours_Worked_Per_Week"), HOURS_BANDS),
    })


def wellbeing_status_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Counts and percentages of the well-being and weekly-hours bands."""
    df = with_bands(survey(spark, root))
    f = profile.frequency(df, ["well_being_status", "hours_category"], cumulative=False)
    return f.select(F.col("variable").alias("measure"), F.col("value").alias("level"), "count", "percent")


def employment_t_test(spark: SparkSession, root: str) -> DataFrame:
    """In-Office against Remote t tests of productivity and well-being."""
    long = profile.unpivot_values(survey(spark, root), ["Employment_Type"], ["Productivity_Score", "Well_Being_Score"])
    return stats.two_sample_t(long, ["variable"], "Employment_Type", "value", "In-Office", "Remote")


def _status_cells(spark: SparkSession, root: str) -> DataFrame:
    df = with_bands(survey(spark, root))
    df = df.where(F.col("Employment_Type").isin("In-Office", "Remote") & F.col("well_being_status").isNotNull())
    return df.groupBy("Employment_Type", "well_being_status").agg(F.count(F.lit(1)).alias("count"))


def employment_wellbeing_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Independence tests of employment type against well-being band."""
    return stats.contingency_tests(_status_cells(spark, root), "Employment_Type", "well_being_status")


def employment_wellbeing_fisher(spark: SparkSession, root: str) -> DataFrame:
    """Fisher's exact test of employment type against well-being band."""
    return stats.fisher_exact(_status_cells(spark, root), "Employment_Type", "well_being_status")


def employment_score_anova(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of productivity and of well-being across types."""
    long = profile.unpivot_values(survey(spark, root), ["Employment_Type"], ["Productivity_Score", "Well_Being_Score"])
    out = stats.one_way_anova(long, ["variable"], "Employment_Type", "value")
    return out


def _ratio_bands(spark: SparkSession, root: str) -> DataFrame:
    df = with_bands(survey(spark, root))
    h = F.col("Hours_Worked_Per_Week")
    ratio = F.when(h > 0, F.col("Productivity_Score") / h)
    return df.select(ratio.alias("ratio"), F.col("hours_category").alias("band")).where(F.col("ratio").isNotNull())


def hours_band_anova(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA of productivity per hour across short, medium and long weeks."""
    return stats.one_way_anova(_ratio_bands(spark, root), [], "band", "ratio")


def hours_band_tukey(spark: SparkSession, root: str) -> DataFrame:
    """Tukey-Kramer comparison of productivity per hour between week bands."""
    return stats.tukey_kramer(_ratio_bands(spark, root), "band", "ratio")


def productivity_corr_tests(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of hours, productivity and well-being with p-values."""
    pairs = [("Hours_Worked_Per_Week", "Productivity_Score"), ("Hours_Worked_Per_Week", "Well_Being_Score"),
             ("Productivity_Score", "Well_Being_Score")]
    return stats.corr_tests(survey(spark, root), pairs)


def productivity_hour_regression(spark: SparkSession, root: str) -> DataFrame:
    """OLS of productivity per hour on weekly hours."""
    df = survey(spark, root)
    h = F.col("Hours_Worked_Per_Week")
    df = df.where((h > 0) & F.col("Productivity_Score").isNotNull())
    return stats.simple_ols(df, F.col("Productivity_Score") / h, h)


def job_frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of work type, involvement, level and industry."""
    df = load(spark, root, "jobs")
    return profile.frequency(df, ["work_type", "involvement", "level", "industry"],
                             missing=clean.is_blank(F.col("value")))


# ---------------------------------------------------------------- SQL stating each result

_JOBS_CLEAN_CTE = """
jobs_cut AS (
  SELECT row_number() OVER () AS _ord, job_ID, company_id, employees_count, total_applicants,
         linkedin_followers, details_id,
         substr(job_title, 1, 31) AS job_title, substr(comp_name, 1, 70) AS comp_name,
         substr(work_type, 1, 7) AS work_type, substr(involvement, 1, 10) AS involvement,
         substr(job_details, 1, 12569) AS job_details, substr(industry, 1, 51) AS industry,
         substr(level, 1, 16) AS level, substr(City, 1, 26) AS City, substr(State, 1, 17) AS State
  FROM jobs),
jobs_clean AS (
  SELECT _ord, rtrim(work_type) AS Employment_Type,
    CASE WHEN job_title = 'Not Avilable' THEN '.' ELSE job_title END AS job_title,
    CASE WHEN comp_name = 'Not Avilable' THEN '.' ELSE comp_name END AS comp_name,
    total_applicants,
    CASE WHEN industry = 'Not Avilable' THEN '.' ELSE industry END AS industry,
    CAST((job_ID IS NULL)::INT + (company_id IS NULL)::INT + (employees_count IS NULL)::INT
      + (total_applicants IS NULL)::INT + (linkedin_followers IS NULL)::INT + (details_id IS NULL)::INT
      + (coalesce(trim(job_title), '') = '')::INT + (coalesce(trim(comp_name), '') = '')::INT
      + (coalesce(trim(work_type), '') = '')::INT + (coalesce(trim(involvement), '') = '')::INT
      + (coalesce(trim(job_details), '') = '')::INT + (coalesce(trim(industry), '') = '')::INT
      + (coalesce(trim(level), '') = '')::INT + (coalesce(trim(City), '') = '')::INT
      + (coalesce(trim(State), '') = '')::INT AS INTEGER) AS missing_count
  FROM jobs_cut WHERE rtrim(work_type) IN ('On-site', 'Remote'))
"""

JOB_POSTINGS_CLEAN_SQL = f"""
WITH {_JOBS_CLEAN_CTE}
SELECT job_title, comp_name, Employment_Type, total_applicants, industry, missing_count FROM jobs_clean
"""

_ALIGN_CTE = _JOBS_CLEAN_CTE + """,
jobs_num AS (
  SELECT *, row_number() OVER (ORDER BY Employment_Type NULLS FIRST, _ord) AS Row_Index FROM jobs_clean),
prod_ord AS (
  SELECT row_number() OVER () AS _ord,
         CASE WHEN Employment_Type = 'In-Office' THEN 'On-site' ELSE Employment_Type END AS Employment_Type,
         Hours_Worked_Per_Week, Productivity_Score, Well_Being_Score FROM productivity),
prod_num AS (
  SELECT *, row_number() OVER (ORDER BY Employment_Type NULLS FIRST, _ord) AS Row_Index FROM prod_ord),
merged AS (
  SELECT j.Employment_Type, j.Row_Index, j.job_title, j.comp_name, j.total_applicants, j.industry,
         p.Hours_Worked_Per_Week, p.Productivity_Score, p.Well_Being_Score
  FROM jobs_num j LEFT JOIN prod_num p ON j.Employment_Type = p.Employment_Type AND j.Row_Index = p.Row_Index),
cleaned AS (
  SELECT * FROM merged
  WHERE Hours_Worked_Per_Week IS NOT NULL AND Productivity_Score IS NOT NULL AND Well_Being_Score IS NOT NULL
    AND coalesce(trim(Employment_Type), '') <> '' AND coalesce(trim(job_title), '') <> ''
    AND coalesce(trim(comp_name), '') <> '' AND coalesce(trim(industry), '') <> '')
"""

JOB_PRODUCTIVITY_ALIGNMENT_SQL = f"WITH {_ALIGN_CTE} SELECT * FROM merged"

EMPLOYMENT_CLEAN_SUMMARY_SQL = f"""
WITH {_ALIGN_CTE}
SELECT Employment_Type, count(*) AS Count_Records, avg(Productivity_Score) AS Avg_Productivity,
       avg(Well_Being_Score) AS Avg_Well_Being, avg(Hours_Worked_Per_Week) AS Avg_Hours
FROM cleaned GROUP BY Employment_Type
"""

EMPLOYMENT_CLEAN_TABLE_SQL = f"""
WITH {_ALIGN_CTE}
SELECT DISTINCT * EXCLUDE (Row_Index),
       CASE WHEN Hours_Worked_Per_Week > 0 THEN Productivity_Score / Hours_Worked_Per_Week END AS Productivity_Per_Hour
FROM cleaned
"""

EMPLOYMENT_CLEANING_AUDIT_SQL = f"""
WITH {_ALIGN_CTE},
staged AS (
  SELECT 'merged' AS stage, * FROM merged UNION ALL SELECT 'cleaned' AS stage, * FROM cleaned),
long AS (
  SELECT stage, 'Hours_Worked_Per_Week' AS variable, CAST(Hours_Worked_Per_Week AS DOUBLE) AS v FROM staged
  UNION ALL SELECT stage, 'Productivity_Score', CAST(Productivity_Score AS DOUBLE) FROM staged
  UNION ALL SELECT stage, 'Well_Being_Score', CAST(Well_Being_Score AS DOUBLE) FROM staged
  UNION ALL SELECT stage, 'total_applicants', CAST(total_applicants AS DOUBLE) FROM staged)
SELECT stage, variable, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, max(v) AS max
FROM long GROUP BY stage, variable
UNION ALL
SELECT 'removed', 'rows', (SELECT count(*) FROM merged) - (SELECT count(*) FROM cleaned),
       NULL, NULL, NULL, NULL
"""

EMPLOYMENT_TYPE_FREQUENCY_SQL = f"""
WITH {_ALIGN_CTE},
s AS (SELECT 'merged' AS stage, Employment_Type FROM merged UNION ALL SELECT 'cleaned', Employment_Type FROM cleaned)
SELECT stage, Employment_Type, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY stage) AS percent
FROM s GROUP BY stage, Employment_Type
"""

JOB_TABLE_PROFILE_SQL = """
SELECT position, "column", type, non_null, rows FROM (
  SELECT 1 AS position, 'job_ID' AS "column", 'double' AS type, count(job_ID) AS non_null, count(*) AS rows FROM jobs
  UNION ALL SELECT 2, 'job_title', 'string', count(job_title), count(*) FROM jobs
  UNION ALL SELECT 3, 'company_id', 'double', count(company_id), count(*) FROM jobs
  UNION ALL SELECT 4, 'comp_name', 'string', count(comp_name), count(*) FROM jobs
  UNION ALL SELECT 5, 'work_type', 'string', count(work_type), count(*) FROM jobs
  UNION ALL SELECT 6, 'involvement', 'string', count(involvement), count(*) FROM jobs
  UNION ALL SELECT 7, 'employees_count', 'double', count(employees_count), count(*) FROM jobs
  UNION ALL SELECT 8, 'total_applicants', 'double', count(total_applicants), count(*) FROM jobs
  UNION ALL SELECT 9, 'linkedin_followers', 'double', count(linkedin_followers), count(*) FROM jobs
  UNION ALL SELECT 10, 'job_details', 'string', count(job_details), count(*) FROM jobs
  UNION ALL SELECT 11, 'details_id', 'double', count(details_id), count(*) FROM jobs
  UNION ALL SELECT 12, 'industry', 'string', count(industry), count(*) FROM jobs
  UNION ALL SELECT 13, 'level', 'string', count(level), count(*) FROM jobs
  UNION ALL SELECT 14, 'City', 'string', count(City), count(*) FROM jobs
  UNION ALL SELECT 15, 'State', 'string', count(State), count(*) FROM jobs)
"""

EMPLOYMENT_CLASS_MEANS_SQL = """
SELECT Employment_Type, 1 AS type, count(*) AS freq, count(Productivity_Score) AS n,
       avg(Productivity_Score) AS Avg_Productivity
FROM productivity WHERE Employment_Type IS NOT NULL GROUP BY Employment_Type
UNION ALL
SELECT NULL, 0, count(*), count(Productivity_Score), avg(Productivity_Score)
FROM productivity WHERE Employment_Type IS NOT NULL
"""

_BANDS_CTE = """
banded AS (
  SELECT *,
    CASE WHEN Well_Being_Score IS NULL THEN NULL WHEN Well_Being_Score <= 25 THEN 'Bad'
         WHEN Well_Being_Score BETWEEN 26 AND 50 THEN 'Below_Average'
         WHEN Well_Being_Score BETWEEN 51 AND 75 THEN 'Above_Average'
         WHEN Well_Being_Score BETWEEN 76 AND 100 THEN 'Good' ELSE 'Insufficient_Data' END AS well_being_status,
    CASE WHEN Hours_Worked_Per_Week IS NULL THEN NULL WHEN Hours_Worked_Per_Week <= 30 THEN 'Short'
         WHEN Hours_Worked_Per_Week BETWEEN 31 AND 40 THEN 'Medium'
         WHEN Hours_Worked_Per_Week >= 41 THEN 'Long' END AS hours_category
  FROM productivity)
"""

WELLBEING_STATUS_FREQUENCY_SQL = f"""
WITH {_BANDS_CTE},
long AS (SELECT 'well_being_status' AS measure, well_being_status AS level FROM banded
         UNION ALL SELECT 'hours_category', hours_category FROM banded)
SELECT measure, level, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS percent
FROM long WHERE level IS NOT NULL GROUP BY measure, level
"""

JOB_FREQUENCY_TABLES_SQL = """
WITH long AS (
  SELECT 'work_type' AS variable, work_type AS value FROM jobs
  UNION ALL SELECT 'involvement', involvement FROM jobs
  UNION ALL SELECT 'level', level FROM jobs
  UNION ALL SELECT 'industry', industry FROM jobs),
c AS (SELECT variable, value, count(*) AS count FROM long
      WHERE value IS NOT NULL AND trim(value) <> '' GROUP BY variable, value)
SELECT variable, value, count, 100.0 * count / sum(count) OVER (PARTITION BY variable) AS percent,
       sum(count) OVER (PARTITION BY variable ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum_count,
       100.0 * sum(count) OVER (PARTITION BY variable ORDER BY value ROWS UNBOUNDED PRECEDING)
         / sum(count) OVER (PARTITION BY variable) AS cum_percent
FROM c
"""
