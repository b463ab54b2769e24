"""Job postings: flatten search API responses, filter, clean, deduplicate and tag.

Everything is a native column expression (regex, substring tests, arrays), so
plans contain no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmarts.functions.text import clean_text, contains_any, first_label, whole_word_terms
from sparkmarts.functions.times import iso_week_monday, utc_date

# Title terms that make a posting relevant to data work.
RELEVANCE_TERMS = ["analytics", "big data", "data analyst", "data engineer", "data scientist", "etl",
                   "machine learning"]
# Seniority keywords in priority order, then the default.
SENIORITY_RULES = [("senior", "senior"), ("junior", "junior"), ("lead", "lead")]
SENIORITY_DEFAULT = "mid"
# Role phrases in priority order with their labels, then the default.
ROLE_RULES = [("data engineer", "data engineer"), ("data analyst", "data analyst"),
              ("data scientist", "data scientist"), ("machine learning", "ml engineer")]
ROLE_DEFAULT = "other"
# Skill vocabulary matched as whole words.
SKILL_TERMS = ["airflow", "aws", "azure", "deep learning", "docker", "etl", "gcp", "hadoop", "kubernetes",
               "machine learning", "mongodb", "mysql", "numpy", "pandas", "postgresql", "power bi", "python",
               "snowflake", "spark", "sql", "tableau"]
# Standard searches, in order.
STANDARD_SEARCHES = ["data engineer", "data analyst", "python etl", "big data engineer"]

_NAME = T.StructType([T.StructField("display_name", T.StringType())])
RESULT_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("company", _NAME),
    T.StructField("location", _NAME),
    T.StructField("description", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("redirect_url", T.StringType()),
])
BODY_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(RESULT_SCHEMA))])

RAW_COLUMNS = ["response_id", "position", "snapshot_id", "search_keyword", "job_title", "company", "location",
               "description", "salary_min", "salary_max", "redirect_url", "scraped_at"]
SNAPSHOT_COLUMNS = ["job_title", "company", "location", "description", "salary_min", "salary_max", "redirect_url", "scraped_at"]
FINAL_COLUMNS = ["job_title", "company", "location", "description", "salary_min", "salary_max", "seniority",
                 "role_category", "scraped_at", "skills_extracted"]


def flatten_results(responses: DataFrame) -> DataFrame:
    """One raw posting per result of each successful response, with its position.

    Non-200 responses and bodies that are not an object with a ``results``
    array give no rows; absent or null members give nulls.
    """
    ok = responses.filter(F.col("http_status") == 200)
    parsed = ok.select("response_id", "snapshot_id", "search_keyword", "fetched_at",
                       F.from_json("body", BODY_SCHEMA).alias("_body"))
    exploded = parsed.select("response_id", "snapshot_id", "search_keyword", "fetched_at",
                             F.posexplode("_body.results").alias("position", "_r"))
    return exploded.select(
        "response_id", F.col("position").cast("int"), "snapshot_id", "search_keyword",
        F.col("_r.title").alias("job_title"),
        F.col("_r.company.display_name").alias("company"),
        F.col("_r.location.display_name").alias("location"),
        F.col("_r.description").alias("description"),
        F.col("_r.salary_min").alias("salary_min"),
        F.col("_r.salary_max").alias("salary_max"),
        F.col("_r.redirect_url").alias("redirect_url"),
        F.col("fetched_at").alias("scraped_at"))


def relevant(raw: DataFrame, terms: Sequence[str] = RELEVANCE_TERMS) -> DataFrame:
    """Postings whose lowercased raw title contains a relevance term; null titles drop."""
    return raw.filter(contains_any(F.col("job_title"), terms))


def with_clean_text(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "clean_title": clean_text(F.col("job_title")),
        "clean_company": clean_text(F.col("company")),
        "clean_location": clean_text(F.col("location")),
        "clean_description": clean_text(F.col("description")),
    })


def seniority(title: F.Column) -> F.Column:
    return first_label(title, SENIORITY_RULES, SENIORITY_DEFAULT)


def role_category(title: F.Column) -> F.Column:
    return first_label(title, ROLE_RULES, ROLE_DEFAULT)


def skills(description: F.Column) -> F.Column:
    return whole_word_terms(description, SKILL_TERMS)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key by ``order`` (ascending), as a min-of-struct aggregate.

    ``min(struct(order..., rest...))`` is combined map-side, so a key repeated
    millions of times is reduced before the shuffle; the result does not
    depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return packed.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]])


def tagged_postings(raw: DataFrame) -> DataFrame:
    """Relevant raw postings, cleaned, first per clean (title, company), tagged."""
    cleaned = with_clean_text(relevant(raw)).select(
        "snapshot_id", "response_id", "position", "clean_title", "clean_company", "clean_location",
        "clean_description", "salary_min", "salary_max", "scraped_at")
    first = first_per_key(cleaned, ["clean_title", "clean_company"], ["snapshot_id", "response_id", "position"])
    return first.select(
        F.col("clean_title").alias("job_title"), F.col("clean_company").alias("company"),
        F.col("clean_location").alias("location"), F.col("clean_description").alias("description"),
        "salary_min", "salary_max",
        seniority(F.col("clean_title")).alias("seniority"),
        role_category(F.col("clean_title")).alias("role_category"),
        "scraped_at",
        skills(F.col("clean_description")).alias("skills_extracted"))


def skill_demand(postings: DataFrame) -> DataFrame:
    """Postings per skill and its share of all postings.

    One pass: each posting contributes a weight of 1 on its first exploded
    element (or its null row when it has no skills), so the window total over
    the small per-skill aggregate is the number of postings.
    """
    exploded = postings.select(F.posexplode_outer("skills_extracted").alias("_pos", "skill"))
    weight = F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, 1).otherwise(0)
    counts = exploded.groupBy("skill").agg(F.count("skill").alias("postings"), F.sum(weight).alias("_w"))
    total = F.sum("_w").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("share", F.col("postings") / total)
            .filter(F.col("skill").isNotNull()).select("skill", "postings", "share"))


def role_distribution(postings: DataFrame) -> DataFrame:
    counts = postings.groupBy("role_category").agg(F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy(F.lit(1)))
    return counts.select("role_category", "postings", (F.col("postings") / total).alias("share"))


def seniority_trend(postings: DataFrame) -> DataFrame:
    week = iso_week_monday(utc_date(F.col("scraped_at")))
    return postings.groupBy(week.alias("week_start"), "seniority").agg(F.count(F.lit(1)).alias("postings"))


def company_hiring(postings: DataFrame) -> DataFrame:
    return postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("role_category").alias("distinct_roles"),
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"))


def search_union(raw: DataFrame, searches: Sequence[str] = STANDARD_SEARCHES) -> DataFrame:
    """Relevant raw postings of the standard searches, tagged with the search's ordinal."""
    ordinal = F.array_position(F.array(*[F.lit(s) for s in searches]), F.col("search_keyword")).cast("int") - 1
    return relevant(raw).withColumn("search_ordinal", ordinal).filter(F.col("search_ordinal") >= 0)


def export_rows(postings: DataFrame) -> DataFrame:
    """CSV-ready postings: skills as a JSON array text, time as ISO text."""
    return postings.withColumns({
        "skills_extracted": F.to_json(F.col("skills_extracted")),
        "scraped_at": F.date_format(F.col("scraped_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"),
    })


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """Relevant postings with their ``ordinal`` in the snapshot, from 0 without gaps, by response and position.

    Only the number of postings per response is summed over a snapshot, not the postings themselves.
    """
    kept = relevant(raw)
    inside = F.row_number().over(Window.partitionBy("response_id").orderBy("position")) - 1
    before = Window.partitionBy("snapshot_id").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = kept.groupBy("snapshot_id", "response_id").agg(F.count("*").alias("postings"))
    starts = counts.select("response_id", F.coalesce(F.sum("postings").over(before), F.lit(0)).alias("start"))
    return kept.withColumn("inside", inside).join(starts, "response_id").select(
        "snapshot_id", (F.col("start") + F.col("inside")).alias("ordinal"), *SNAPSHOT_COLUMNS)


def lifetimes(raw: DataFrame, latest: int | None) -> DataFrame:
    """Per relevant posting, by clean title and company: when it was first and last seen, in how many extracts, and whether in ``latest``."""
    seen = relevant(raw).select(clean_text(F.col("job_title")).alias("job_title"), clean_text(F.col("company")).alias("company"), "snapshot_id").distinct()
    return seen.groupBy("job_title", "company").agg(
        F.timestamp_seconds(F.min("snapshot_id")).alias("first_seen"), F.timestamp_seconds(F.max("snapshot_id")).alias("last_seen"),
        F.count("*").alias("snapshots"), (F.max("snapshot_id") == F.lit(latest)).alias("in_latest"))
