"""Job-posting jobs over the landed search API responses (``job_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import postings as po
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.files import write_csv
from sparkmarts.sinks.versions import current_slices, current_table, has_rows, new_version, replace_slices, replace_table
from sparkmarts.sources.tables import read_table

RESPONSES = "job_responses"
# Snapshot timestamps keep microseconds (the JSON default would cut them to milliseconds).
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RAW_SNAPSHOT_SCHEMA = ("response_id long, position int, snapshot_id long, search_keyword string, job_title string, "
                       "company string, location string, description string, salary_min double, "
                       "salary_max double, redirect_url string, scraped_at timestamp")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESPONSES)


def raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.flatten_results(_responses(spark, tables_dir))


def latest_snapshot_id(responses: DataFrame) -> int:
    """Greatest ``snapshot_id``; fails when there are no responses."""
    latest = responses.agg(F.max("snapshot_id")).first()[0]
    if latest is None:
        raise RuntimeError("no job-search extract has landed")
    return latest


def flatten_api_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_postings(spark, tables_dir)


def latest_snapshot_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings of the latest extract only; the snapshot filter is a literal pushed to the scan."""
    responses = _responses(spark, tables_dir)
    latest = latest_snapshot_id(responses)
    return po.flatten_results(responses.filter(F.col("snapshot_id") == F.lit(latest)))


def filter_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.relevant(raw_postings(spark, tables_dir)).select("response_id", "position", "job_title")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.with_clean_text(raw_postings(spark, tables_dir)).select(
        "response_id", "position", "clean_title", "clean_company", "clean_location", "clean_description")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First raw posting per clean (title, company) by snapshot, response and position."""
    cleaned = po.with_clean_text(raw_postings(spark, tables_dir)).select(
        "clean_title", "clean_company", "snapshot_id", "response_id", "position", "location")
    first = po.first_per_key(cleaned, ["clean_title", "clean_company"], ["snapshot_id", "response_id", "position"])
    return first.select("clean_title", "clean_company", "response_id", "position", "location")


def classify_seniority(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_postings(spark, tables_dir)
    return raw.select("response_id", "position", po.seniority(po.clean_text(F.col("job_title"))).alias("seniority"))


def classify_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_postings(spark, tables_dir)
    return raw.select("response_id", "position",
                      po.role_category(po.clean_text(F.col("job_title"))).alias("role_category"))


def extract_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills named as whole words in the lowercased raw description."""
    raw = raw_postings(spark, tables_dir)
    return raw.select("response_id", "position", po.skills(F.col("description")).alias("skills"))


def job_search_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.search_union(raw_postings(spark, tables_dir)).select(*po.RAW_COLUMNS, "search_ordinal")


def run_postings_etl(spark: SparkSession, responses: DataFrame, root: str, latest_only: bool = True) -> None:
    """Extract relevant raw postings to JSON snapshots, read back, clean, dedup, tag, replace.

    With ``latest_only`` only the latest snapshot is written and read back; otherwise every snapshot is.
    Snapshots land under ``root/landing``, where those of earlier runs stay. The table in
    ``root/collection`` is replaced only when the result is non-empty.
    """
    if latest_only:
        snapshot = latest_snapshot_id(responses)
        responses = responses.filter(F.col("snapshot_id") == F.lit(snapshot))
    raw = po.relevant(po.flatten_results(responses))
    landing = new_version(f"{root}/landing")
    raw.write.partitionBy("snapshot_id").option("timestampFormat", SNAPSHOT_TIME_FORMAT).json(landing)
    landed = spark.read.schema(RAW_SNAPSHOT_SCHEMA).option("timestampFormat", SNAPSHOT_TIME_FORMAT).json(landing)
    replace_table(po.tagged_postings(landed), f"{root}/collection", accept=has_rows)


LANDED_SCHEMA = ("snapshot_id long, ordinal long, job_title string, company string, location string, description string, "
                 "salary_min double, salary_max double, redirect_url string, scraped_at timestamp")


def land_snapshots(responses: DataFrame, root: str) -> None:
    """Land the relevant raw postings of each extract as a JSON snapshot ``snapshot=<id>``; landing it again replaces it."""
    rows = po.snapshot_rows(po.flatten_results(responses)).repartitionByRange("snapshot_id", "ordinal")
    replace_slices(rows.withColumn("snapshot", F.col("snapshot_id")), root, "snapshot", "json", timestampFormat=SNAPSHOT_TIME_FORMAT)


def landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All landed postings; ``snapshot_id`` and ``ordinal`` give their order."""
    folders = current_slices(spark, root, "snapshot")
    if not folders:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).option("timestampFormat", SNAPSHOT_TIME_FORMAT).json(folders)


def job_snapshot_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every extract landed as its own snapshot, and all snapshots read back."""
    root = root or new_work_dir(spark, "job-snapshots")
    land_snapshots(_responses(spark, tables_dir), root)
    return landed_snapshots(spark, root)


def _stored_postings(spark: SparkSession, tables_dir: str, latest_only: bool, root: str | None) -> DataFrame:
    root = root or new_work_dir(spark, "postings")
    run_postings_etl(spark, _responses(spark, tables_dir), root, latest_only)
    stored = current_table(spark, f"{root}/collection")
    if stored is None:
        return po.tagged_postings(spark.createDataFrame([], RAW_SNAPSHOT_SCHEMA)).select(*po.FINAL_COLUMNS)
    return stored.select(*po.FINAL_COLUMNS)


def job_postings_etl(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Postings collection rebuilt from the latest extract."""
    return _stored_postings(spark, tables_dir, True, root)


def job_postings_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Postings collection rebuilt from every landed extract."""
    return _stored_postings(spark, tables_dir, False, root)


def job_postings_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The collection stored under ``root`` exported to one CSV folder with a header; returns the CSV rows.

    If nothing is stored there yet, the collection is built first.
    """
    root = root or new_work_dir(spark, "postings")
    stored = current_table(spark, f"{root}/collection")
    rows = po.export_rows(job_postings_etl(spark, tables_dir, root) if stored is None else stored.select(*po.FINAL_COLUMNS))
    path = new_version(f"{root}/export")
    write_csv(rows, path)
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema(rows.schema).csv(path))


def all_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled postings computed in one plan (no intermediate writes), for reports."""
    return po.tagged_postings(raw_postings(spark, tables_dir))


def jobs_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.skill_demand(all_postings(spark, tables_dir))


def jobs_role_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.role_distribution(all_postings(spark, tables_dir))


def jobs_seniority_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.seniority_trend(all_postings(spark, tables_dir))


def jobs_company_hiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.company_hiring(all_postings(spark, tables_dir))


def job_posting_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each posting stays advertised over all extracts; an extract without postings still counts as the latest."""
    responses = _responses(spark, tables_dir)
    return po.lifetimes(po.flatten_results(responses), responses.agg(F.max("snapshot_id")).first()[0])
