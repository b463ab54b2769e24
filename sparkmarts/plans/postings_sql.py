"""Reference SQL (DuckDB dialect) stating what the job-posting jobs return."""

from sparkmarts.operators.postings import RELEVANCE_TERMS, SKILL_TERMS, STANDARD_SEARCHES


def _clean(col: str) -> str:
    return (f"lower(trim(regexp_replace(regexp_replace(coalesce({col}, ''), '<[^>\\n]*>', '', 'g'), "
            f"'[^a-zA-Z0-9]+', ' ', 'g')))")


def _elem(path: str) -> str:
    return f"'$.results[' || pos || '].{path}'"


def _skills(col: str) -> str:
    found = ", ".join(
        f"CASE WHEN regexp_matches(lower(coalesce({col}, '')), '(^|[^\\pL\\p{{Nd}}_]){t}([^\\pL\\p{{Nd}}_]|$)') "
        f"THEN '{t}' END" for t in sorted(SKILL_TERMS))
    return f"list_sort(list_distinct([{found}]))"


_RELEVANT = " OR ".join(f"contains(lower(job_title), '{t}')" for t in RELEVANCE_TERMS)
_SENIORITY = ("CASE WHEN contains(t, 'senior') THEN 'senior' WHEN contains(t, 'junior') THEN 'junior' "
              "WHEN contains(t, 'lead') THEN 'lead' ELSE 'mid' END")
_ROLE = ("CASE WHEN contains(t, 'data engineer') THEN 'data engineer' WHEN contains(t, 'data analyst') "
         "THEN 'data analyst' WHEN contains(t, 'data scientist') THEN 'data scientist' "
         "WHEN contains(t, 'machine learning') THEN 'ml engineer' ELSE 'other' END")
_NUM = "CASE WHEN json_type(body, {p}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, {p}) AS DOUBLE) END"

RAW_POSTINGS_SQL = f"""
WITH ok AS (
  SELECT * FROM job_responses
  WHERE http_status = 200 AND coalesce(json_valid(body) AND try(json_type(body)) = 'OBJECT', false)
    AND json_type(body, '$.results') = 'ARRAY'),
idx AS (
  SELECT response_id, snapshot_id, search_keyword, fetched_at, body,
         unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM ok),
raw AS (
  SELECT response_id, CAST(pos AS INTEGER) AS position, snapshot_id, search_keyword,
    json_extract_string(body, {_elem('title')}) AS job_title,
    json_extract_string(body, {_elem('company.display_name')}) AS company,
    json_extract_string(body, {_elem('location.display_name')}) AS location,
    json_extract_string(body, {_elem('description')}) AS description,
    {_NUM.format(p=_elem('salary_min'))} AS salary_min,
    {_NUM.format(p=_elem('salary_max'))} AS salary_max,
    json_extract_string(body, {_elem('redirect_url')}) AS redirect_url,
    fetched_at AS scraped_at
  FROM idx),
relevant AS (SELECT * FROM raw WHERE coalesce({_RELEVANT}, false)),
cleaned AS (
  SELECT *, {_clean('job_title')} AS clean_title, {_clean('company')} AS clean_company,
         {_clean('location')} AS clean_location, {_clean('description')} AS clean_description FROM relevant),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY clean_title, clean_company
                                               ORDER BY snapshot_id, response_id, position) AS rn FROM cleaned)
  WHERE rn = 1),
postings AS (
  SELECT clean_title AS job_title, clean_company AS company, clean_location AS location,
         clean_description AS description, salary_min, salary_max,
         {_SENIORITY.replace('t,', 'clean_title,')} AS seniority, {_ROLE.replace('t,', 'clean_title,')} AS role_category,
         scraped_at, {_skills('clean_description')} AS skills_extracted
  FROM firsts)
"""

_RAW_COLS = ("response_id, position, snapshot_id, search_keyword, job_title, company, location, description, "
             "salary_min, salary_max, redirect_url, scraped_at")

FLATTEN_API_RESULTS_SQL = RAW_POSTINGS_SQL + f"SELECT {_RAW_COLS} FROM raw"

LATEST_SNAPSHOT_POSTINGS_SQL = RAW_POSTINGS_SQL + f"""
SELECT {_RAW_COLS} FROM raw WHERE snapshot_id = (SELECT max(snapshot_id) FROM job_responses)"""

FILTER_KEYWORDS_SQL = RAW_POSTINGS_SQL + "SELECT response_id, position, job_title FROM relevant"

CLEAN_TEXT_SQL = RAW_POSTINGS_SQL + f"""
SELECT response_id, position, {_clean('job_title')} AS clean_title, {_clean('company')} AS clean_company,
       {_clean('location')} AS clean_location, {_clean('description')} AS clean_description FROM raw"""

DEDUP_KEEP_FIRST_SQL = RAW_POSTINGS_SQL + f"""
SELECT clean_title, clean_company, response_id, position, location FROM (
  SELECT *, row_number() OVER (PARTITION BY clean_title, clean_company ORDER BY snapshot_id, response_id, position) AS r
  FROM (SELECT *, {_clean('job_title')} AS clean_title, {_clean('company')} AS clean_company FROM raw))
WHERE r = 1"""

CLASSIFY_SENIORITY_SQL = RAW_POSTINGS_SQL + f"""
SELECT response_id, position, {_SENIORITY} AS seniority FROM (SELECT *, {_clean('job_title')} AS t FROM raw)"""

CLASSIFY_ROLE_SQL = RAW_POSTINGS_SQL + f"""
SELECT response_id, position, {_ROLE} AS role_category FROM (SELECT *, {_clean('job_title')} AS t FROM raw)"""

EXTRACT_SKILLS_SQL = RAW_POSTINGS_SQL + f"""
SELECT response_id, position, {_skills('description')} AS skills FROM raw"""

_SEARCH_ORDINAL = "CASE search_keyword " + " ".join(
    f"WHEN '{s}' THEN {i}" for i, s in enumerate(STANDARD_SEARCHES)) + " END"

JOB_SEARCH_UNION_SQL = RAW_POSTINGS_SQL + f"""
SELECT {_RAW_COLS}, CAST({_SEARCH_ORDINAL} AS INTEGER) AS search_ordinal FROM relevant
WHERE search_keyword IN ({", ".join(f"'{s}'" for s in STANDARD_SEARCHES)})"""

JOB_POSTINGS_BACKFILL_SQL = RAW_POSTINGS_SQL + "SELECT * FROM postings"

JOB_POSTINGS_ETL_SQL = RAW_POSTINGS_SQL.replace(
    "relevant AS (SELECT * FROM raw WHERE",
    "relevant AS (SELECT * FROM raw WHERE snapshot_id = (SELECT max(snapshot_id) FROM job_responses) AND") \
    + "SELECT * FROM postings"

JOBS_SKILL_DEMAND_SQL = RAW_POSTINGS_SQL + """
SELECT skill, count(*) AS postings, count(*) / (SELECT count(*) FROM postings) AS share
FROM (SELECT unnest(skills_extracted) AS skill FROM postings) GROUP BY skill"""

JOBS_ROLE_DISTRIBUTION_SQL = RAW_POSTINGS_SQL + """
SELECT role_category, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share FROM postings GROUP BY role_category"""

JOBS_SENIORITY_TREND_SQL = RAW_POSTINGS_SQL + """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', scraped_at) AS DATE)) AS DATE) AS week_start, seniority,
       count(*) AS postings FROM postings GROUP BY ALL"""

JOBS_COMPANY_HIRING_SQL = RAW_POSTINGS_SQL + """
SELECT company, count(*) AS postings, count(DISTINCT role_category) AS distinct_roles,
       min(salary_min) AS min_salary, max(salary_max) AS max_salary FROM postings GROUP BY company"""

SNAPSHOT_LANDING_SQL = RAW_POSTINGS_SQL + """
SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY response_id, position) - 1 AS ordinal, job_title, company, location,
       description, salary_min, salary_max, redirect_url, scraped_at
FROM relevant"""

POSTING_LIFETIMES_SQL = RAW_POSTINGS_SQL + """
SELECT clean_title AS job_title, clean_company AS company, to_timestamp(min(snapshot_id)) AS first_seen, to_timestamp(max(snapshot_id)) AS last_seen,
       count(DISTINCT snapshot_id) AS snapshots, max(snapshot_id) = (SELECT max(snapshot_id) FROM job_responses) AS in_latest
FROM cleaned GROUP BY clean_title, clean_company"""
