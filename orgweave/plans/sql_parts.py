"""Shared pieces of the DuckDB expected-result SQL used to test the jobs.

The statements run over views named after the landing tables.  Each job module
keeps the full statement of what it computes beside its code; these fragments
hold the definitions those statements share.
"""

# Job date text: a y-m-d date, optionally followed by a space or T and a time.
JOB_DATE_REGEX = r"^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?\s*$"


def parse_date_sql(column: str) -> str:
    return f"try_cast(regexp_extract({column}, '{JOB_DATE_REGEX}', 1) AS DATE)"


KNOWN_CTE = """known AS (SELECT DISTINCT company_id FROM company_records WHERE company_id IS NOT NULL)"""

NAMES_CTE = """names AS (
  SELECT company_id, company_name, headcount FROM (
    SELECT company_id, company_name, headcount,
           row_number() OVER (PARTITION BY company_id ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
    FROM company_records WHERE company_id IS NOT NULL) t
  WHERE rn = 1)"""

STINTS_CTE = f"""stints AS (
  SELECT person_id, company_id, start_date, end_date, employment_title, start_text, end_text FROM (
    SELECT person_id, company_id, {parse_date_sql('start_date')} AS start_date,
           {parse_date_sql('end_date')} AS end_date, employment_title,
           start_date AS start_text, end_date AS end_text,
           row_number() OVER (PARTITION BY person_id, company_id, {parse_date_sql('start_date')}
                              ORDER BY loaded_at DESC, source_file DESC, pos DESC) AS rn
    FROM employment_records WHERE person_id IS NOT NULL AND company_id IS NOT NULL) t
  WHERE rn = 1)"""

PAIRS_CTE = """pairs AS (
  SELECT DISTINCT parent_company_id, acquired_company_id FROM acquisition_records
  WHERE parent_company_id IS NOT NULL AND acquired_company_id IS NOT NULL)"""


def status_cte(as_of: str) -> str:
    """Per known person-employer pair: whether a stint is open or has ended at ``as_of``."""
    return f"""status AS (
  SELECT s.person_id, s.company_id,
         bool_or(NOT coalesce(s.end_date < DATE '{as_of}', false)) AS has_open,
         bool_or(coalesce(s.end_date < DATE '{as_of}', false)) AS has_ended
  FROM stints s JOIN known k ON k.company_id = s.company_id
  GROUP BY s.person_id, s.company_id)"""
