"""Spark jobs against reference SQL run by DuckDB over the same record tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from changelens.plans import records, reference_sql, reports

TABLES = ("change_records", "master_changes", "profile_changes", "registration_rows")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


CASES = [
    (records.latest_change_per_key, reference_sql.LATEST_CHANGE_PER_KEY),
    (records.decode_change_records, reference_sql.DECODED_RECORDS),
    (reports.report_auth_counts, reference_sql.AUTH_COUNTS),
    (reports.report_auth_type_labels, reference_sql.AUTH_TYPE_LABELS),
    (reports.report_prereg_total, reference_sql.PREREG_TOTAL),
    (reports.report_synced_total, reference_sql.SYNCED_TOTAL),
    (reports.report_registration_types, reference_sql.REGISTRATION_TYPES),
    (reports.report_stage_counts, reference_sql.STAGE_COUNTS),
    (reports.report_prereg_weekly, reference_sql.PREREG_WEEKLY),
    (reports.report_kyc_trend, reference_sql.KYC_TREND),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = _rows(job(spark, folder).collect())
    want = _rows(_duck(folder, sql))
    assert got == want
