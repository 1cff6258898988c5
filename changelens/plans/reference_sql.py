"""Reference SQL (DuckDB dialect) for some jobs, computed straight from the record tables.

Each statement reads the raw tables as views named ``change_records``,
``master_changes``, ``profile_changes`` and ``registration_rows`` and
restates a job's result without any of this library's code.  Tests compare
the Spark jobs with them.
"""

from __future__ import annotations

# A record is valid when it is a tombstone or an envelope with an object
# payload, a known operation and an object source block.
_CLASSIFIED = """
SELECT topic, partition, "offset", key, value,
       value IS NULL AS tomb,
       CASE WHEN value IS NOT NULL AND json_valid(value)
            THEN json_extract_string(value, '$.payload.op') END AS op,
       CASE WHEN value IS NOT NULL AND json_valid(value)
            THEN json_type(json_extract(value, '$.payload')) END AS payload_type,
       CASE WHEN value IS NOT NULL AND json_valid(value)
            THEN json_type(json_extract(value, '$.payload.source')) END AS source_type
FROM {table}
"""

_VALID = "tomb OR (payload_type = 'OBJECT' AND op IN ('c', 'u', 'd', 'r') AND source_type = 'OBJECT')"


def _current(topics: list[str], table: str = "change_records") -> str:
    """Current rows (deciding record not a delete) of the given topics, with ``value`` kept."""
    topic_list = ", ".join(f"'{t}'" for t in topics)
    return f"""
    WITH c AS ({_CLASSIFIED.format(table=table)}),
         v AS (SELECT * FROM c WHERE topic IN ({topic_list}) AND ({_VALID})),
         m AS (SELECT topic, key, max("offset") AS "offset" FROM v GROUP BY topic, key),
         d AS (SELECT DISTINCT v.topic, v.key, v."offset", v.op, v.tomb, v.value
               FROM v JOIN m USING (topic, key, "offset"))
    SELECT * FROM d WHERE NOT (tomb OR op = 'd')
    """


def _after(field: str) -> str:
    return f"json_extract_string(value, '$.payload.after.{field}')"


def _tokens(expr: str) -> str:
    return f"regexp_extract_all(lower({expr}), '[\\p{{L}}\\p{{N}}_]+')"


def _phrase(expr: str, phrase: str) -> str:
    return f"coalesce(contains(' ' || array_to_string({_tokens(expr)}, ' ') || ' ', ' {phrase} '), false)"


LATEST_CHANGE_PER_KEY = f"""
WITH c AS ({_CLASSIFIED.format(table="change_records")}),
     v AS (SELECT * FROM c WHERE {_VALID}),
     m AS (SELECT topic, key, max("offset") AS "offset" FROM v GROUP BY topic, key)
SELECT DISTINCT v.topic, v.key, v."offset", v.op, (v.tomb OR coalesce(v.op = 'd', false)) AS deleted
FROM v JOIN m USING (topic, key, "offset")
"""

DECODED_RECORDS = f"""
WITH c AS ({_CLASSIFIED.format(table="change_records")}),
     v AS (SELECT * FROM c WHERE {_VALID})
SELECT DISTINCT topic, partition, "offset", op,
       CASE WHEN tomb THEN regexp_replace(topic, '^[^.]*\\.', '')
            ELSE json_extract_string(value, '$.payload.source.schema') || '.' ||
                 json_extract_string(value, '$.payload.source.table') END AS qualified_table,
       make_timestamp(CAST(json_extract(value, '$.payload.source.ts_ms') AS BIGINT) * 1000) AS source_ts_ms,
       CAST(json_extract(value, '$.payload.source.lsn') AS BIGINT) AS source_lsn,
       tomb AS is_tombstone,
       CAST(json_extract(key, '$.payload') AS VARCHAR) AS key_json
FROM v
"""

_AUTH = _current(["rpt.ida.auth_transaction"])
_PARTNER = f"coalesce({_after('requested_entity_type')} <> 'INTERNAL', true)"
_IS_AUTH = (
    f"NOT {_phrase(_after('auth_type_code'), 'kyc auth')} AND NOT {_phrase(_after('auth_type_code'), 'otp request')}"
)

AUTH_COUNTS = f"""
SELECT count(*) FILTER (WHERE {_IS_AUTH}) AS auth,
       count(*) FILTER (WHERE {_IS_AUTH} AND {_phrase(_after('auth_type_code'), 'demo auth')}) AS demo_auth,
       count(*) FILTER (WHERE {_IS_AUTH} AND {_phrase(_after('auth_type_code'), 'otp auth')}) AS otp_auth,
       count(*) FILTER (WHERE {_IS_AUTH} AND ({_phrase(_after('auth_type_code'), 'face auth')}
                                 OR {_phrase(_after('auth_type_code'), 'iris auth')}
                                 OR {_phrase(_after('auth_type_code'), 'fingerprint auth')})) AS biometric_auth,
       count(*) FILTER (WHERE {_phrase(_after('auth_type_code'), 'kyc auth')}) AS kyc_auth
FROM ({_AUTH}) a
WHERE {_PARTNER}
"""

AUTH_TYPE_LABELS = f"""
SELECT {_after('auth_type_code')} AS auth_type_code,
       CASE WHEN length({_after('auth_type_code')}) > 8
            THEN substr({_after('auth_type_code')}, 1, 8) || '...'
            ELSE {_after('auth_type_code')} END AS label,
       count(*) AS count
FROM ({_AUTH}) a
WHERE {_after('auth_type_code')} IS NOT NULL
GROUP BY 1, 2
"""

PREREG_TOTAL = f"""
SELECT count(*) AS count
FROM ({_current(["rpt.prereg.applicant_demographic", "rpt.prereg.applicant_demographic_consumed"])}) a
"""

SYNCED_TOTAL = f"""
SELECT count(*) AS count FROM ({_current(["rpt.regprc.registration_list"])}) a
"""

_REG = _current(["rpt.regprc.registration"])

REGISTRATION_TYPES = f"""
WITH counts AS (
  SELECT {_after('process')} AS value, count(*) AS count
  FROM ({_REG}) r WHERE {_after('process')} IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY count DESC, value) AS rk FROM counts)
SELECT value, false AS is_other, count FROM ranked WHERE rk <= 5
UNION ALL
SELECT NULL, true, sum(count)::BIGINT FROM ranked WHERE rk > 5 HAVING sum(count) > 0
"""

STAGE_COUNTS = f"""
SELECT count(*) AS total,
""" + ",\n".join(
    f"       count(*) FILTER (WHERE list_contains({_tokens(_after('latest_trn_type_code'))}, '{s}')) AS {s}"
    for s in (
        "upload_packet",
        "validate_packet",
        "packet_reprocess",
        "osi_validate",
        "demographic_verification",
        "biographic_verification",
        "print_service",
        "print_postal_service",
    )
) + f"""
FROM ({_REG}) r
"""

_MICROS_DAY = "CAST(make_timestamp({m} - {m} % 1000) AS DATE)"

PREREG_WEEKLY = f"""
WITH a AS (
  SELECT coalesce(CAST(json_extract(value, '$.payload.after.upd_dtimes') AS BIGINT),
                  CAST(json_extract(value, '$.payload.after.cr_dtimes') AS BIGINT)) AS t
  FROM ({_current(["rpt.prereg.applicant_demographic", "rpt.prereg.applicant_demographic_consumed"])}) x)
SELECT CAST(date_trunc('week', make_timestamp(t - t % 1000)) AS DATE) AS week_start, count(*) AS count
FROM a WHERE t IS NOT NULL GROUP BY 1
"""

KYC_TREND = f"""
WITH a AS (
  SELECT CAST(json_extract(value, '$.payload.after.request_dtimes') AS BIGINT) AS t
  FROM ({_AUTH}) x
  WHERE {_PARTNER} AND {_phrase(_after('auth_type_code'), 'kyc auth')})
SELECT CAST(make_timestamp(t - t % 1000) AS DATE) AS day, count(*) AS count
FROM a WHERE t IS NOT NULL GROUP BY 1
"""
