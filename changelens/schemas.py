"""Declared row schemas of the captured source tables.

Each change message embeds its schema, but reading it per record would mean
inferring a schema from the data.  Declaring the row type once lets
``from_json`` parse straight into typed columns and lets Catalyst prune the
rest.  Kinds:

* ``str``, ``int``, ``long``, ``bool`` - plain values;
* ``ts``   - epoch microseconds (``MicroTimestamp``), read as a timestamp;
* ``date`` - epoch days (``Date``), read as a date;
* ``time`` - microseconds since midnight (``MicroTime``), read as ``HH:mm:ss``.

A column a producer adds later (``auth_channel``) is declared here too and is
null on older records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceTable:
    """One captured table: ``schema.table``, its primary key and its columns."""

    name: str
    key: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def topic_suffix(self) -> str:
        return self.name

    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def json_type(self) -> T.StructType:
        """Row type as it appears inside the change envelope (raw JSON values)."""
        return T.StructType([T.StructField(c, _RAW[k]) for c, k in self.columns])

    def kinds(self) -> dict[str, str]:
        return dict(self.columns)


_RAW = {
    "str": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "bool": T.BooleanType(),
    "ts": T.LongType(),
    "date": T.IntegerType(),
    "time": T.LongType(),
}

AUDIT = "is_deleted:bool cr_by:str cr_dtimes:ts upd_by:str upd_dtimes:ts del_dtimes:ts"
AUDIT_NO_DELETE = "cr_by:str cr_dtimes:ts upd_by:str upd_dtimes:ts"


def _table(name: str, key: str, spec: str) -> SourceTable:
    cols = tuple((item.split(":")[0], item.split(":")[1]) for item in spec.split())
    return SourceTable(name, tuple(key.split(",")), cols)


_DEMOGRAPHIC = (
    "prereg_id:str demog_detail:str demog_detail_hash:str encrypted_dtimes:ts status_code:str "
    "lang_code:str cr_appuser_id:str " + AUDIT_NO_DELETE
)
_DOCUMENT = (
    "id:str prereg_id:str doc_name:str doc_cat_code:str doc_typ_code:str doc_file_format:str "
    "doc_hash:str encrypted_dtimes:ts status_code:str lang_code:str " + AUDIT_NO_DELETE
)
_APPOINTMENT = (
    "id:str regcntr_id:str prereg_id:str booking_dtimes:ts appointment_date:date "
    "slot_from_time:time slot_to_time:time lang_code:str " + AUDIT_NO_DELETE
)

TABLES: dict[str, SourceTable] = {
    t.name: t
    for t in [
        _table(
            "master.doc_type",
            "code,lang_code",
            "code:str lang_code:str name:str descr:str is_active:bool " + AUDIT,
        ),
        _table(
            "master.registration_center",
            "id,lang_code",
            "id:str lang_code:str name:str cntrtyp_code:str addr_line1:str latitude:str longitude:str "
            "location_code:str contact_phone:str number_of_kiosks:int per_kiosk_process_time:time "
            "center_start_time:time center_end_time:time lunch_start_time:time lunch_end_time:time "
            "time_zone:str zone_code:str is_active:bool " + AUDIT,
        ),
        _table(
            "audit.app_audit_log",
            "log_id",
            "log_id:str log_dtimes:ts log_desc:str event_id:str event_type:str event_name:str "
            "action_dtimes:ts host_name:str host_ip:str session_user_id:str session_user_name:str "
            "app_id:str app_name:str module_id:str module_name:str ref_id:str ref_id_type:str cr_by:str",
        ),
        _table("prereg.applicant_demographic", "prereg_id", _DEMOGRAPHIC),
        _table("prereg.applicant_demographic_consumed", "prereg_id", _DEMOGRAPHIC),
        _table("prereg.applicant_document", "id", _DOCUMENT),
        _table("prereg.applicant_document_consumed", "id", _DOCUMENT),
        _table("prereg.reg_appointment", "id", _APPOINTMENT),
        _table("prereg.reg_appointment_consumed", "id", _APPOINTMENT),
        _table(
            "prereg.reg_available_slot",
            "regcntr_id,availability_date,slot_from_time",
            "regcntr_id:str availability_date:date slot_from_time:time slot_to_time:time "
            "available_kiosks:int " + AUDIT,
        ),
        _table(
            "prereg.otp_transaction",
            "id",
            "id:str ref_id:str otp_hash:str generated_dtimes:ts expiry_dtimes:ts "
            "validation_retry_count:int status_code:str lang_code:str " + AUDIT,
        ),
        _table(
            "ida.auth_transaction",
            "id",
            "id:str request_dtimes:ts response_dtimes:ts request_trn_id:str auth_type_code:str "
            "status_code:str status_comment:str lang_code:str ref_id_type:str ref_id:str "
            "requested_entity_type:str requested_entity_id:str requested_entity_name:str "
            + AUDIT
            + " auth_channel:str",
        ),
        _table(
            "regprc.registration",
            "id",
            "id:str reg_id:str reg_type:str process:str source:str status_code:str lang_code:str "
            "status_comment:str latest_trn_id:str latest_trn_type_code:str latest_trn_status_code:str "
            "latest_trn_dtimes:ts pkt_cr_dtimes:ts resume_timestamp:ts default_resume_action:str "
            "reg_process_retry_count:int applicant_type:str " + AUDIT,
        ),
        _table(
            "regprc.registration_list",
            "id",
            "id:str reg_id:str process:str client_status_code:str client_status_comment:str "
            "packet_size:long packet_checksum:str additional_info_req_id:str " + AUDIT,
        ),
        _table(
            "regprc.anonymous_profile",
            "id",
            "id:str process_stage:str profile:str lang_code:str " + AUDIT,
        ),
        _table("idrepo.anonymous_profile", "id", "id:str profile:str lang_code:str " + AUDIT),
        _table(
            "idrepo.channel_info",
            "hashed_channel",
            "hashed_channel:str channel_type:str no_of_records:int " + AUDIT,
        ),
    ]
}

# Envelope metadata block written by the capture connector.
SOURCE_BLOCK = T.StructType(
    [
        T.StructField("ts_ms", T.LongType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
    ]
)

# Columns of a change-record table as read from the message bus.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

def envelope_type(row: T.DataType | None = None) -> T.StructType:
    """``{schema, payload}`` envelope with ``before``/``after`` of the given row type.

    Without a row type only the routing and ordering fields are declared, so the
    parser skips row contents entirely.
    """
    fields = [
        T.StructField("source", SOURCE_BLOCK),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
    if row is not None:
        fields = [T.StructField("before", row), T.StructField("after", row)] + fields
    return T.StructType([T.StructField("payload", T.StructType(fields))])
