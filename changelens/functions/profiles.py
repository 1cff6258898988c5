"""Anonymous profile normalisation, as Column expressions.

A profile is JSON text: ``date, processName, yearOfBirth, gender,
preferredLanguage, enrollmentCenterId, location, channel, assisted,
documents, verified, exceptions, biometricInfo``.  An identity-repository
profile is a pair ``{date, processName, oldProfile, newProfile}``.

Captures in ``biometricInfo`` are read as variants, because validity depends
on JSON types: a capture counts when ``qualityScore`` is a JSON integer and
``attempts`` is a string holding an integer.  Everything here runs inside one
row (higher-order functions over arrays); nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STR = T.StringType()
_STRS = T.ArrayType(T.StringType())

PROFILE_TYPE = T.StructType(
    [
        T.StructField("date", _STR),
        T.StructField("processName", _STR),
        T.StructField("yearOfBirth", _STR),
        T.StructField("gender", _STR),
        T.StructField("preferredLanguage", _STR),
        T.StructField("enrollmentCenterId", _STR),
        T.StructField("location", _STRS),
        T.StructField("channel", _STRS),
        T.StructField("assisted", _STRS),
        T.StructField("documents", _STRS),
        T.StructField("verified", _STRS),
        T.StructField("exceptions", T.ArrayType(T.VariantType())),
        T.StructField("biometricInfo", T.ArrayType(T.VariantType())),
    ]
)

PAIR_TYPE = T.StructType(
    [
        T.StructField("date", _STR),
        T.StructField("processName", _STR),
        T.StructField("oldProfile", PROFILE_TYPE),
        T.StructField("newProfile", PROFILE_TYPE),
    ]
)

DEVICE_TYPE = T.StructType(
    [
        T.StructField(n, _STR)
        for n in ("serialNo", "make", "model", "type", "deviceSubType", "deviceProviderId", "deviceProvider", "dateTime")
    ]
)

# Deployed age bands: [0,5), [5,18), [18,60), then everything else.
DEFAULT_AGE_GROUPS = "0-5, 5-18, 18-60, 60 and above"
# Deployed contact-channel labels: both, phone only, email only, none.
DEFAULT_CHANNEL_LABELS = ("Both phone and email", "only phone", "only email", "None")

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_json_field(c: Column, schema: T.DataType) -> Column:
    """JSON text to a nested value, null if it is no such value; one surplus trailing ``}`` is ignored."""

    def whole(text: Column) -> Column:
        # Inside brackets the parser reads the text to its end.
        documents = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
        return F.get(F.get(F.filter(F.array(documents), lambda found: F.size(found) == 1), 0), 0)

    return F.coalesce(whole(c), whole(F.regexp_replace(c, r"\}\s*\z", "")))


def is_json_object(c: Column) -> Column:
    """Whether the text parses as a JSON object."""
    return F.json_object_keys(c).isNotNull()


# ------------------------------------------------------------------ devices and captures


def decode_device(text: Column) -> Column:
    """Device descriptor text to JSON text: as is when it is JSON, else base64url-decoded.

    Padding is optional; undecodable text gives null.
    """
    b64 = F.translate(text, "-_", "+/")
    padded = F.rpad(b64, (F.ceil(F.length(b64) / F.lit(4)) * F.lit(4)).cast("int"), "=")
    decoded = F.try_to_binary(padded, F.lit("base64")).cast("string")
    return F.when(is_json_object(text), text).when(is_json_object(decoded), decoded)


def decode_device_id(text: Column) -> Column:
    """Device descriptor as a struct without its ``dateTime`` member."""
    return F.from_json(decode_device(text), DEVICE_TYPE).dropFields("dateTime")


def device_serial(text: Column) -> Column:
    return F.get_json_object(decode_device(text), "$.serialNo")


def capture_fields(x: Column) -> Column:
    """One capture (a variant) to ``type, valid, quality, attempts, digital_id``."""
    q = F.try_variant_get(x, "$.qualityScore", "variant")
    a = F.try_variant_get(x, "$.attempts", "variant")
    a_text = F.try_variant_get(x, "$.attempts", "string")
    valid = (
        F.coalesce(F.schema_of_variant(q).isin(*_INTEGER_KINDS), F.lit(False))
        & F.coalesce(F.schema_of_variant(a) == F.lit("STRING"), F.lit(False))
        & F.trim(a_text).try_cast("bigint").isNotNull()
    )
    return F.struct(
        F.try_variant_get(x, "$.type", "string").alias("type"),
        valid.alias("valid"),
        F.try_variant_get(x, "$.qualityScore", "double").alias("quality"),
        F.trim(a_text).try_cast("double").alias("attempts"),
        F.try_variant_get(x, "$.digitalId", "string").alias("digital_id"),
    )


def _mean(arr: Column, field: str) -> Column:
    total = F.aggregate(arr, F.lit(0.0), lambda acc, c: acc + c[field])
    return F.when(F.size(arr) > 0, total / F.size(arr)).otherwise(F.lit(0.0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def biometric_summary(captures: Column) -> Column:
    """Captures to one entry per distinct type, in first-appearance order.

    Each entry: ``type, quality, attempts`` (means over valid captures, 0
    when none is valid), ``captures`` (all captures of the type) and
    ``digital_id`` / ``serial_no`` of the type's first capture, valid or not.
    Types compare case-sensitively; captures without a type are skipped.
    """

    def entry(t: Column, group: Column) -> Column:
        first = F.get(group, 0)
        means = lambda valid: F.struct(_mean(valid, "quality").alias("quality"), _mean(valid, "attempts").alias("attempts"))
        return bound(bound(F.filter(group, lambda c: c["valid"]), means), lambda mean: F.struct(
            t.alias("type"),
            mean["quality"].alias("quality"),
            mean["attempts"].alias("attempts"),
            F.size(group).alias("captures"),
            first["digital_id"].alias("digital_id"),
            device_serial(first["digital_id"]).alias("serial_no"),
        ))

    def entries(caps: Column) -> Column:
        types = F.array_distinct(F.filter(F.transform(caps, lambda c: c["type"]), lambda t: t.isNotNull()))
        return F.transform(types, lambda t: bound(F.filter(caps, lambda c: c["type"] == t), lambda group: entry(t, group)))

    return bound(F.transform(captures, capture_fields), entries)


def biometric_map(captures: Column) -> Column:
    """Biometric summary keyed by capture type (``type -> {quality, attempts, digitalId, ...}``)."""
    summary = biometric_summary(captures)
    return F.map_from_entries(
        F.transform(
            summary,
            lambda s: F.struct(
                s["type"],
                F.struct(
                    s["quality"].alias("quality"),
                    s["attempts"].alias("attempts"),
                    s["captures"].alias("captures"),
                    decode_device_id(s["digital_id"]).alias("digitalId"),
                    s["digital_id"].alias("digitalIdRaw"),
                ),
            ),
        )
    )


# ------------------------------------------------------------------ scalar attributes


def location_hierarchy(c: Column) -> Column:
    """``[zone, postal code, ...]`` to ``{hierarchy1, hierarchy2, ...}`` (a map keyed by level)."""
    return F.map_from_entries(
        F.transform(c, lambda x, i: F.struct(F.concat(F.lit("hierarchy"), (i + 1).cast("string")), x))
    )


def hierarchy_level(c: Column, level: int) -> Column:
    """Element ``level`` (1-based) of a location list; null when absent."""
    return F.get(c, level - 1)


def officer_roles(c: Column) -> Column:
    """First two officer ids as ``{Operator, Supervisor}``; null when the list is empty or null."""
    return F.when(
        F.size(F.coalesce(c, F.array().cast("array<string>"))) > 0,
        F.struct(F.get(c, 0).alias("Operator"), F.get(c, 1).alias("Supervisor")),
    )


def parse_age_groups(spec: str) -> list[tuple[int | None, int | None, str]]:
    """``"0-5, 5-18, 18-60, 60 and above"`` to ``[(0, 5, "0-5"), ..., (None, None, "60 and above")]``.

    Every ``low-high`` entry is a band ``[low, high)``; the last entry is the
    label of everything else.
    """
    labels = [s.strip() for s in spec.split(",") if s.strip()]
    bands: list[tuple[int | None, int | None, str]] = []
    for label in labels[:-1]:
        low, high = label.split("-")
        bands.append((int(low), int(high), label))
    bands.append((None, None, labels[-1]))
    return bands


def age_group(year_of_birth: Column, date: Column, groups: str = DEFAULT_AGE_GROUPS) -> Column:
    """Year of ``date`` minus the birth year, as a band label; null when either is missing or not an integer."""
    born = F.trim(year_of_birth).try_cast("int")
    year = F.year(F.try_to_timestamp(date, F.lit("yyyy-MM-dd")))
    age = year - born
    bands = parse_age_groups(groups)
    out = F.lit(bands[-1][2])
    for low, high, label in reversed(bands[:-1]):
        out = F.when((age >= low) & (age < high), F.lit(label)).otherwise(out)
    return F.when(age.isNull(), F.lit(None)).otherwise(out)


def channel_group(c: Column, labels: Sequence[str] = DEFAULT_CHANNEL_LABELS) -> Column:
    """Contact list to both / phone only / email only / none; case-insensitive, nulls skipped."""
    phone = F.coalesce(F.exists(c, lambda x: F.lower(x) == "phone"), F.lit(False))
    email = F.coalesce(F.exists(c, lambda x: F.lower(x) == "email"), F.lit(False))
    both, only_phone, only_email, none = labels
    return (
        F.when(phone & email, F.lit(both))
        .when(phone, F.lit(only_phone))
        .when(email, F.lit(only_email))
        .otherwise(F.lit(none))
    )


def sentence_case(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, F.length(c))))


def geo_point(lat: Column, lon: Column) -> Column:
    """``"lat,lon"`` from the original texts when both parse as numbers, else null."""
    ok = lat.try_cast("double").isNotNull() & lon.try_cast("double").isNotNull()
    return F.when(ok, F.concat_ws(",", lat, lon))


def normalize_profile(
    p: Column,
    date: Column,
    age_groups: str = DEFAULT_AGE_GROUPS,
    channel_labels: Sequence[str] = DEFAULT_CHANNEL_LABELS,
) -> Column:
    """Apply the profile functions to one profile struct, skipping a null profile.

    Adds ``biometrics`` (summary by type), ``ageGroup``, ``channelGroup``,
    ``registrationOfficers`` and ``locationHierarchy``; replaces
    ``processName`` by its sentence-case form.  Inputs are kept.
    """
    out = (
        p.withField("biometrics", biometric_map(p["biometricInfo"]))
        .withField("ageGroup", age_group(p["yearOfBirth"], date, age_groups))
        .withField("channelGroup", channel_group(p["channel"], channel_labels))
        .withField("processName", sentence_case(p["processName"]))
        .withField("registrationOfficers", officer_roles(p["assisted"]))
        .withField("locationHierarchy", location_hierarchy(p["location"]))
    )
    return F.when(p.isNull(), F.lit(None)).otherwise(out)
