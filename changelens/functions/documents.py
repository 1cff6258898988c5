"""Chosen functions at chosen places of a JSON document.

A document is a map from member name to variant, so members that no function
knows stay as they are. A function takes the part of the document at a path
and the whole document, and returns the part with some members changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions import profiles as P

OBJECT = "map<string,variant>"
PartFunction = Callable[[Column, Column], Column]


def member(part: Column, name: str, kind: str = "string") -> Column:
    """One member as another type; null if it is missing or of no such type."""
    return F.try_variant_get(part[name], "$", kind)


def with_member(part: Column, name: str, value: Column) -> Column:
    """The part with one member set; a null value removes it."""
    return F.map_concat(
        F.map_filter(part, lambda k, _: k != name),
        F.map_filter(F.create_map(F.lit(name), value.cast("variant")), lambda _, v: v.isNotNull()),
    )


def as_variant(value: Column) -> Column:
    """A map or struct as a JSON object."""
    return F.to_variant_object(value)


def summarised_biometrics(part: Column, _: Column) -> Column:
    """``biometricInfo`` by capture type: the type's first capture, with mean quality and attempts."""
    def device(first: Column) -> Column:
        decoded = F.try_parse_json(P.decode_device(F.try_variant_get(first["digitalId"], "$", "string")))
        known = F.map_filter(F.try_variant_get(decoded, "$", OBJECT), lambda k, _: k != "dateTime")
        return F.coalesce(as_variant(known), first["digitalId"])

    def entry(captures: Column, summary: Column) -> Column:
        same = F.filter(captures, lambda c: F.try_variant_get(c, "$.type", "string") == summary["type"])
        return P.bound(F.try_variant_get(F.get(same, 0), "$", OBJECT), lambda first: as_variant(F.map_concat(
            F.map_filter(first, lambda k, _: ~k.isin("subType", "digitalId", "qualityScore", "attempts")),
            F.map_filter(F.create_map(F.lit("digitalId"), device(first)), lambda _, v: v.isNotNull()),
            F.create_map(F.lit("qualityScore"), summary["quality"].cast("variant"), F.lit("attempts"), summary["attempts"].cast("variant")),
        )))

    def by_type(captures: Column) -> Column:
        return as_variant(F.map_from_entries(F.transform(
            P.biometric_summary(captures), lambda s: F.struct(s["type"], entry(captures, s))
        )))

    captures = member(part, "biometricInfo", "array<variant>")
    return F.when(captures.isNull(), part).otherwise(with_member(part, "biometricInfo", P.bound(captures, by_type)))


def with_age_group(part: Column, document: Column) -> Column:
    return with_member(part, "ageGroup", P.age_group(member(part, "yearOfBirth"), member(document, "date")))


def with_channel_group(part: Column, _: Column) -> Column:
    return with_member(part, "channel", P.channel_group(member(part, "channel", "array<string>")))


def with_process_name(part: Column, _: Column) -> Column:
    return with_member(part, "processName", P.sentence_case(member(part, "processName")))


def with_location_levels(part: Column, _: Column) -> Column:
    levels = member(part, "location", "array<string>")
    return F.when(levels.isNull(), part).otherwise(with_member(part, "location", as_variant(P.location_hierarchy(levels))))


def with_officers(part: Column, _: Column) -> Column:
    return with_member(part, "registrationOfficers", as_variant(P.officer_roles(member(part, "assisted", "array<string>"))))


PROFILE_FUNCTIONS: dict[str, PartFunction] = {
    "biometrics": summarised_biometrics,
    "age": with_age_group,
    "channel": with_channel_group,
    "process": with_process_name,
    "location": with_location_levels,
    "officers": with_officers,
}


def changed_at(part: Column, steps: Sequence[str], function: PartFunction, document: Column) -> Column:
    """``part`` with ``function`` applied to the object that ``steps`` lead to."""
    if not steps:
        return function(part, document)
    inner = member(part, steps[0], OBJECT)
    changed = P.bound(inner, lambda i: changed_at(i, steps[1:], function, document))
    return F.when(inner.isNull(), part).otherwise(with_member(part, steps[0], as_variant(changed)))


def apply_at_paths(df: DataFrame, column: str, paths: Sequence[str], functions: Sequence[PartFunction]) -> DataFrame:
    """Apply ``functions`` in order to the object at each dotted path of a document column.

    An empty path is the document itself. Parts that are missing, null or no
    objects are skipped, and so are null documents.
    """
    for path in paths:
        for function in functions:
            document = F.col(column)
            changed = changed_at(document, path.split(".") if path else [], function, document)
            # A one-element generator keeps the steps apart, so that none is copied into the next.
            others = [c for c in df.columns if c != column]
            df = df.select(*others, F.explode(F.array(F.when(document.isNotNull(), changed))).alias(column))
    return df
