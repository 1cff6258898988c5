"""Profile pipelines and profile reports.

* Enrolment profiles (``regprc.anonymous_profile``): one profile per row,
  enriched with the centre's coordinates and the document names, normalised.
* Identity-repository profiles (``idrepo.anonymous_profile``): an
  ``oldProfile``/``newProfile`` pair per row; an update supersedes (removes)
  one earlier row holding its old profile (``operators.supersession``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens.functions import profiles as P
from changelens.functions.documents import PROFILE_FUNCTIONS, apply_at_paths
from changelens.operators import aggregates as A
from changelens.operators.lookups import lookup_array, lookup_overlay, lookup_with_defaults
from changelens.operators.supersession import profile_fingerprint, surviving_rows
from changelens.plans import ingest as I
from changelens.session import use_utc
from changelens.sources.changelog import read_table

LANG = I.PREFERRED_LANGUAGE
# Biometric types of the device-quality report, compared case-sensitively.
DEVICE_TYPES = ("Iris", "Face", "Finger")
# What is normalised in an identity pair, and by which functions, unless a site chooses otherwise.
PAIR_PATHS = ("oldProfile", "newProfile")
DEFAULT_FUNCTIONS = ("biometrics", "age", "channel", "process", "location")


def _lang() -> F.Column:
    return F.coalesce(F.col("lang_code"), F.lit(LANG))


# ------------------------------------------------------------------ enrolment profiles


def enrolment_rows(profiles: DataFrame) -> DataFrame:
    """Current enrolment rows with the profile parsed (null fields when unparsable)."""
    rows = I.current_rows(profiles, "regprc.anonymous_profile")
    return rows.withColumn("p", P.parse_json_field(F.col("profile"), P.PROFILE_TYPE))


def pipeline_enrolment_profile(profiles: DataFrame, centers: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Enrolment profiles enriched and normalised.

    Adds the centre coordinates (key: centre id and the row's language, or
    ``eng``), ``documents_names`` (element-wise lookup, order kept, misses
    null), the normalised profile ``profile_norm`` and ``registrationCenterGeoLocation``.
    """
    rows = enrolment_rows(profiles)
    located = lookup_with_defaults(
        rows,
        centers,
        on=[(F.col("p.enrollmentCenterId"), "id", None), ("lang_code", "lang_code", LANG)],
        outputs={"latitude": "temp_latitude", "longitude": "temp_longitude"},
    )
    named = lookup_array(
        located,
        doc_types,
        ["_key"],
        F.col("p.documents"),
        "code",
        ("name", "documents_names"),
        extra_on=[("lang_code", "lang_code", LANG)],
    )
    return (
        named.withColumn("profile_norm", P.normalize_profile(F.col("p"), F.col("p.date")))
        .withColumn("registrationCenterGeoLocation", P.geo_point(F.col("temp_latitude"), F.col("temp_longitude")))
        .drop("temp_latitude", "temp_longitude")
    )


def enrolment_attributes(enriched: DataFrame) -> DataFrame:
    """Flat normalised attributes of each enrolment profile (null when the profile is unparsable)."""
    p = F.col("p")
    ok = p.isNotNull()

    def when_ok(c):
        return F.when(ok, c)

    return enriched.select(
        "id",
        when_ok(P.sentence_case(p["processName"])).alias("process_name"),
        when_ok(P.age_group(p["yearOfBirth"], p["date"])).alias("age_group"),
        when_ok(P.channel_group(p["channel"])).alias("channel_group"),
        when_ok(P.hierarchy_level(p["location"], 1)).alias("hierarchy1"),
        when_ok(P.hierarchy_level(p["location"], 2)).alias("hierarchy2"),
        when_ok(F.get(p["assisted"], 0)).alias("operator"),
        when_ok(F.get(p["assisted"], 1)).alias("supervisor"),
        when_ok(F.col("registrationCenterGeoLocation")).alias("geo_location"),
        when_ok(F.col("documents_names")).alias("documents_names"),
    )


def biometric_rows(rows: DataFrame, profile: str = "p", id_col: str = "id") -> DataFrame:
    """One row per (row, capture type) of a profile column: means, capture count, device serial."""
    summary = P.biometric_summary(F.col(f"{profile}.biometricInfo"))
    return rows.select(F.col(id_col).alias("id"), F.explode(summary).alias("s")).select(
        "id",
        F.col("s.type").alias("type"),
        F.col("s.quality").alias("quality"),
        F.col("s.attempts").alias("attempts"),
        F.col("s.captures").cast("int").alias("captures"),
        F.col("s.serial_no").alias("serial_no"),
    )


# ------------------------------------------------------------------ identity profiles


def identity_rows(profiles: DataFrame) -> DataFrame:
    """Current identity-repository rows with the pair parsed and both fingerprints."""
    rows = I.current_rows(profiles, "idrepo.anonymous_profile")
    # Parsed once, behind a one-element generator as in :func:`decode`.
    rows = rows.select("*", F.explode(F.array(P.parse_json_field(F.col("profile"), P.PAIR_TYPE))).alias("pair"))
    side = lambda name: F.when(F.col("pair").isNotNull(), profile_fingerprint(F.get_json_object("profile", f"$.{name}")))
    return rows.select("*", side("oldProfile").alias("old_fp"), side("newProfile").alias("new_fp"))


def surviving_identity_rows(rows: DataFrame, slices: int = 1024) -> DataFrame:
    """Rows left after supersession, in log order ``source_lsn, partition, offset``."""
    return surviving_rows(rows, ["_key"], ["source_lsn", "_partition", "_offset"], "old_fp", "new_fp", slices)


def pipeline_identity_profile(profiles: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Surviving profile pairs, both profiles normalised, ``documents_names`` of new (else old) documents."""
    alive = surviving_identity_rows(identity_rows(profiles))
    date = F.col("pair.date")
    normed = alive.withColumn(
        "pair",
        F.col("pair")
        .withField("oldProfile", P.normalize_profile(F.col("pair.oldProfile"), date))
        .withField("newProfile", P.normalize_profile(F.col("pair.newProfile"), date)),
    )
    return lookup_overlay(
        normed,
        doc_types,
        ["_key"],
        [F.col("pair.newProfile.documents"), F.col("pair.oldProfile.documents")],
        "code",
        ("name", "documents_names"),
        extra_on=[("lang_code", "lang_code", LANG)],
    )


def with_location_controls(rows: DataFrame, hierarchy1: str | None = None, hierarchy2: str | None = None) -> DataFrame:
    """Keep rows whose new profile's location levels 1 and 2 equal the given control values."""
    loc = F.col("pair.newProfile.location")
    if hierarchy1 is not None:
        rows = rows.where(P.hierarchy_level(loc, 1) == F.lit(hierarchy1))
    if hierarchy2 is not None:
        rows = rows.where(P.hierarchy_level(loc, 2) == F.lit(hierarchy2))
    return rows


def profile_types(rows: DataFrame, n: int = 14) -> DataFrame:
    terms = A.terms_with_other(rows, F.col("pair.processName"), n)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    # Attach the one-row total through a union and a window over the (n + 1)-row result.
    both = terms.withColumn("total", F.lit(None).cast("bigint")).unionByName(
        total.select(
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("boolean").alias("is_other"),
            F.lit(None).cast("bigint").alias("count"),
            "total",
        )
    )
    filled = both.withColumn("total", F.max("total").over(Window.partitionBy()))
    return filled.where(F.col("is_other").isNotNull())


def profile_gender(rows: DataFrame, n: int = 5) -> DataFrame:
    return A.share_of_total(A.terms_with_other(rows, F.col("pair.newProfile.gender"), n))


def profile_channels(rows: DataFrame, n: int = 5) -> DataFrame:
    new = F.col("pair.newProfile")
    group = F.when(new.isNotNull(), P.channel_group(new["channel"]))
    return A.terms_with_other(rows, group, n)


def profile_document_names(rows: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Per row: distinct names of its documents (new profile's, else old's), misses dropped."""
    named = lookup_overlay(
        rows.select("_key", "lang_code", "pair"),
        doc_types,
        ["_key"],
        [F.col("pair.newProfile.documents"), F.col("pair.oldProfile.documents")],
        "code",
        ("name", "names"),
        extra_on=[("lang_code", "lang_code", LANG)],
    )
    return named.select("_key", F.array_distinct(F.filter("names", lambda x: x.isNotNull())).alias("names"))


def profile_documents(rows: DataFrame, doc_types: DataFrame, n: int = 5) -> DataFrame:
    names = profile_document_names(rows, doc_types)
    return A.share_of_total(A.array_terms(names.where(F.size("names") > 0), "names", n))


def device_quality_rows(rows: DataFrame, types=DEVICE_TYPES) -> DataFrame:
    """Per surviving row and biometric type of the new profile: quality and device serial."""
    caps = biometric_rows(rows.select("_key", "pair"), "pair.newProfile", "_key")
    return caps.where(F.col("type").isin(*types))


def device_quality(rows: DataFrame, n: int = 10, types=DEVICE_TYPES, approximate: bool = False) -> DataFrame:
    """Per type: the n serials with the highest median quality, plus the remaining rows' median.

    Medians are exact (``median``: a value-count map per group, bounded by the
    number of distinct quality values) or, with ``approximate``, from
    ``percentile_approx`` with a rank error far below 1% of the group size.
    """
    per_row = device_quality_rows(rows, types).where(F.col("serial_no").isNotNull())
    if approximate:
        weighed, median, size = per_row, F.percentile_approx("quality", 0.5, 10000).cast("double"), F.count(F.lit(1))
    else:
        # Equal values are counted first: both rankings below then start from the same small table.
        weighed = per_row.groupBy("type", "serial_no", "quality").agg(F.count(F.lit(1)).alias("n"))
        median, size = F.percentile("quality", 0.5, F.col("n")), F.sum("n")
    measures = [median.alias("median_quality"), size.alias("rows")]
    groups = weighed.groupBy("type", "serial_no").agg(*measures)
    top = A.top_n_per_group(
        groups, ["type"], [F.desc("median_quality"), F.asc("serial_no")], n, "serial_no"
    )
    kept = top.select("type", "serial_no", F.lit(False).alias("is_other"), "median_quality", "rows")
    marks = F.broadcast(top.select("type", "serial_no"))
    rest = (
        weighed.join(marks, ["type", "serial_no"], "left_anti").groupBy("type").agg(*measures)
        .select("type", F.lit(None).cast("string").alias("serial_no"), F.lit(True).alias("is_other"), "median_quality", "rows")
    )
    return kept.unionByName(rest)


def profile_controls(rows: DataFrame, n: int = 10, prefix: str = "") -> DataFrame:
    return A.control_options(rows, P.hierarchy_level(F.col("pair.newProfile.location"), 1), n, prefix)


def with_functions_applied(
    rows: DataFrame, paths: Sequence[str] = PAIR_PATHS, functions: Sequence[str] = DEFAULT_FUNCTIONS
) -> DataFrame:
    """``id, profile_json``: profile texts with named functions applied to the parts at ``paths``.

    All other members stay as they are. An unparsable profile gives null.
    """
    document = P.parse_json_field(F.col("profile"), T.MapType(T.StringType(), T.VariantType()))
    parsed = rows.select("id", F.explode(F.array(document)).alias("document"))
    changed = apply_at_paths(parsed, "document", paths, [PROFILE_FUNCTIONS[f] for f in functions])
    return changed.select("id", F.to_json("document").alias("profile_json"))


def profile_updates(profiles: DataFrame) -> DataFrame:
    """How often an update replaced one value of a profile attribute by another (null counts as a value).

    Superseded pairs take part: each is an update that happened. ``share`` is
    taken over all pairs, changed or not.
    """
    rows = I.current_rows(profiles, "idrepo.anonymous_profile", columns=["profile"])
    parsed = rows.select(F.explode(F.array(P.parse_json_field(F.col("profile"), P.PAIR_TYPE))).alias("pair"))
    pairs = parsed.where(F.col("pair.oldProfile").isNotNull() & F.col("pair.newProfile").isNotNull())

    def attributes(p: F.Column) -> dict[str, F.Column]:
        return {
            "gender": p["gender"],
            "preferred_language": p["preferredLanguage"],
            "hierarchy1": P.hierarchy_level(p["location"], 1),
            "hierarchy2": P.hierarchy_level(p["location"], 2),
            "channel_group": P.channel_group(p["channel"]),
            "age_group": P.age_group(p["yearOfBirth"], F.col("pair.date")),
        }

    old, new = attributes(F.col("pair.oldProfile")), attributes(F.col("pair.newProfile"))
    compared = F.array(*[
        F.struct(F.lit(a).alias("attribute"), old[a].alias("old_value"), new[a].alias("new_value")) for a in old
    ])
    changed = pairs.select(F.explode(compared).alias("c")).select("c.*").where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
    total = pairs.agg(F.count(F.lit(1))).scalar()
    return (
        changed.groupBy("attribute", "old_value", "new_value")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("share", F.col("count") / total)
    )


# ------------------------------------------------------------------ jobs


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def ingest_enrolment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current enrolment profiles: parsed, looked up, normalised, with the centre geo point."""
    return pipeline_enrolment_profile(
        _read(spark, folder, "profile_changes"),
        I.ingest_registration_center(spark, folder),
        I.ingest_doc_type(spark, folder),
    )


def enrolment_profile_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Flat normalised attributes of each current enrolment profile."""
    return enrolment_attributes(ingest_enrolment_profile(spark, folder))


def profile_biometric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolment profile and capture type: mean quality and attempts, captures, device serial."""
    return biometric_rows(enrolment_rows(_read(spark, folder, "profile_changes")))


def identity_profile_supersession(spark: SparkSession, folder: str) -> DataFrame:
    """Identity-repository rows that survive supersession."""
    return surviving_identity_rows(identity_rows(_read(spark, folder, "profile_changes"))).select("id")


def ingest_identity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving identity profile pairs, normalised, with document names."""
    return pipeline_identity_profile(_read(spark, folder, "profile_changes"), I.ingest_doc_type(spark, folder))


def _surviving(spark, folder, hierarchy1=None, hierarchy2=None):
    rows = surviving_identity_rows(identity_rows(_read(spark, folder, "profile_changes")))
    return with_location_controls(rows, hierarchy1, hierarchy2)


def report_profile_types(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Identity profiles in total and by process name, top fourteen and the rest."""
    return profile_types(_surviving(spark, folder, hierarchy1, hierarchy2))


def report_profile_gender(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Identity profiles by gender of the new profile, top five and the rest, with shares."""
    return profile_gender(_surviving(spark, folder, hierarchy1, hierarchy2))


def report_profile_channels(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Identity profiles by contact-channel group of the new profile."""
    return profile_channels(_surviving(spark, folder, hierarchy1, hierarchy2))


def report_profile_documents(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Identity profiles by supporting-document name, once per distinct name."""
    return profile_documents(_surviving(spark, folder, hierarchy1, hierarchy2), I.ingest_doc_type(spark, folder))


def report_device_quality(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Per biometric type, the ten device serials with the highest median quality, and the rest."""
    return device_quality(_surviving(spark, folder, hierarchy1, hierarchy2))


def report_device_quality_approx(spark: SparkSession, folder: str, hierarchy1=None, hierarchy2=None) -> DataFrame:
    """Device-quality ranking with approximate medians, for very large histories."""
    return device_quality(_surviving(spark, folder, hierarchy1, hierarchy2), approximate=True)


def report_profile_controls(spark: SparkSession, folder: str, prefix: str = "", n: int = 10) -> DataFrame:
    """Zone options of the location control, narrowed by a typed prefix."""
    return profile_controls(_surviving(spark, folder), n, prefix)


def apply_profile_functions(
    spark: SparkSession, folder: str, paths: Sequence[str] = PAIR_PATHS, functions: Sequence[str] = DEFAULT_FUNCTIONS
) -> DataFrame:
    """Identity profiles as JSON, normalised by chosen functions at chosen places."""
    rows = I.current_rows(_read(spark, folder, "profile_changes"), "idrepo.anonymous_profile", columns=["id", "profile"])
    return with_functions_applied(rows, paths, functions)


def report_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    """What identity updates change: old and new value per profile attribute, with counts and shares."""
    return profile_updates(_read(spark, folder, "profile_changes"))
