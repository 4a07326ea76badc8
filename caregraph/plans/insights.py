"""Questions over whole populations: coverage at each visit, measurements over time,
conditions that occur together, orders of treatment, records of one person, and the network of referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregraph.operators.components import components
from caregraph.operators.reshape import role_edges

# Edge tables that keep every distinct fact, where the graph's own edges keep one per pair.
COVERAGE_PERIODS = "Payer-COVERED-Patient"
READINGS = "Encounter-HAS_READING-LOINC"
# Stands for an end that never comes.
FOREVER = "9999-12-31 00:00:00"
# Numbers that belong to one person for life; names and addresses change.
PERSONAL_NUMBERS = ["SSN", "DRIVERS", "PASSPORT"]


def coverage_periods(transitions: DataFrame) -> DataFrame:
    """One payer-to-patient edge per distinct coverage period, for primary and secondary payers."""
    columns = {"dst_Id": "PATIENT", "START_DATE": "START_DATE", "END_DATE": "END_DATE"}
    edges = role_edges(transitions, columns, [("PAYER", "PRIMARY"), ("SECONDARY_PAYER", "SECONDARY")])
    edges = edges.withColumns({"src_Id": F.upper("src_Id"), "dst_Id": F.upper("dst_Id")})
    return edges.filter("src_Id IS NOT NULL").select("src_Id", "dst_Id", "TYPE", "START_DATE", "END_DATE").distinct()


def billed_membership(encounters: DataFrame, periods: DataFrame) -> DataFrame:
    """Whether each encounter's patient was a member of the billed payer when it began.

    An open period never ends. The payers of all periods that apply are
    gathered per encounter, so overlapping periods never multiply rows.
    """
    visits = encounters.filter("Id IS NOT NULL").select(
        F.upper("Id").alias("encounter_id"), F.upper("PATIENT").alias("patient_id"), F.upper("PAYER").alias("payer_id"), "START"
    )
    applies = (
        (F.col("patient_id") == F.col("dst_Id"))
        & (F.col("START") >= F.col("START_DATE"))
        & (F.col("END_DATE").isNull() | (F.col("START") < F.col("END_DATE")))
    )
    found = visits.join(periods, applies, "left").groupBy("encounter_id").agg(
        F.max(F.struct("patient_id", "payer_id")).alias("visit"), F.sort_array(F.collect_set("src_Id")).alias("member_of")
    )
    status = (
        F.when(F.col("payer_id").isNull(), "NOT_BILLED")
        .when(F.array_contains("member_of", F.col("payer_id")), "MEMBER")
        .when(F.size("member_of") > 0, "OTHER_PAYER")
        .otherwise("NO_MEMBERSHIP")
    )
    return found.select("encounter_id", "visit.*", "member_of").withColumn("status", status)


def readings(observations: DataFrame) -> DataFrame:
    """One encounter-to-code edge per distinct reading of cleaned observations.

    Readings outside any encounter are kept, under the encounter 'UNKNOWN'.
    """
    return observations.select(
        F.col("ENCOUNTER").alias("src_Id"), F.col("CODE").alias("dst_CODE"), "PATIENT", F.col("DATE").alias("OBSERVED_AT"), "VALUE", "UNITS"
    ).distinct()


PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def measurement_trends(stored_readings: DataFrame) -> DataFrame:
    """Every numeric reading of a patient in time order, with the change since the one before."""
    series = ["patient_id", "CODE", "UNITS"]
    text = F.trim("VALUE")
    numeric = stored_readings.filter(text.rlike(PLAIN_NUMBER)).select(
        F.col("PATIENT").alias("patient_id"), F.col("dst_CODE").alias("CODE"), "UNITS", "OBSERVED_AT", text.try_cast("double").alias("value")
    )
    in_order = Window.partitionBy(*series).orderBy("OBSERVED_AT", "value")
    return numeric.distinct().select(
        *series,
        F.row_number().over(in_order).cast("bigint").alias("seq"),
        "OBSERVED_AT",
        "value",
        (F.col("value") - F.lag("value").over(in_order)).alias("change"),
    )


def condition_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of conditions that share patients, with how much more often than by chance (lift).

    Each patient's distinct codes, at most as many as the vocabulary has, form
    one list; its pairs are counted before the shuffle.
    """
    held = conditions.filter("PATIENT IS NOT NULL").groupBy(F.upper("PATIENT").alias("patient")).agg(
        F.sort_array(F.collect_set("CODE")).alias("codes")
    )
    patients = held.agg(F.count(F.lit(1))).scalar()
    having = held.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("patients"))
    pairs = (
        held.select("codes", F.posexplode("codes").alias("at", "code_a"))
        .select("code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("patients_both"))
    )
    a = having.select(F.col("code").alias("code_a"), F.col("patients").alias("patients_a"))
    b = having.select(F.col("code").alias("code_b"), F.col("patients").alias("patients_b"))
    lift = F.col("patients_both") * patients.cast("double") / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.join(a, "code_a").join(b, "code_b").select(
        "code_a", "code_b", "patients_a", "patients_b", "patients_both", lift.alias("lift")
    )


def treatment_pathways(medications: DataFrame) -> DataFrame:
    """The orders in which patients were first given their medicines for a diagnosis, with the patients of each order.

    A patient's list for one diagnosis holds each medicine once, so it is
    never longer than the vocabulary, however often medicines are dispensed.
    """
    begun = (
        medications.filter("REASONCODE IS NOT NULL AND PATIENT IS NOT NULL")
        .groupBy("REASONCODE", F.upper("PATIENT").alias("patient"), "CODE")
        .agg(F.min("START").alias("begun"))
    )
    in_order = F.sort_array(F.collect_list(F.struct("begun", "CODE")))
    pathways = begun.groupBy("REASONCODE", "patient").agg(in_order["CODE"].alias("pathway"))
    return pathways.groupBy("REASONCODE", "pathway").agg(F.count(F.lit(1)).alias("patients"))


def same_person(patients: DataFrame) -> DataFrame:
    """The person behind every patient id: ids with one birth date and an equal personal number are one person's.

    Every holder of a number is linked to its first holder only, so a number
    shared by many ids gives as many links, not their square. Chains of links
    of any length are followed. A missing birth date or number links nobody.
    """
    number = F.upper(F.regexp_replace("number", r"(?U)^\s+|\s+$", ""))
    rows = patients.filter("Id IS NOT NULL").withColumn("patient_id", F.upper("Id"))
    held = (
        rows.filter("BIRTHDATE IS NOT NULL")
        .unpivot(["patient_id", "BIRTHDATE"], PERSONAL_NUMBERS, "kind", "number")
        .withColumn("number", number)
        .filter("number <> ''")
        .distinct()
    )
    key = ["BIRTHDATE", "kind", "number"]
    shared = held.groupBy(*key).agg(F.min("patient_id").alias("first"), F.max("patient_id").alias("last")).filter("first < last")
    people = components(held.join(shared, key).select("patient_id", "first")).toDF("patient_id", "person_id")
    found = rows.select("patient_id").distinct().join(people, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id")
    )
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return found.join(sizes, "person_id").select("patient_id", "person_id", "records")


def referrals(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """(referring, treating, claims) between two different known providers; each claim counts once."""
    known = providers.select(F.upper("Id").alias("id")).distinct()
    rows = claims.select(
        F.upper("Id").alias("claim"), F.upper("REFERRINGPROVIDERID").alias("referring"), F.upper("PROVIDERID").alias("treating")
    ).filter("claim IS NOT NULL AND referring <> treating")
    for end in ("referring", "treating"):
        rows = rows.join(known.withColumnRenamed("id", end), end, "left_semi")
    return rows.distinct().groupBy("referring", "treating").agg(F.count(F.lit(1)).alias("claims"))


def referral_rank(claims: DataFrame, providers: DataFrame, folder: str, follow: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """How central each provider is: its share of the steps of an endless walk along referrals.

    A walk visits a provider in proportion to the expected visits of walks that
    start once everywhere and end at each step with probability ``1 - follow``.
    Those visits are summed by walk length, one join per length, each written
    to ``folder``. When all providers' visits shrink from one length to the next by
    nearly one factor, the rest is a geometric series between known bounds. The
    sum ends once no provider can be off by more than ``tolerance`` of its value.
    """
    spark = claims.sparkSession
    referrals(claims, providers).write.parquet(f"{folder}/referrals")
    edges = spark.read.parquet(f"{folder}/referrals")
    made = edges.groupBy(F.col("referring").alias("id")).agg(F.sum("claims").alias("made"))
    received = edges.groupBy(F.col("treating").alias("id")).agg(F.sum("claims").alias("received"))
    state = (
        providers.filter("Id IS NOT NULL").select(F.upper("Id").alias("id")).distinct()
        .join(made, "id", "left").join(received, "id", "left").fillna(0, ["made", "received"])
        .withColumns({"last": F.lit(1.0), "visits": F.lit(1.0)})
    )
    length, rest = 0, None
    while rest is None:
        state.write.parquet(f"{folder}/{length}")
        state = spark.read.parquet(f"{folder}/{length}")
        if length:
            shrink = F.when(F.col("before") > 0, F.col("last") / F.col("before"))
            seen = state.agg(
                F.max("last").alias("most"), F.min(shrink).alias("low"), F.max(shrink).alias("high"),
                F.max(F.col("last") / F.col("visits")).alias("share"),
            ).first()
            rest = _rest_of_series(seen, tolerance)
        if rest is None:
            leaving = state.select(F.col("id").alias("referring"), "made", "last")
            arriving = edges.join(leaving, "referring").groupBy(F.col("treating").alias("id")).agg(
                (follow * F.sum(F.col("last") * F.col("claims") / F.col("made"))).alias("arriving")
            )
            step = F.coalesce("arriving", F.lit(0.0))
            state = state.join(arriving, "id", "left").select(
                "id", "made", "received", F.col("last").alias("before"), step.alias("last"), (F.col("visits") + step).alias("visits")
            )
        length += 1
    visits = F.col("visits") + rest * F.col("last")
    total = state.agg(F.sum(visits)).scalar()
    return state.select(
        F.col("id").alias("provider_id"), F.col("made").alias("referrals_made"), F.col("received").alias("referrals_received"),
        (visits / total).alias("rank"),
    )


def _rest_of_series(seen, tolerance: float) -> float | None:
    """The factor of the last visits that all longer walks add, once it is known closely enough."""
    if seen.most is None or seen.most <= tolerance:
        return 0.0
    if seen.high >= 1:
        return None
    low, high = seen.low / (1 - seen.low), seen.high / (1 - seen.high)
    return (low + high) / 2 if (high - low) / 2 * seen.share <= tolerance else None


def insured_periods(transitions: DataFrame, payers: DataFrame) -> DataFrame:
    """Each patient's uninterrupted insured periods, numbered by time, with the days without insurance before each.

    A membership insures from its start up to, not including, its end, unless
    its payer stands for having none. Memberships that overlap or touch form
    one period: a new one begins where a start lies after all earlier ends.
    """
    insuring = payers.filter(F.upper("NAME") != "NO_INSURANCE").select(F.upper("Id").alias("payer"))
    span = [F.upper("PATIENT").alias("patient_id"), F.col("START_DATE").alias("start"), F.coalesce("END_DATE", F.lit(FOREVER).cast("timestamp")).alias("end")]
    members = transitions.select(*span, F.explode(F.array(F.upper("PAYER"), F.upper("SECONDARY_PAYER"))).alias("payer")).filter("start < end")
    members = members.distinct().join(insuring.distinct(), "payer")
    by_time = Window.partitionBy("patient_id").orderBy("start", "end", "payer")
    ended = F.max("end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begun = members.withColumn("new", (ended.isNull() | (F.col("start") > ended)).cast("bigint")).withColumn("seq", F.sum("new").over(by_time))
    periods = begun.groupBy("patient_id", "seq").agg(F.min("start").alias("starts_at"), F.max("end").alias("end"), F.sort_array(F.collect_set("payer")).alias("payers"))
    before = F.lag("end").over(Window.partitionBy("patient_id").orderBy("seq"))
    return periods.select(
        "patient_id",
        "seq",
        "starts_at",
        F.when(F.col("end") < F.lit(FOREVER).cast("timestamp"), F.col("end")).alias("ends_at"),
        "payers",
        F.floor((F.unix_micros("starts_at") - F.unix_micros(before)) / 86_400_000_000).alias("gap_days"),
    )
