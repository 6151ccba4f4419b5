"""Audits of the order forms: slips in employee IDs, and clients that employees share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incentives.functions.text import ID_PATTERN, clean_id, typed_id, valid_email
from incentives.sources.storage import materialize

WEIGHT = "decimal(38,20)"


def _without_one(text: Column) -> Column:
    """The text less each of its characters in turn: ``rest``, ``at`` and the character itself.  The whole text comes first, at 0."""
    return F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda at: F.struct(
        F.when(at == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.char_length(text)))).alias("rest"),
        at.alias("at"), F.substring(text, at, F.lit(1)).alias("letter")))


def mistyped_employee_ids(entries: DataFrame, times: int = 10) -> DataFrame:
    """Typed IDs next to the well-used IDs that they are one slip away from.

    A slip is a character inserted, removed or replaced, or two neighbours
    swapped.  Two such texts become equal when at most one character is left
    out of each, so they meet in a plain join, without comparing all pairs.
    The suggested ID has letters only and at least ``times`` as many forms.
    """
    forms = materialize(entries.groupBy(typed_id(F.col("Id")).alias("id")).agg(F.count("*").alias("forms")).where("id != ''"))
    good = forms.where(F.col("id").rlike(ID_PATTERN) & (F.col("forms") >= times))
    longest = good.agg(F.max(F.char_length("id"))).scalar()

    def keys(ids: DataFrame, name: str) -> DataFrame:
        return ids.select(F.struct("id", "forms").alias(name), F.inline(_without_one(F.col("id")))).withColumnsRenamed(
            {"at": f"{name}_at", "letter": f"{name}_letter"})

    pairs = (keys(forms.where(F.char_length("id") <= longest + 1), "typed").join(keys(good, "suggested"), "rest")
             .where("typed.id != suggested.id").where(F.col("suggested.forms") >= times * F.col("typed.forms")))
    apart = F.abs(F.col("typed_at") - F.col("suggested_at"))
    one_more = (F.col("typed_at") == 0) | (F.col("suggested_at") == 0)
    return (pairs.where(one_more | (apart == 0) | ((apart == 1) & (F.col("typed_letter") == F.col("suggested_letter"))))
            .select(F.col("typed.id").alias("TypedId"), F.col("suggested.id").alias("SuggestedId"),
                    F.col("typed.forms").alias("forms"), F.col("suggested.forms").alias("suggested_forms")).distinct())


def shared_clients(entries: DataFrame, part: int = 1_000) -> DataFrame:
    """How far the clients of any two employees overlap, for pairs with a client in common.

    A client of k employees weighs 1/k.  The overlap is the weight of the
    clients in common, divided by that of all clients of the employee with
    less.  A client of many employees is dealt to several tasks, each with
    ``part`` employees to pair with all.
    """
    known = entries.select(clean_id(F.col("Id")).alias("Id"), F.lower(valid_email(F.col("ClientEmail"))).alias("client"))
    known = materialize(known.where("Id is not null and client is not null").distinct())
    sizes = known.groupBy("client").agg(F.count("*").alias("employees"))
    weight = (F.lit(1).cast("decimal(20,0)") / F.col("employees")).cast(WEIGHT)
    known = materialize(known.join(sizes, "client").withColumn("weight", weight)
                        .withColumn("parts", F.ceil(F.col("employees") / part)))
    totals = known.groupBy("Id").agg(F.sum("weight").cast(WEIGHT).alias("total"))
    shared = known.where("employees > 1")
    one = shared.select("client", F.pmod(F.xxhash64("Id"), "parts").alias("part"), F.col("Id").alias("IdA"), "weight")
    all_ = shared.select("client", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("Id").alias("IdB"))
    pairs = one.join(all_, ["client", "part"]).where("IdA < IdB").groupBy("IdA", "IdB").agg(
        F.count("*").alias("SharedClients"), F.sum("weight").cast(WEIGHT).alias("_common"))
    of = lambda name: totals.select(F.col("Id").alias(name), F.col("total").alias(f"_{name}"))
    smaller = F.least("_IdA", "_IdB").cast("double")
    return pairs.join(of("IdA"), "IdA").join(of("IdB"), "IdB").select(
        "IdA", "IdB", "SharedClients", (F.col("_common").cast("double") / smaller).alias("Overlap"))
