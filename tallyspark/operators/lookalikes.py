"""Users who are probably one person registered more than once."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def clean_name(first: Column, last: Column) -> Column:
    """First and last name in lower case, without accents and extra white space; null if either is blank.

    Spark has no function that decomposes characters, so this runs in Python.
    """
    def clean(a: str | None, b: str | None) -> str | None:
        if not (a and a.strip() and b and b.strip()):
            return None
        letters = unicodedata.normalize("NFD", f"{a} {b}".lower())
        return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())

    @F.pandas_udf("string")
    def cleaned(first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([clean(a, b) for a, b in zip(first, last)], dtype=object)

    return cleaned(first, last)


def _shortened(name: Column, deletions: int) -> Column:
    """Hashes of a name and of all that is left of it after up to ``deletions`` characters are taken out."""
    variants = F.array(name)
    for _ in range(deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, lambda v: F.concat(
            F.array(v), F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(v), F.lit(1))),
                                    lambda at: F.concat(F.substring(v, F.lit(1), at - 1), F.substring(v, at + 1, F.char_length(v))))))))
    return F.array_distinct(F.transform(variants, lambda v: F.xxhash64(v)))


def sharing_remainders(names: DataFrame, most_edits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the keys of names that leave the same text after up to ``most_edits`` deletions."""
    # Spark takes the remainders for as small as the names, so it would send them whole to every task.
    remainders = names.select("key", F.explode(_shortened(F.col("name"), most_edits)).alias("remainder")).hint("merge")
    return (remainders.select(F.col("key").alias("a"), "remainder")
            .join(remainders.select(F.col("key").alias("b"), "remainder"), "remainder").where("a < b")
            .select("a", "b").distinct())


def duplicate_customers(users: DataFrame, most_edits: int = 1) -> DataFrame:
    """Users whose clean name is within ``most_edits`` edits of another user's.

    Users of equal names are counted, never paired. Two different names within
    k edits leave the same text after at most k deletions from each, so only
    names that share such a remainder are compared. Users without a first or
    last name are left out.
    """
    checkpoint_root(users.sparkSession)
    named = users.select(F.col("id").alias("user_id"), clean_name(F.col("first_name"), F.col("last_name")).alias("name")).where(
        "name IS NOT NULL").checkpoint()
    names = named.groupBy("name").agg(F.count("*").alias("n"), F.min("user_id").alias("least")).withColumn(
        "key", F.struct(F.xxhash64("name"), F.xxhash64(F.lit(1), "name"))).checkpoint()
    sides = {side: names.select(F.col("key").alias(side), F.struct("name", "n", "least").alias(f"_{side}")).hint("merge")
             for side in "ab"}
    distance = F.levenshtein("_a.name", "_b.name", most_edits)
    links = (sharing_remainders(names, most_edits).join(sides["a"], "a").join(sides["b"], "b")
             .withColumn("distance", distance).where("distance >= 0").checkpoint())
    near = (links.select("_a.name", "_b.n", F.struct("distance", "_b.least").alias("closest"))
            .unionAll(links.select("_b.name", "_a.n", F.struct("distance", "_a.least")))
            .groupBy("name").agg(F.sum("n").alias("others"), F.min("closest").alias("closest")))
    # Of users with one name, the first points to the second and all others to the first.
    second = (named.join(names.where("n > 1").select("name", "least").hint("merge"), "name").where("user_id > least")
              .groupBy("name").agg(F.min("user_id").alias("second")))
    known = (names.join(near, "name", "left").join(second, "name", "left").where("n > 1 OR others IS NOT NULL")
             .select("name", "n", "least", "others", "closest", "second"))
    same = F.col("n") > 1
    return named.join(known, "name").select(
        "user_id", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("lookalikes"),
        F.when(same & (F.col("user_id") == F.col("least")), F.col("second")).when(same, F.col("least"))
        .otherwise(F.col("closest.least")).alias("closest_user_id"),
        F.when(same, F.lit(0)).otherwise(F.col("closest.distance")).cast("int").alias("distance"))
