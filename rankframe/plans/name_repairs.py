"""Suggest the city that a density or cost row meant when its name matches none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.operators.joins import size_checked_broadcast
from rankframe.session import freeze
from rankframe.sources import tables

# Names at most this many edits away are found by key.
KEYED_EDITS = 2


def shortened(name: str, edits: int) -> Column:
    """The text in column ``name`` and all texts that dropping up to ``edits`` characters leaves."""
    out = F.array(F.col(name))
    for _ in range(edits):
        shorter = F.flatten(F.transform(out, lambda t: F.when(F.length(t) > 0, F.transform(
            F.sequence(F.lit(1), F.length(t)),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
        )).otherwise(F.array().cast("array<string>"))))
        out = F.array_distinct(F.concat(out, shorter))
    return out


def most_similar_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``state`` and ``name`` the known row with the fewest edits, if its state has any.

    ``known`` has ``state``, ``name``, ``population`` and ``id``; ties go to the greatest
    population, then the lowest id.  Two names within KEYED_EDITS edits leave a common text when
    each drops as many characters, so these are joined on it.  Only the names that find nobody
    near are compared with all different names of their state.
    """
    best = F.struct((-F.col("population")).alias("rest"), "id")
    known = freeze(known.groupBy("state", "name").agg(F.min(best).alias("best")).withColumnRenamed("name", "other"))
    names = freeze(names.select("state", "name").distinct())

    def nearest(pairs: DataFrame) -> DataFrame:
        edits = pairs.select("state", "name", F.levenshtein("name", "other").alias("edits"), "best")
        return edits.groupBy("state", "name").agg(F.min(F.struct("edits", "best")).alias("found"))

    keyed = known.select("*", F.explode(shortened("other", KEYED_EDITS)).alias("_text"))
    asked = names.select("*", F.explode(shortened("name", KEYED_EDITS)).alias("_text"))
    near = freeze(nearest(asked.join(keyed, ["state", "_text"])).where(F.col("found.edits") <= KEYED_EDITS))
    rest = names.join(near, ["state", "name"], "left_anti")
    far = nearest(rest.join(size_checked_broadcast(known), "state"))
    return near.unionAll(far).select("state", "name", F.col("found.edits").alias("edit_distance"), "found.best.id")


def lookup_name_repairs(cities: DataFrame, density: DataFrame, cost: DataFrame) -> DataFrame:
    """Names of density and cost rows that match no city, each with the most similar city of its state.

    Density rows match by city and full state name, ignoring case; cost rows by exact city name and
    state code.  An edit distance of 0 means that only case prevents the match.
    """
    named = cities.where(F.col("city").isNotNull())
    found = []
    for source, rows, state, same in (
        ("density", density, "state_name", F.lower),
        ("cost", cost, "state_id", lambda c: F.col(c) if isinstance(c, str) else c),
    ):
        matched = size_checked_broadcast(named.select(same("city").alias("_c"), same(state).alias("_s")).distinct())
        lost = rows.join(matched, (same(rows["city"]) == F.col("_c")) & (same(rows["state"]) == F.col("_s")), "left_anti")
        lost = freeze(lost.groupBy("city", "state").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
        known = named.select(F.lower(state).alias("state"), F.lower("city").alias("name"), "population", "id")
        asked = lost.where("city IS NOT NULL").select(F.lower("state").alias("state"), F.lower("city").alias("name"))
        best = most_similar_names(asked, known).withColumnsRenamed({"state": "_state", "name": "_name"})
        joined = lost.join(best, (F.lower("state") == F.col("_state")) & (F.lower("city") == F.col("_name")), "left")
        found.append(joined.select(F.lit(source).alias("source"), "city", "state", "n_rows", "id", "edit_distance"))
    names = named.select("id", F.col("city").alias("suggested_city")).distinct()
    return found[0].unionAll(found[1]).join(names, "id", "left").select(
        "source", "city", "state", "n_rows", F.col("id").alias("suggested_id"), "suggested_city", "edit_distance"
    )


def lookup_name_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs for the city names of the density and cost tables."""
    return lookup_name_repairs(
        tables.cities(spark, data_dir), tables.city_density(spark, data_dir), tables.living_cost(spark, data_dir)
    )
