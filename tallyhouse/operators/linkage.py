"""Record linkage: find people who are registered more than once.

Two registrations are linked if their regions are equal, their signup dates
at most ``DAYS`` apart and their names at most one edit apart. Comparing all
pairs would not scale, nor would comparing all with one common name. So
registrations with one region and name are first joined into periods: dates
with no gap of more than ``DAYS`` between them. Two periods of different names
hold a linked pair exactly if they are no further apart than that, which needs
only their ends. Names one edit apart are equal after at most one character is
taken from each, so periods meet by those shortened names, of which a name has
no more than it has characters.

Spark does not foresee how many shortened names there are, and would take a
large table of them for one small enough to send everywhere. So these joins
ask for sorted sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.groups import linked_groups

DAYS = 30
ID = "registration_id"


def comparable(name: Column) -> Column:
    """A name without what spelling may vary: case and surrounding blanks."""
    return F.lower(F.trim(name))


def shortened(name: Column) -> Column:
    """The name, and the name without each of its characters."""
    cuts = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.transform(cuts, lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))))


def periods(registrations: DataFrame, days: int = DAYS) -> DataFrame:
    """region, name and signup_date with the start of the period they belong to, its smallest id and number of rows."""
    dated = registrations.groupBy("region", "name", "signup_date").agg(F.min(ID).alias("first_id"), F.count("*").alias("n"))
    in_order = Window.partitionBy("region", "name").orderBy("signup_date")  # at most one row for each day
    begins = F.coalesce(F.date_diff("signup_date", F.lag("signup_date").over(in_order)) > days, F.lit(True))
    return dated.withColumn("begins", F.when(begins, F.col("signup_date"))).select(
        "region", "name", "signup_date", "first_id", "n", F.last("begins", True).over(in_order).alias("start")
    )


def period_links(found: DataFrame, days: int = DAYS) -> DataFrame:
    """Pairs (a, b) of periods that hold a linked pair of registrations with different names."""
    keyed = found.withColumn("short", F.explode(shortened(F.col("name"))))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (F.date_diff("b.start", "a.end") <= days) & (F.date_diff("a.start", "b.end") <= days)
    return (
        a.join(b.hint("merge"), (F.col("a.region") == F.col("b.region")) & (F.col("a.short") == F.col("b.short")) & (F.col("a.id") < F.col("b.id")) & near)
        .where(F.levenshtein("a.name", "b.name", 1) == 1)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )


def link_people(registrations: DataFrame, days: int = DAYS) -> DataFrame:
    """registration_id, person_id and registrations (how many the person has), one row per registration.

    ``registrations`` has registration_id, name, region and signup_date. A
    person's id is the smallest of theirs. A registration with a NULL among
    the compared columns is a person of its own.
    """
    compared = registrations.select(ID, "region", comparable(F.col("name")).alias("name"), "signup_date")
    key = ["region", "name", "signup_date"]
    dated = periods(compared.dropna(subset=key), days).checkpoint()
    found = dated.groupBy("region", "name", "start").agg(
        F.min("first_id").alias("id"), F.max("signup_date").alias("end"), F.sum("n").alias("n")
    )
    groups = linked_groups(period_links(found, days))
    people = found.join(groups, found["id"] == groups["node"], "left").select(
        "region", "name", "start", "n", F.coalesce("group", "id").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.sum("n").alias("registrations"))
    by_date = dated.select(*key, "start").hint("merge").join(people.drop("n"), ["region", "name", "start"]).join(sizes, "person_id").drop("start")
    return compared.join(by_date, key, "left").select(
        ID, F.coalesce("person_id", ID).alias("person_id"), F.coalesce("registrations", F.lit(1)).cast("bigint").alias("registrations")
    )
