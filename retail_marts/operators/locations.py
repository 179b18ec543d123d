"""One clean location per customer, with the spellings of a city brought together."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_marts.functions.labels import location_label
from retail_marts.operators.facts import one_customer_row
from retail_marts.operators.hotkeys import frequent_values, left_join_spread

# The characters with the Unicode property White_Space.
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def trimmed(text: str) -> Column:
    """The text without white space of any script at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def folded(name: str) -> str:
    """A name without accents, case and extra white space, the same for all its spellings."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return SPACES.sub(" ", "".join(letters).lower()).strip(" ")


@F.arrow_udf(StringType())
def fold(names: pa.Array) -> pa.Array:
    """``folded`` for a column of names."""
    return pa.array([None if n is None else folded(n) for n in names.to_pylist()], pa.string())


def city_names(customers: DataFrame) -> DataFrame:
    """(spelling, city): each spelling of a city in use and the most frequent one of that city.

    Rows are counted per spelling first, so names are only folded once per spelling.
    """
    spellings = (customers.where(F.col("city").isNotNull()).groupBy(trimmed("city").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    named = spellings.select("spelling", "rows", fold("spelling").alias("name"))
    best = named.groupBy("name").agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("best"))
    return named.join(best, "name").select("spelling", F.col("best.spelling").alias("city"))


def conform_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id with its city, state code and label, each in one spelling.

    Of several rows for a customer, that with the smallest city and state counts. A city takes its
    most frequent spelling. A missing city or state stays null and is left empty in the label.
    """
    single = one_customer_row(customers).select(
        F.col("c_customer_id").alias("customer_id"), trimmed("city").alias("spelling"),
        F.upper(trimmed("etat")).alias("etat"))
    located = left_join_spread(single, city_names(customers), "spelling", "customer_id",
                               frequent_values(customers.select(trimmed("city").alias("spelling")), "spelling"))
    return located.select("customer_id", "city", "etat", location_label(F.col("city"), F.col("etat")).alias("city_etat"))
