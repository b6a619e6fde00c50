"""One label for every place, whatever the spelling of its name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopledger.functions.columns import city_label
from shopledger.session import materialised


def folded(text: str) -> str:
    """Equal for texts that differ only in surrounding spaces, case or Unicode form.

    Case folding can undo a normal form and the other way round, so the text
    is brought to its form before and after.
    """
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", text.strip(" ")).casefold())


@F.pandas_udf(StringType())
def folded_text(texts: pd.Series) -> pd.Series:
    """``folded`` for a column without NULLs."""
    return texts.map(folded)


def city_spellings(customers: DataFrame) -> DataFrame:
    """(spelling, city, customers): every spelling of a city, the label of its place, and how many customers have it.

    The label is the spelling with the most customers, of equal ones the first
    in code point order.  A missing city counts as the label for unknown
    cities.  Only distinct spellings are folded, not customers.
    """
    counted = materialised(customers.groupBy(city_label("city").alias("spelling")).agg(F.count(F.lit(1)).alias("customers")))
    places = counted.withColumn("place", folded_text("spelling"))
    # A place has few spellings, so its window stays small however many customers live there.
    first = F.min(F.struct(-F.col("customers"), F.col("spelling").alias("label"))).over(Window.partitionBy("place"))
    return places.select("spelling", first["label"].alias("city"), "customers")


def with_unified_cities(customers: DataFrame, spellings: DataFrame) -> DataFrame:
    """Customers with their place's label as city."""
    labels = spellings.select("spelling", F.col("city").alias("label"))
    return customers.join(labels, city_label("city") == F.col("spelling"), "left") \
        .withColumn("city", F.col("label")).select(*customers.columns)
