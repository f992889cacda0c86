"""One standard name for all spellings of a free-text attribute.

Sources write the same region or category in different ways: other case, accents or
width, spaces around it, a tracking suffix behind it. A value's *spelling* is what is
left without suffix and outer white space. Spellings are one name when they are equal
in Unicode compatibility form, ignoring case and accents; the spelling with the most
rows is its standard name. So there is no list of names to maintain.

Rows are counted per distinct value first, and only distinct values reach the Python
function that folds them. Null values have no name; an empty spelling has a null one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_NAMES = ["gender", "region", "acquisition_channel"]
PURCHASE_NAMES = ["category"]
# Where a column's suffix begins: campaign parameters of a channel, sub-category of a category.
SUFFIX = {"acquisition_channel": "?", "category": ">"}

OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def spelling(value: Column, column: str) -> Column:
    """The value of ``column`` without its suffix and outer white space."""
    kept = F.substring_index(value, SUFFIX[column], 1) if column in SUFFIX else value
    return F.regexp_replace(kept, OUTER_SPACE, "")


def _folding():
    """Function from spellings to what all spellings of a name have in common."""

    def fold(text: str) -> str:
        import unicodedata

        before = None
        while text != before:
            before = text
            plain = unicodedata.normalize("NFKD", text.casefold())
            text = unicodedata.normalize("NFKC", "".join(c for c in plain if not unicodedata.combining(c)))
        return text

    def folded(spellings: pd.Series) -> pd.Series:
        return spellings.map(fold)

    return F.pandas_udf(folded, "string")


def value_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, value, spelling and rows of every distinct non-null value, from one scan."""
    counts = (
        table.select(*columns)
        .unpivot([], columns, "column_name", "value")
        .where("value is not null")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    cut = F.col("value")
    for column in columns:
        cut = F.when(F.col("column_name") == column, spelling(F.col("value"), column)).otherwise(cut)
    return counts.select("column_name", "value", cut.alias("spelling"), "rows")


def spelling_names(counts: DataFrame) -> DataFrame:
    """column_name, spelling and standard_name of every spelling in ``counts``."""
    spellings = counts.groupBy("column_name", "spelling").agg(F.sum("rows").alias("rows"))
    name = Window.partitionBy("column_name", "folded")
    usual = F.min(F.struct(-F.col("rows"), F.col("spelling"))).over(name)["spelling"]
    return spellings.withColumn("folded", _folding()("spelling")).select(
        "column_name", "spelling", F.when(F.col("spelling") != "", usual).alias("standard_name")
    )


def standard_names(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Standard name and raw rows of every distinct value."""
    return counts.join(names, ["column_name", "spelling"]).select("column_name", "value", "standard_name", "rows")


def with_standard_names(table: DataFrame, names: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with each of ``columns`` replaced by its standard name; null stays null.

    Joins on the spelling, of which there are far fewer than values. ``names`` should be a
    written table: Spark then knows its size and broadcasts it only when it is small.
    """
    order = table.columns
    for column in columns:
        own = names.where(F.col("column_name") == column).select(
            F.col("spelling").alias("_spelling"), F.col("standard_name").alias("_name")
        )
        table = (
            table.withColumn("_spelling", spelling(F.col(column), column))
            .join(own, "_spelling", "left")
            .withColumn(column, F.col("_name"))
            .select(*order)
        )
    return table
