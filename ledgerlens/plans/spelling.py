"""Label values that are probably one value spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.components import components
from ledgerlens.session import stored

# Shorter values differ by a character too often for it to be a slip.
_SHORTEST = 5


def plain_form(text: Column | str) -> Column:
    """Lower case without white space around it."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _one_character_apart(forms: DataFrame) -> DataFrame:
    """Edges between forms of a key that differ by one inserted, removed or replaced character, digits being equal.

    A form is cut at each character that is not a digit. Forms with the same cut
    in the same place differ by one replaced character there, and each is tied to
    the first of them. A form that equals another with a character cut out lacks
    that character.
    """
    long = forms.where(F.char_length("form") >= _SHORTEST)
    place = F.explode(F.sequence(F.lit(1), F.char_length("form"))).alias("place")
    cuts = long.select("node", "label_key", "form", place).where(~F.substr("form", F.col("place"), F.lit(1)).rlike("[0-9]"))
    left = F.concat(F.substr("form", F.lit(1), F.col("place") - 1), F.substr("form", F.col("place") + 1))
    # A digest keeps the rows short, since a form has as many cuts as characters.
    cuts = cuts.select("node", "label_key", "place", F.unhex(F.md5(left)).alias("rest"))
    replaced = cuts.groupBy("label_key", "place", "rest").agg(F.min("node").alias("b"))
    replaced = cuts.join(replaced, ["label_key", "place", "rest"]).where("node > b").select(F.col("node").alias("a"), "b")
    whole = long.select("label_key", F.unhex(F.md5("form")).alias("rest"), F.col("node").alias("b"))
    return replaced.unionAll(cuts.join(whole, ["label_key", "rest"]).select(F.col("node").alias("a"), "b")).distinct()


def misspelt_label_values(billing: DataFrame) -> DataFrame:
    """Label values that probably stand for one value, each with the spelling to use instead.

    Values of a key are linked when they are equal but for case and white space
    around them, or when one character was inserted, removed or replaced in a
    text of at least five, its digits unchanged. Linked values form groups, also
    through others. Each value of a group of two or more gets the group's most
    used one, the first in code point order on a tie.
    """
    labels = billing.select(F.inline("labels")).where("key IS NOT NULL AND value IS NOT NULL")
    used = labels.groupBy("key", "value").agg(F.count("*").alias("uses"))
    values = stored(used.groupBy(plain_form("key").alias("label_key"), "value").agg(F.sum("uses").alias("uses")).withColumn("form", plain_form("value")), "label-values")
    forms = stored(values.select("label_key", "form").distinct().withColumn("node", F.monotonically_increasing_id()), "label-forms")
    roots = components(_one_character_apart(forms))
    grouped = values.join(forms, ["label_key", "form"]).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    group = Window.partitionBy("root")
    best = F.min(F.struct((-F.col("uses")).alias("order"), "value")).over(group)
    return grouped.select("label_key", "value", "uses", best["value"].alias("suggested_value"), F.count("*").over(group).alias("group_size")).where("group_size > 1")
