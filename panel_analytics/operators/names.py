"""Finding country keys by misspelled names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .panel import country_keys

# Names match up to one edit for every five characters.
CHARS_PER_EDIT = 5
# A pair of neighbouring characters; one edit changes at most two of them.
GRAM = 2


@F.pandas_udf(T.StringType())
def _without_accents(names: pd.Series) -> pd.Series:
    def plain(name: str | None) -> str | None:
        if name is None or name.isascii():
            return name
        parts = unicodedata.normalize("NFD", name)
        return unicodedata.normalize("NFC", "".join(c for c in parts if unicodedata.category(c) != "Mn"))

    return names.map(plain)


def name_form(name: Column) -> Column:
    """A name in lower case without accents, its letters and digits parted by single spaces."""
    return F.trim(F.regexp_replace(F.lower(_without_accents(name)), r"[^\p{L}\p{Nd}]+", " "))


def _pairs_of_characters(form: Column, length: Column) -> Column:
    starts = F.when(length >= GRAM, F.sequence(F.lit(1), length - (GRAM - 1)))
    return F.explode(F.transform(starts, lambda at: F.substring(form, at, F.lit(GRAM))))


def close_forms(forms: DataFrame, known: DataFrame) -> DataFrame:
    """(form, known, distance): every pair of texts within one edit per five characters of ``form``.

    Up to k edits spoil at most 2k pairs of neighbouring characters, so of any 2k + 1 pairs in a form at
    least one also stands in each text it matches. Only the 2k + 1 pairs that are rarest among the known
    texts are looked up there; what they find is then measured exactly. ``forms`` holds distinct ones.
    """
    known = known.select(F.col("form").alias("known"), F.length("form").alias("known_length")).distinct()
    length = F.length("form")
    allowed = F.floor(length / CHARS_PER_EDIT).cast("int")
    sized = forms.select("form", length.alias("length"), allowed.alias("allowed"))
    equal = sized.join(known, F.col("form") == F.col("known")).select("form", "known", F.lit(0).alias("distance"))
    index = known.select("known", "known_length", _pairs_of_characters(F.col("known"), F.col("known_length")).alias("pair")).distinct()
    counts = index.groupBy("pair").agg(F.count("*").alias("n"))
    # Texts much longer than all known ones match none, so they are left out before they are taken apart.
    longest = known.agg(F.max("known_length")).scalar()
    some = sized.where((F.col("allowed") > 0) & (F.col("length") - F.col("allowed") <= longest))
    rarest = Window.partitionBy("form").orderBy(F.coalesce("n", F.lit(0)), "pair")
    asked = (some.select("form", "length", "allowed", _pairs_of_characters(F.col("form"), F.col("length")).alias("pair"))
             .join(counts, "pair", "left").withColumn("place", F.row_number().over(rarest))
             .where((F.col("place") <= GRAM * F.col("allowed") + 1) & F.col("n").isNotNull()))
    candidates = (asked.join(index, "pair")
                  .where((F.abs(F.col("known_length") - F.col("length")) <= F.col("allowed")) & (F.col("form") != F.col("known")))
                  .select("form", "known", "allowed").distinct())
    near = candidates.withColumn("distance", F.levenshtein("form", "known")).where("distance <= allowed")
    return equal.unionByName(near.drop("allowed"))


def match_names(names: DataFrame, country: DataFrame) -> DataFrame:
    """``names`` (name, n_rows) with the country whose short or long name is nearest, and its distance.

    countrycode is NULL if no country is near enough, or if several are equally near. Names without a
    letter or digit are left out.
    """
    keys = country_keys(country)
    known = (keys.select("countrycode", F.explode(F.array("shortname", "longname")).alias("name"))
             .withColumn("form", name_form(F.col("name"))).where("form <> ''").select("countrycode", "form").distinct())
    named = names.withColumn("form", name_form(F.col("name"))).where("form <> ''")
    found = (close_forms(named.select("form").distinct(), known)
             .join(known.withColumnRenamed("form", "known"), "known"))
    best = found.groupBy("form", "distance").agg(F.min("countrycode").alias("low"), F.max("countrycode").alias("high"))
    nearest = best.groupBy("form").agg(F.min(F.struct("distance", "low", "high")).alias("best"))
    code = F.when(F.col("best.low") == F.col("best.high"), F.col("best.low"))
    return named.join(nearest, "form", "left").select("name", "n_rows", code.alias("countrycode"), "best.distance")
