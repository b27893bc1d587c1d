"""Posted observations: parse, validate and decide each request once.

The insert service logs one JSON observation per request; a retried request
is logged again as an exact copy with the same ``post_id``. Outcomes are
decided per ``post_id``: accepted rows carry the six observation fields,
rejected rows only their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.codes import utc_date
from ..functions.validation import is_integer_text, is_json_object, is_number_text, observation_reason

OUTCOME_COLUMNS = ["post_id", "countryname", "countrycode", "indicatorname",
                   "indicatorcode", "year", "value", "reason"]


def outcomes_of_rows(posted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcome of every posted row (copies not merged), plus the ``keep`` columns."""
    fields = F.from_json(F.col("body"), schemas.POSTED_BODY)
    parsed = posted.select("post_id", *keep, F.col("body"), fields.alias("f"))
    reason = observation_reason(F.col("body"), F.col("f"))
    staged = parsed.select("post_id", *keep, "f", reason.alias("reason"))
    ok = F.col("reason").isNull()

    def field(name: str, cast: str | None = None):
        v = F.col("f").getField(name)
        if cast:
            v = v.try_cast(cast)
        return F.when(ok, v).alias(name)

    return staged.select("post_id", field("countryname"), field("countrycode"),
                         field("indicatorname"), field("indicatorcode"),
                         field("year", "int"), field("value", "double"), "reason", *keep)


def one_per_post(posted: DataFrame) -> DataFrame:
    """Each request once. Copies are equal in every column, so they collapse in a hash aggregation."""
    return posted.distinct()


def posted_outcomes(posted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One outcome per post_id (copies are identical, so any copy decides)."""
    return outcomes_of_rows(one_per_post(posted), keep)


def posted_fields(posted: DataFrame) -> DataFrame:
    """One row per post_id with the reason and the six fields as posted, also where it is rejected.

    A year or value that fails its rule is NULL.
    """
    fields = F.from_json(F.col("body"), schemas.POSTED_BODY)
    parsed = one_per_post(posted).withColumn("f", fields).withColumn("reason", observation_reason(F.col("body"), F.col("f")))
    year, value = F.col("f.year"), F.col("f.value")
    return parsed.select("post_id", "reason", "f.countryname", "f.countrycode", "f.indicatorname", "f.indicatorcode",
                         F.when(is_integer_text(year), year.try_cast("int")).alias("year"),
                         F.when(is_number_text(value), value.try_cast("double")).alias("value"))


def posted_country_names(posted: DataFrame) -> DataFrame:
    """(post_id, name): the country name of every post, accepted or not, that gives one as text."""
    given = F.try_variant_get(F.try_parse_json("body"), "$.countryname", "variant")
    named = one_per_post(posted).where(is_json_object(F.col("body")) & (F.schema_of_variant(given) == "STRING"))
    return named.select("post_id", F.variant_get(given, "$", "string").alias("name"))


def accepted_observations(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as observation rows (the six columns of ``indicators``)."""
    return (outcomes.where(F.col("reason").isNull())
            .select("countryname", "countrycode", "indicatorname", "indicatorcode",
                    "year", "value"))


def daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per UTC day of ``received_at`` and outcome: the number of distinct posts."""
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    return (outcomes.groupBy(utc_date("received_at").alias("day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_posts")))


def latest_posts(outcomes: DataFrame) -> DataFrame:
    """Per posted key, the accepted post with the latest received_at (ties: larger post_id)."""
    accepted = outcomes.where(F.col("reason").isNull() & F.col("year").isNotNull())
    order = F.struct("received_at", "post_id", "value")
    best = accepted.groupBy("countrycode", "indicatorcode", "year").agg(F.max(order).alias("w"))
    return best.select("countrycode", "indicatorcode", "year", F.col("w.value").alias("value"),
                       F.col("w.post_id").alias("post_id"),
                       F.col("w.received_at").alias("received_at"))
