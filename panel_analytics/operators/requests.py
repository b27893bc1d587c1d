"""The lookup services' request log, answered in bulk.

Each logged path is parsed once (the part before any '?', split on '/').
A lookup is exactly ``/country/C``, ``/indicator/C``, ``/serie/S``,
``/correlation/C/K`` or ``/regression/C/Y`` with non-empty segments. The
answers are computed by joining the parsed requests with per-key row counts
of each table, so every table is scanned once however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import utc_date
from ..functions.validation import is_integer_text, valid_country, valid_indicator, valid_year
from ..operators.panel import country_keys, series_keys
from ..presets import CORRELATION_CASES, PREDICTION_YEAR_BOUNDS
from ..session import shared_dir

SINGLE = ("country", "indicator", "serie")
DOUBLE = ("correlation", "regression")


def case_target(case: Column, cases=CORRELATION_CASES) -> Column:
    """Target code of a case name (exact, case-sensitive); NULL for any other name."""
    mapping = F.create_map(*[F.lit(x) for c in cases for x in (c.name, c.target)])
    return F.try_element_at(mapping, case)


def parse_paths(requests: DataFrame) -> DataFrame:
    """Add route, key (C or S), arg (K or Y) and is_lookup to each request."""
    path = F.regexp_extract(F.col("path"), r"^[^?]*", 0)
    parts = F.split(path, "/", -1)
    n = F.size(parts)

    def seg(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    route = F.coalesce(seg(2), F.lit(""))
    single = (n == 3) & route.isin(*SINGLE) & (seg(3) != "")
    double = (n == 4) & route.isin(*DOUBLE) & (seg(3) != "") & (seg(4) != "")
    is_lookup = (seg(1) == "") & (single | double)
    return requests.select(
        "*", route.alias("route"), is_lookup.alias("is_lookup"),
        (path == "/").alias("is_root"),
        F.when(is_lookup, seg(3)).alias("key"),
        F.when(is_lookup & double, seg(4)).alias("arg"))


def key_reason(route: Column, key: Column, arg: Column) -> Column:
    low, high = PREDICTION_YEAR_BOUNDS
    return (F.when(route.isin("country", "indicator", "correlation", "regression")
                   & ~valid_country(key), F.lit("bad_country"))
            .when((route == "serie") & ~valid_indicator(key), F.lit("bad_indicator"))
            .when((route == "regression") & ~valid_year(arg, low, high), F.lit("bad_year")))


def validate_keys(requests: DataFrame) -> DataFrame:
    """request_id, route, key, valid, reason for every lookup request."""
    parsed = parse_paths(requests).where(F.col("is_lookup"))
    reason = key_reason(F.col("route"), F.col("key"), F.col("arg"))
    return parsed.select("request_id", "route", "key", reason.isNull().alias("valid"),
                         reason.alias("reason"))


def known_keys(country: DataFrame, series: DataFrame) -> DataFrame:
    """(route, key) pairs a country or series lookup finds, ``ALL`` included when any country exists."""
    countries = country_keys(country)
    return (countries.select(F.lit("country").alias("route"), F.col("countrycode").alias("key"))
            .unionByName(series_keys(series).select(F.lit("serie").alias("route"),
                                                    F.col("seriescode").alias("key")))
            .unionByName(countries.limit(1).select(F.lit("country").alias("route"),
                                                   F.lit("ALL").alias("key")))
            .distinct())


def resolve_keys(requests: DataFrame, country: DataFrame, series: DataFrame) -> DataFrame:
    """found / not_found / invalid for each country or series lookup."""
    checked = validate_keys(requests).where(F.col("route").isin("country", "serie"))
    known = known_keys(country, series).withColumn("_found", F.lit(True))
    joined = checked.join(known, ["route", "key"], "left")
    status = (F.when(~F.col("valid"), F.lit("invalid"))
              .when(F.col("_found"), F.lit("found")).otherwise(F.lit("not_found")))
    return joined.select("request_id", "route", "key", status.alias("status"))


def resolve_case(requests: DataFrame) -> DataFrame:
    """request_id, case as given, and its target code for each correlation request."""
    parsed = parse_paths(requests).where(F.col("is_lookup") & (F.col("route") == "correlation"))
    return parsed.select("request_id", F.col("arg").alias("case"),
                         case_target(F.col("arg")).alias("targetcode"))


def answer_requests(requests: DataFrame, country: DataFrame, series: DataFrame,
                    indicators: DataFrame, correlations: DataFrame,
                    predictions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """request_id, route, status and row count each service would have answered.

    ``keep`` names request columns to pass through (e.g. ``requested_at``).
    """
    low, high = PREDICTION_YEAR_BOUNDS
    parsed = parse_paths(requests)
    route, key, arg = F.col("route"), F.col("key"), F.col("arg")
    target = case_target(arg)
    year = F.when(is_integer_text(arg), arg.try_cast("bigint"))

    # Row counts per lookup key: each table is aggregated once, map-side first.
    n_countries = country_keys(country).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("country").alias("route"), F.lit("ALL").alias("key"), F.lit(None).cast("string").alias("sub"),
        "n")
    found = known_keys(country, series).where(F.col("key") != "ALL").select(
        "route", "key", F.lit(None).cast("string").alias("sub"), F.lit(1).cast("bigint").alias("n"))
    per_country = indicators.groupBy("countrycode").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("indicator").alias("route"), F.col("countrycode").alias("key"),
        F.lit(None).cast("string").alias("sub"), "n")
    per_target = correlations.groupBy("country", "targetcode").agg(
        F.count(F.lit(1)).alias("n")).select(
        F.lit("correlation").alias("route"), F.col("country").alias("key"),
        F.col("targetcode").alias("sub"), "n")
    per_year = predictions.groupBy("country", "year").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("regression").alias("route"), F.col("country").alias("key"),
        F.col("year").cast("string").alias("sub"), "n")
    # One row per answerable key, aggregated from the tables and checkpointed to the
    # shared folder; broadcast when it fits, so a key asked for very often (one
    # country may draw a large share of the log) is joined where the requests lie.
    shared_dir(requests.sparkSession)
    counts = (n_countries.unionByName(found).unionByName(per_country)
        .unionByName(per_target).unionByName(per_year).checkpoint(eager=True))

    sub = (F.when(route == "correlation", target)
           .when(route == "regression", year.cast("string")))
    asked = parsed.select("request_id", *keep, "route", "key", "arg", "is_lookup", "is_root",
                          sub.alias("sub"))
    joined = asked.join(counts, (asked.route == counts.route) & (asked.key == counts.key)
                        & asked.sub.eqNullSafe(counts.sub), "left").select(
        asked["*"], counts.n.alias("n"))

    n = F.coalesce(F.col("n"), F.lit(0))
    bad_country = ~valid_country(key)
    status = (F.when(F.col("is_root"), F.lit(200))
              .when(~F.col("is_lookup"), F.lit(404))
              .when(route == "serie", F.when(~valid_indicator(key), F.lit(400))
                    .when(n > 0, F.lit(200)).otherwise(F.lit(404)))
              .when(bad_country, F.lit(400))
              .when(route == "country", F.when(n > 0, F.lit(200)).otherwise(F.lit(404)))
              .when(route == "indicator", F.lit(200))
              .when(route == "correlation", F.when(target.isNull(), F.lit(404))
                    .otherwise(F.lit(200)))
              .when(route == "regression", F.when(~is_integer_text(arg), F.lit(500))
                    .when(~valid_year(arg, low, high), F.lit(400)).otherwise(F.lit(200))))
    rows = F.when(F.col("is_lookup") & (status == 200), n).otherwise(F.lit(0))
    # A path that is not a lookup reached no service: its route is ''.
    served = F.when(F.col("is_lookup"), route).otherwise(F.lit(""))
    return joined.select("request_id", served.alias("route"), status.cast("int").alias("status"),
                         rows.cast("bigint").alias("n_rows"), *keep)


def daily_status(answers: DataFrame) -> DataFrame:
    """Per UTC day, route ('' for '/' and non-lookups) and status: requests and rows returned.

    ``answers`` comes from ``answer_requests(..., keep=("requested_at",))``.
    """
    return answers.groupBy(utc_date("requested_at").alias("day"), "route", "status").agg(F.count(F.lit(1)).alias("n_requests"),
                                         F.sum("n_rows").alias("rows_returned"))
