"""Declared schemas of the panel's tables; no table is read with inference."""

from pyspark.sql import types as T

_S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


COUNTRY = T.StructType(_strings(
    "countrycode", "shortname", "longname", "currencyunit", "region", "incomegroup",
    "latestpopulationcensus", "latesthouseholdsurvey", "latestagriculturalcensus",
    "latestindustrialdata", "latesttradedata", "alpha2code", "specialnotes"))

SERIES = T.StructType(_strings(
    "seriescode", "indicatorname", "longdefinition", "source", "topic",
    "unitofmeasure", "periodicity", "aggregationmethod"))

INDICATORS = T.StructType(
    _strings("countryname", "countrycode", "indicatorname", "indicatorcode")
    + [T.StructField("year", T.IntegerType(), True),
       T.StructField("value", T.DoubleType(), True)])

POSTED_OBSERVATIONS = T.StructType([
    T.StructField("post_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", _S, True)])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("method", _S, True),
    T.StructField("path", _S, True)])

CORRELATION_RESULT = T.StructType(
    _strings("country", "indicatorcode", "targetcode")
    + [T.StructField("correlationvalue", T.DoubleType(), True)])

REGRESSION_RESULT = T.StructType([
    T.StructField("country", _S, True),
    T.StructField("indicator", _S, True),
    T.StructField("prediction", T.DoubleType(), True),
    T.StructField("year", T.IntegerType(), True)])

# The six fields of one posted observation. Year and value are kept as the JSON
# text of whatever the client sent, so that the validation rules can tell a
# number from junk before anything is cast.
POSTED_BODY = T.StructType(_strings(
    "countryname", "countrycode", "indicatorname", "indicatorcode", "year", "value"))

TABLES = {
    "country": COUNTRY,
    "series": SERIES,
    "indicators": INDICATORS,
    "posted_observations": POSTED_OBSERVATIONS,
    "lookup_requests": LOOKUP_REQUESTS,
    "correlation_result": CORRELATION_RESULT,
    "regression_result": REGRESSION_RESULT,
}

# Outcomes of posted observations, partitioned by outcome (accepted or rejected).
POST_STORE = ("post_id bigint, countryname string, countrycode string, indicatorname string, "
              "indicatorcode string, year int, value double, reason string, received_at timestamp, "
              "outcome string")
