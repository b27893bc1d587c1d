"""Validation rules of the services, as column expressions.

Lookup keys:
* a country code passes if it contains three consecutive capitals A-Z
  anywhere (the check is unanchored, so ``xPRTx`` and ``ALL`` pass);
* an indicator code passes if it consists only of capitals and dots;
* a prediction year passes if it is an optional '-' and digits with a value
  within the accepted bounds.

Posted observations: see ``observation_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTRY_PATTERN = "[A-Z]{3}"
INDICATOR_PATTERN = "^[A-Z.]+$"
INTEGER_PATTERN = r"^-?[0-9]+\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def valid_country(code: Column) -> Column:
    return F.coalesce(code.rlike(COUNTRY_PATTERN), F.lit(False))


def valid_indicator(code: Column) -> Column:
    return F.coalesce(code.rlike(INDICATOR_PATTERN), F.lit(False))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def is_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def valid_year(text: Column, low: int, high: int) -> Column:
    """Integer text within [low, high]; digits too long for a number fail."""
    number = text.try_cast("bigint")
    return is_integer_text(text) & F.coalesce(number.between(low, high), F.lit(False))


def is_json_object(body: Column) -> Column:
    """The body is one JSON object, with nothing but white space around it.

    A parser may stop after the first value and ignore what follows. Text that parses both as
    the only element of an array and as the only member of an object is one complete value. An object that
    repeats a key is refused, since its readers would disagree on the value.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull())
    return F.coalesce(alone & body.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def _missing(field: Column) -> Column:
    return field.isNull() | (field == F.lit(""))


def observation_reason(body: Column, fields: Column) -> Column:
    """First failing rule of a posted observation, NULL when it is accepted.

    ``fields`` is the body parsed into the six fields as JSON text. Rules in
    order: not_json; empty_field (a name or the indicator code missing, null
    or ''); bad_country (code not exactly three characters); bad_indicator;
    bad_year (neither a JSON integer nor integer text); bad_value (present and
    not null, yet not a number).
    """
    def f(name: str) -> Column:
        return fields.getField(name)

    return (F.when(~is_json_object(body), F.lit("not_json"))
            .when(_missing(f("countryname")) | _missing(f("indicatorname"))
                  | _missing(f("indicatorcode")), F.lit("empty_field"))
            .when(f("countrycode").isNull() | (F.length(f("countrycode")) != 3),
                  F.lit("bad_country"))
            .when(~valid_indicator(f("indicatorcode")), F.lit("bad_indicator"))
            .when(~is_integer_text(f("year")), F.lit("bad_year"))
            .when(f("value").isNotNull() & ~is_number_text(f("value")), F.lit("bad_value")))
