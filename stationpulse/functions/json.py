"""Lenient JSON access for station messages.

Producers write one JSON object per message, but the topic also carries
truncated text, non-objects, numbers sent as text, fractions where integers
belong and JSON nulls. These column expressions parse each value once into a
``VARIANT`` and read fields with the coercion rules of a lenient tree reader:

* presence: a field holding JSON ``null`` still counts as present;
* integers: an integer is kept, a fraction is truncated toward zero, text
  holding a number (surrounding white space allowed) gives that number,
  ``true``/``false`` give 1/0, anything else gives 0 (missing, null, object,
  array, other text, or a value outside the target type's range);
* text: a string is kept exactly, JSON ``null`` gives ``'null'``, numbers and
  booleans give their JSON text, missing fields and containers give ``''``.

Everything stays inside Catalyst expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant parsing keeps the last of repeated object keys instead of failing,
# the way a tree reader does.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# White space a JSON reader skips before the first token.
_JSON_BLANK = r"^[ \t\r\n]*$"

# Text that stands for a number. Casts alone would also take suffixes such as "7d".
_NUMBER = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
_BOUNDS = {"bigint": 2.0**63, "int": 2.0**31}


def enable_lenient_json(spark: SparkSession) -> None:
    """Let variant parsing accept repeated keys (last one wins)."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def _sql_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: Column | str) -> Column:
    """Parse text into a VARIANT; null when the text is not JSON.

    Leading/trailing white space is allowed and anything after the first
    complete JSON value is ignored. Single quotes, bare words, NaN and
    leading zeros are rejected, as a strict JSON reader does.
    """
    return F.try_parse_json(_sql_col(text))


def is_blank_json_text(text: Column | str) -> Column:
    """True when the text holds no JSON token at all (empty or white space)."""
    return _sql_col(text).rlike(_JSON_BLANK)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when absent, a variant
    null when the field holds JSON null."""
    return F.try_variant_get(v, path, "variant")


def has_field(v: Column, path: str) -> Column:
    """True when the field exists in an object, whatever its value."""
    return F.coalesce(field(v, path).isNotNull(), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def _integral(v: Column, path: str, sql_type: str) -> Column:
    exact = F.try_variant_get(v, path, sql_type)
    as_double = F.try_variant_get(v, path, "double")
    # A cast would bring a value just above the type's range back to its edge.
    is_number = F.try_variant_get(v, path, "string").rlike(_NUMBER) & (as_double < _BOUNDS[sql_type])
    return F.coalesce(exact, F.when(is_number, as_double).try_cast(sql_type), F.lit(0).cast(sql_type))


def json_long(v: Column, path: str) -> Column:
    """Field coerced to BIGINT with the lenient rules; 0 when unusable."""
    return _integral(v, path, "bigint")


def json_int(v: Column, path: str) -> Column:
    """Field coerced to INT with the lenient rules; 0 when unusable."""
    return _integral(v, path, "int")


def json_double(v: Column, path: str) -> Column:
    """Field as DOUBLE (numbers, numeric text, booleans); 0.0 when unusable."""
    d = F.try_variant_get(v, path, "double")
    return F.coalesce(F.when(~F.isnan(d), d), F.lit(0.0))


def json_text(v: Column, path: str) -> Column:
    """Field as text: strings unchanged, JSON null as 'null', numbers and
    booleans as their JSON text, missing fields and containers as ''."""
    f = field(v, path)
    rendered = F.to_json(f)
    return (
        F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(v, path, "string"))
        .when(f.isNull() | F.substring(rendered, 1, 1).isin("{", "["), F.lit(""))
        .otherwise(F.btrim(rendered, F.lit('"')))  # an infinite number has quotes
    )
