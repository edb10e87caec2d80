"""Scalar column expressions: dates, file-name times, rounding, batches, JSON.

Every function returns a ``Column`` built from built-in Spark functions, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.schemas import EVENT_BODY_SCHEMA

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Name of a per-event landing file: the epoch second of reception.
LANDED_FILE_PATTERN = r"\Anew_event_([0-9]+)\.json\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_month(epoch: Column | str) -> Column:
    """First day of the UTC calendar month of an epoch-seconds value.

    The day number is taken from the epoch value itself, so the result does
    not depend on the session time zone.
    """
    days = F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp floored to whole epoch seconds (UTC)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))
            / F.lit(MICROS_PER_SECOND)).cast("long")


def time_from_filename(name: Column | str) -> Column:
    """Epoch second encoded in a ``new_event_<digits>.json`` file name.

    Any other name, such as an archive file ``batch_events_<n>.json``, gives
    NULL; so does a number too large for a 64-bit integer.
    """
    digits = F.regexp_extract(_col(name), LANDED_FILE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("long"))


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals (Spark's ``round``)."""
    return F.round(_col(x), places)


def rating_efficiency(total: Column | str, n: Column | str, scale: int = 5) -> Column:
    """Stars given divided by stars possible, rounded half-up to 2 places.

    NULL when there are no ratings.
    """
    possible = (_col(n) * F.lit(scale)).cast("double")
    return F.round(F.try_divide(_col(total).cast("double"), possible), 2)


def batch_number(review_id: Column | str, size: int = 400) -> Column:
    """Scoring batch of a review ID: IDs (i-1)*size+1 .. i*size form batch i."""
    return F.floor((_col(review_id) - F.lit(1)) / F.lit(size)).cast("long") + F.lit(1)


# Only what the JSON standard allows.
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event_body(body: Column | str) -> Column:
    """Decode an event body into a struct of raw field texts.

    Every field is read as text: strings come out unescaped, numbers and
    booleans as their literal text, nested values as compact JSON;
    ``partition_number`` is only kept when it is an integer literal. The
    struct is NULL unless the whole body is one JSON object. The parser stops
    at the end of a value, so the body is read as the first of two elements
    of a list: whatever follows the object would keep the parser from finding
    the second, which holds the body's hash. The list is bound to the variable
    of a function, as an expression is parsed again at each of its uses.
    """
    c = _col(body)
    mark = F.xxhash64(c).cast("string")
    listed = F.from_json(F.concat(F.lit("["), c, F.lit(',{"asin":"'), mark, F.lit('"}]')), T.ArrayType(EVENT_BODY_SCHEMA), _STRICT_JSON)

    def first_of(listed: Column) -> Column:
        whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1))["asin"] == mark)
        parsed = F.get(listed, F.lit(0))
        # A text of digits is a number unless the body may hold it in quotes; only then is the body read again.
        number = parsed["partition_number"]
        quoted = c.rlike(r'partition_number"\s*:\s*"|\\u00[4-7]')
        literal = F.from_json(c, "partition_number bigint", _STRICT_JSON)["partition_number"].cast("string")
        number = F.when(number.rlike(r"\A-?[0-9]+\z"), F.when(quoted, literal).otherwise(number))
        return F.when(whole, parsed.withField("partition_number", number))

    return F.get(F.transform(F.array(listed), first_of), F.lit(0))


def is_json_object(parsed: Column | str) -> Column:
    """True when :func:`parse_event_body` found a JSON object."""
    return _col(parsed).isNotNull()


def json_double(text: Column | str) -> Column:
    """A number or numeric text as a double; anything else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double"))


def json_boolean(text: Column | str) -> Column:
    """``true``/``false`` or their text as a boolean; anything else NULL."""
    t = _col(text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def json_integer(text: Column | str) -> Column:
    """An integer literal as a long; anything else (including 2.5) NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("long"))


def decode_model_response(ids: Column | str, reply: Column | str,
                          label_key: str = "0") -> Column:
    """Pair a batch's IDs with the labels of a model reply, by position.

    ``reply`` is JSON text of a list with one object per text, holding the
    label under ``label_key``. Returns an array of ``(ID, label)`` structs
    for ``inline``; a reply that does not parse or holds a different number
    of labels gives NULL, so the caller can treat the batch as failed.
    """
    items = F.from_json(_col(reply), "array<map<string,string>>")
    labels = F.transform(items, lambda m: m[label_key])
    ok = items.isNotNull() & (F.size(items) == F.size(_col(ids)))
    return F.when(ok, F.arrays_zip(_col(ids).alias("ID"), labels.alias("label")))
