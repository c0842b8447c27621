"""Column logic for review payloads: decoding, parsing, validation, rendering.

Two parsers are offered, matching the two ways the benchmark's stream jobs
read a review:

* ``with_permissive_review`` parses against the fixed four-field schema and
  turns anything it cannot read into nulls; no row is ever dropped.
* ``with_strict_review`` validates the payload, coerces quoted numbers and
  numeric ids, and names the first test a rejected payload fails.

Both are plain column expressions (``from_json`` / ``try_parse_json``), so they
run inside whole-stage code generation and work on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four payload keys the review jobs read.
REVIEW_KEYS = ("reviewerID", "asin", "unixReviewTime", "overall")

# Output column names for the four keys.
REVIEW_COLUMNS = ("reviewer_id", "asin", "review_time_s", "rating")

# Fixed read schema of the permissive parser: a 32-bit review time and a
# double rating, exactly as the stream jobs declare it.
PERMISSIVE_SCHEMA = "reviewerID string, asin string, unixReviewTime int, overall double"

# Standard JSON only: no single-quoted strings, no NaN/Infinity literals.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Payloads of this many characters or fewer are separator lines, not reviews.
MIN_PAYLOAD_CHARS = 20

# Reject reasons, in the order the tests are applied.
REJECT_REASONS = ("too_short", "malformed", "missing_field", "bad_value")

_JSON_SPACE = " \t\n\r"
_SIGNED_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_KINDS = ("BIGINT", "DOUBLE")
#: The strings and brackets of a JSON text, in order; a key comes with its value if that is a number.
_JSON_MARKS = r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*:\s*-?[0-9][0-9.eE+-]*)?|[{}\[\]]'''
_KEY_AND_NUMBER = r'''^(".*")\s*:\s*(-?[0-9][0-9.eE+-]*)$'''


def decode_payload(col: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def looks_like_object(text: Column) -> Column:
    """True when the text, without surrounding JSON white space, is braced."""
    core = F.btrim(text, F.lit(_JSON_SPACE))
    return core.startswith("{") & core.endswith("}")


def with_parsed_object(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_json``: a variant whose first element is the text, if all of that is one standard JSON object; else null.

    Spark's parser stops after the first value and ignores what follows.  So the
    text is parsed as the first of two elements, and it counts only if the second,
    its own hash, is found right behind it.  An object that repeats a key is not
    valid here.  The parse runs inside a generator, so later filters on its fields
    are not pushed below it as further parses.
    """
    text = F.col(text_col)
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    out = df.select(*df.columns, F.inline(F.array(F.struct(F.when(looks_like_object(text), both)))).alias("_json"))
    whole = F.try_variant_get(F.col("_json"), "$[1]", "bigint") == mark
    return out.select(*df.columns, F.when(whole, F.col("_json")).alias("_json"))


def json_field(key: str) -> Column:
    """A key's value in the ``_json`` of ``with_parsed_object``, as a variant."""
    return F.try_variant_get(F.col("_json"), f"$[0].{key}", "variant")


def is_number(kind: Column) -> Column:
    """Whether a variant's schema is that of a JSON number."""
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def number_as_written(text: Column, key: str) -> Column:
    """The digits of a JSON object's number (``1.50``, where the parser gives ``1.5``); null if the key holds no number.

    Only the object's own keys count, not those of nested objects or what
    looks like a key inside a string; a key may be written with escapes.
    """
    def step(seen: Column, mark: Column) -> Column:
        name = F.try_variant_get(F.try_parse_json(F.regexp_extract(mark, _KEY_AND_NUMBER, 1)), "$", "string")
        own = (seen["depth"] == 1) & ~mark.endswith('"') & (name == key)
        change = F.when(mark.isin("{", "["), 1).when(mark.isin("}", "]"), -1).otherwise(0)
        return F.struct((seen["depth"] + change).alias("depth"),
                        F.when(own, F.regexp_extract(mark, _KEY_AND_NUMBER, 2)).otherwise(seen["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_JSON_MARKS), F.lit(0)), start, step)["found"]


# Variant used by the join job: the review time is read as JSON text and
# converted afterwards (seconds when it is an optionally signed integer).
PERMISSIVE_TEXT_TIME_SCHEMA = "reviewerID string, asin string, unixReviewTime string, overall double"


def with_permissive_review(df: DataFrame, text_col: str = "text",
                           time_as_text: bool = False) -> DataFrame:
    """Add reviewer_id, asin, review_time_s, rating parsed leniently.

    A key's string value is kept as is; a number becomes its text for the id
    columns; review time must be a JSON integer in 32-bit range and the rating
    a JSON number, else null.  Empty, invalid or non-object payloads give four
    nulls and the row is kept.

    With ``time_as_text`` the review time is the key's value read as text
    (a quoted or unquoted integer of any size), and ``review_time`` holds the
    matching timestamp.
    """
    text = F.col(text_col)
    schema = PERMISSIVE_TEXT_TIME_SCHEMA if time_as_text else PERMISSIVE_SCHEMA
    time_type = "string" if time_as_text else "int"
    nulls = F.struct(F.lit(None).cast("string").alias("reviewerID"), F.lit(None).cast("string").alias("asin"),
                     F.lit(None).cast(time_type).alias("unixReviewTime"),
                     F.lit(None).cast("double").alias("overall"))
    tmp = with_parsed_object(df, text_col)
    fields = F.coalesce(F.when(F.col("_json").isNotNull(), F.from_json(text, schema, STRICT_JSON_OPTIONS)), nulls)
    numeric = [F.coalesce(is_number(F.schema_of_variant(json_field(key))), F.lit(False)) for key in ("reviewerID", "asin")]
    out = tmp.select(*df.columns, *[n.alias(f"_n{i}") for i, n in enumerate(numeric)],
                     F.inline(F.array(fields)).alias("reviewerID", "_asin", "unixReviewTime", "overall"))
    if time_as_text:
        raw = F.col("unixReviewTime")
        seconds = F.when(raw.rlike(_SIGNED_INT), raw.try_cast("bigint"))
    else:
        seconds = F.col("unixReviewTime").cast("bigint")
    out = out.select(
        *df.columns,
        F.when(F.col("_n0"), number_as_written(text, "reviewerID")).otherwise(F.col("reviewerID")).alias("reviewer_id"),
        F.when(F.col("_n1"), number_as_written(text, "asin")).otherwise(F.col("_asin")).alias("asin"),
        seconds.alias("review_time_s"),
        F.col("overall").alias("rating"),
    )
    if time_as_text:
        out = out.withColumn("review_time", seconds_to_timestamp("review_time_s"))
    return out


def with_strict_review(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add reviewer_id, asin, review_time_s, rating and reason (strict rules).

    A payload is accepted when it has more than 20 characters, is one JSON
    object, has all four keys, ids that are strings or numbers, a review time
    that is a number (fraction dropped toward zero) or a string holding an
    optionally signed integer, and a rating that is a number or a string
    holding a decimal number.  Accepted rows get ``reason`` null and typed
    values; rejected rows get null values and the first failing test.
    """
    text = F.col(text_col)
    tmp = with_parsed_object(df, text_col)
    tmp = tmp.select("*", *[json_field(key).alias(f"_x_{key}") for key in REVIEW_KEYS])
    tmp = tmp.select("*", *[F.schema_of_variant(F.col(f"_x_{k}")).alias(f"_k_{k}") for k in REVIEW_KEYS])

    def id_value(key: str) -> Column:
        kind = F.col(f"_k_{key}")
        value = F.try_variant_get(F.col(f"_x_{key}"), "$", "string")
        return F.when(kind == "STRING", value).when(is_number(kind), number_as_written(text, key))

    t_kind = F.col("_k_unixReviewTime")
    t_x = F.col("_x_unixReviewTime")
    t_str = F.try_variant_get(t_x, "$", "string")
    review_time = (F.when(is_number(t_kind), F.try_variant_get(t_x, "$", "bigint"))
                   .when((t_kind == "STRING") & t_str.rlike(_SIGNED_INT), t_str.try_cast("bigint")))

    r_kind = F.col("_k_overall")
    r_x = F.col("_x_overall")
    r_str = F.try_variant_get(r_x, "$", "string")
    rating = (F.when(is_number(r_kind), F.try_variant_get(r_x, "$", "double"))
              .when((r_kind == "STRING") & r_str.rlike(_DECIMAL), r_str.try_cast("double")))

    tmp = tmp.select("*",
                     id_value("reviewerID").alias("_rid"),
                     id_value("asin").alias("_asin"),
                     review_time.alias("_time"),
                     rating.alias("_rating"))
    present = [F.col(f"_x_{k}").isNotNull() for k in REVIEW_KEYS]
    all_present = present[0] & present[1] & present[2] & present[3]
    all_valid = (F.col("_rid").isNotNull() & F.col("_asin").isNotNull()
                 & F.col("_time").isNotNull() & F.col("_rating").isNotNull())
    too_short = F.coalesce(F.char_length(text), F.lit(0)) <= MIN_PAYLOAD_CHARS
    reason = (F.when(too_short, F.lit("too_short"))
              .when(F.col("_json").isNull(), F.lit("malformed"))
              .when(~all_present, F.lit("missing_field"))
              .when(~all_valid, F.lit("bad_value")))
    ok = ~too_short & all_valid
    result = F.struct(F.when(ok, F.col("_rid")).alias("reviewer_id"),
                      F.when(ok, F.col("_asin")).alias("asin"),
                      F.when(ok, F.col("_time")).alias("review_time_s"),
                      F.when(ok, F.col("_rating")).alias("rating"),
                      reason.alias("reason"))
    # Generated once per row, so filters on the reason stay above the parse.
    return tmp.select(*df.columns, F.inline(F.array(result)))


def seconds_to_timestamp(col: str | Column) -> Column:
    """Epoch seconds as a timestamp; null when outside the timestamp range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(-8_999_999_999_999, 8_999_999_999_999), F.timestamp_seconds(c))


def epoch_text_to_timestamp(col: str | Column) -> Column:
    """Review time given as text: seconds when an optionally signed integer, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return seconds_to_timestamp(F.when(c.rlike(_SIGNED_INT), c.try_cast("bigint")))


def double_text(col: str | Column) -> Column:
    """A double as its shortest round-trip decimal text (``5.0``, ``3.5``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def format_review_line(reviewer_id: Column, asin: Column, review_time_s: Column,
                       rating: Column, avg: Column) -> Column:
    """``reviewerID: u, asin: p, unixReviewTime: t, overall: r, avg: a``."""
    return F.concat(
        F.lit("reviewerID: "), reviewer_id,
        F.lit(", asin: "), asin,
        F.lit(", unixReviewTime: "), review_time_s.cast("string"),
        F.lit(", overall: "), double_text(rating),
        F.lit(", avg: "), double_text(avg),
    )


def format_pair_line(left_asin: Column, right_asin: Column, mean: Column) -> Column:
    """``<left asin>,<right asin>, overall avg: <mean>``."""
    return F.concat(left_asin, F.lit(","), right_asin, F.lit(", overall avg: "), double_text(mean))
