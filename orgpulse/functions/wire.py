"""Wire formats of the two topics: post messages and totals messages.

Decoding is strict about JSON types, which Spark's lenient ``from_json`` is
not: a value must be one complete JSON object, ``score`` / ``comms_num`` must
be JSON integers within 32 bits, ``created_utc`` a JSON number and the text
fields JSON strings.  A field of the wrong type is NULL on its own; a value
that is not an object gives NULL in every field.  Values are parsed once into
Spark's VARIANT type, whose per-field type is then checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgpulse.schemas import POST_FIELDS

_INTEGER = "BIGINT"
_STRING = "STRING"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def json_object(text) -> Column:
    """VARIANT of a text that is exactly one JSON object, else NULL.

    Spark's parser ignores what follows a complete value, so the text is parsed
    as the only element of an array: anything after the object is then an error
    or a second element.  Only a text with a bracket of its own could close that
    array early; it must also parse as the value of an object's field.
    """
    return _only_object(_col(text), _as_array(_col(text)))


def _as_array(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _only_object(text: Column, array: Column) -> Column:
    """The only element of a text parsed by `_as_array`, if it is an object and the whole text."""
    v = F.try_variant_get(array, "$[0]", "variant")
    alone = F.try_variant_get(array, "$[1]", "variant").isNull()
    closed = ~text.contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(F.schema_of_variant(v).startswith("OBJECT") & alone & closed, v)


def json_string(v: Column) -> Column:
    """The variant as a string when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == _STRING, F.variant_get(v, "$", "string"))


def json_int(v: Column) -> Column:
    """The variant as INT when it is a JSON integer within 32 bits, else NULL."""
    return F.when(F.schema_of_variant(v) == _INTEGER, F.try_variant_get(v, "$", "int"))


def json_long(v: Column) -> Column:
    """The variant as BIGINT when it is a JSON integer within 64 bits, else NULL."""
    return F.when(F.schema_of_variant(v) == _INTEGER, F.try_variant_get(v, "$", "bigint"))


def json_number(v: Column) -> Column:
    """The variant as DOUBLE when it is a JSON number (integer or not), else NULL."""
    t = F.schema_of_variant(v)
    is_number = (t == _INTEGER) | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


_POST_KINDS = {
    "title": json_string, "score": json_int, "id": json_string, "url": json_string,
    "comms_num": json_int, "created_utc": json_number, "selftext": json_string,
}


def parse_json_objects(df, value: str = "value", out: str = "_obj"):
    """Adds `out`: the VARIANT of `value` when it is one JSON object, else NULL.

    The text and the parse each get their own projection, so each is computed
    once per row (Catalyst does not merge projections that would repeat an
    expensive expression).
    """
    keep = [c for c in df.columns if c != value]
    txt = df.select(*keep, utf8_text(value).alias("_txt"))
    parsed = txt.select(*keep, "_txt", _as_array(F.col("_txt")).alias("_array"))
    return parsed.select(*keep, _only_object(F.col("_txt"), F.col("_array")).alias(out))


def post_object(value) -> Column:
    """VARIANT of a binary posts-topic value that is one JSON object, else NULL."""
    return json_object(utf8_text(value))


def post_fields_of(obj) -> list:
    """The seven typed post fields of a parsed post object (see `post_object`)."""
    o = _col(obj)
    return [_POST_KINDS[name](F.variant_get(o, f"$.{name}", "variant")).alias(name)
            for name in POST_FIELDS]


def decode_post(value) -> Column:
    """Struct of the seven typed post fields decoded from a binary JSON value."""
    return F.struct(*post_fields_of(post_object(value)))


def quarantine_reason(value) -> Column:
    """'not_json', 'no_id' or NULL for a record that decodes to a post with an id."""
    obj = json_object(utf8_text(value))
    post_id = json_string(F.variant_get(obj, "$.id", "variant"))
    return (F.when(obj.isNull(), F.lit("not_json"))
            .when(post_id.isNull(), F.lit("no_id")))


def encode_post(title="title", score="score", id="id", url="url", comms_num="comms_num",
                created_utc="created_utc", selftext="selftext") -> Column:
    """UTF-8 JSON bytes with all seven keys; NULL fields are written as null."""
    s = F.struct(_col(title).alias("title"), _col(score).cast("int").alias("score"),
                 _col(id).alias("id"), _col(url).alias("url"),
                 _col(comms_num).cast("int").alias("comms_num"),
                 _col(created_utc).cast("double").alias("created_utc"),
                 _col(selftext).alias("selftext"))
    return F.to_json(s, {"ignoreNullFields": "false"}).cast("binary")


# ---- totals topic ---------------------------------------------------------

COUNT_KEY = "Comment numbers"
SUMS_KEY = "Sentiment counts"


def encode_totals(entity="entity", mentions="mentions", negative="negative",
                  neutral="neutral", positive="positive") -> Column:
    """One JSON object keyed by the entity name, in the totals-topic format."""
    entry = F.struct(
        _col(mentions).cast("bigint").alias(COUNT_KEY),
        F.struct(_col(negative).alias("negative"), _col(neutral).alias("neutral"),
                 _col(positive).alias("positive")).alias(SUMS_KEY))
    return F.to_json(F.create_map(_col(entity), entry)).cast("binary")


def encode_totals_key(producer: str, batch_id) -> Column:
    """Message key {"producer": ..., "batch_id": ...} as UTF-8 JSON bytes."""
    b = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id))
    return F.to_json(F.struct(F.lit(producer).alias("producer"),
                              b.cast("bigint").alias("batch_id"))).cast("binary")


def decode_totals_key(key) -> Column:
    """Struct(producer string, batch_id bigint) of a totals message key."""
    obj = json_object(utf8_text(key))
    producer = json_string(F.variant_get(obj, "$.producer", "variant"))
    batch_id = json_long(F.variant_get(obj, "$.batch_id", "variant"))
    ok = producer.isNotNull() & batch_id.isNotNull()
    return F.struct(F.when(ok, producer).alias("producer"), F.when(ok, batch_id).alias("batch_id"))


def totals_entries(value) -> Column:
    """Map from entity name to its entry variant, NULL if the value is no object."""
    obj = json_object(utf8_text(value))
    return F.try_variant_get(obj, "$", "map<string,variant>")


def _label_sum(sums: Column, label: str) -> Column:
    x = F.element_at(sums, F.lit(label))
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(0.0)).otherwise(json_number(x))


def decode_totals_entry(entry) -> Column:
    """Struct(mentions, negative, neutral, positive, valid) of one entry variant.

    An entry is valid when 'Comment numbers' is a JSON integer and 'Sentiment
    counts' an object whose present labels are numbers; a missing label is 0.0.
    """
    e = F.try_variant_get(_col(entry), "$", "map<string,variant>")
    count = json_long(F.element_at(e, F.lit(COUNT_KEY)))
    sums = F.try_variant_get(F.element_at(e, F.lit(SUMS_KEY)), "$", "map<string,variant>")
    neg, neu, pos = (_label_sum(sums, lab) for lab in ("negative", "neutral", "positive"))
    valid = count.isNotNull() & sums.isNotNull() & neg.isNotNull() & neu.isNotNull() & pos.isNotNull()
    return F.struct(count.alias("mentions"), neg.alias("negative"), neu.alias("neutral"),
                    pos.alias("positive"), valid.alias("valid"))
