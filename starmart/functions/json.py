"""Strict, schema-checked parsing of one JSON object per text line, on the JVM.

``try_parse_json`` stops after the first complete value, so ``{"a":1} {"b":2}`` or a line with
trailing junk would pass as one record. A line is therefore parsed inside an array that ends in
a sentinel string: ``[<line>,"<sentinel>"]`` is a two-element array whose second element is the
sentinel only when the line holds exactly one complete JSON value. The value must be an object.

Field types are checked on the parsed VARIANT (``schema_of_variant``), and whether a number is
written as an integer is read from ``from_json(..., map<string,string>)``, which keeps integer
tokens as plain digits and renders fractional or exponent tokens with a '.' or 'E'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SENTINEL = "~starmart-end-of-line~"

_INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """TRUE for NULL, empty or white-space-only text."""
    return F.coalesce(F.regexp_like(_col(line), F.lit(r"^\s*$")), F.lit(True))


def _wrapped(line: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_SENTINEL}"]')))


def _first_object(wrapped: Column, line: Column) -> Column:
    # Two elements, the second being the sentinel, means the line held exactly one JSON value;
    # a JSON value whose text starts with '{' is an object. Only path look-ups on the parsed
    # value are needed, which keeps the check cheap.
    ok = (
        wrapped.isNotNull()
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.regexp_like(line, F.lit(r"^\s*\{"))
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_parsed_object(df: DataFrame, line: str = "line", obj: str = "_obj", raw: str | None = "_raw") -> DataFrame:
    """Add the parsed object (``obj``) and, optionally, its values as text (``raw``).

    Each line is parsed once: the parse sits in a one-element generator, which the optimizer
    cannot inline into the many expressions that read its result.
    """
    parts = [_wrapped(F.col(line)).alias("w")]
    if raw:
        parts.append(raw_values(line).alias("r"))
    d = df.select("*", F.explode(F.array(F.struct(*parts))).alias("_p"))
    cols = [_first_object(F.col("_p.w"), F.col(line)).alias(obj)]
    if raw:
        cols.append(F.col("_p.r").alias(raw))
    d = d.select(*df.columns, *cols)
    return d.select("*", F.explode(F.array(F.col(obj))).alias("_o")).drop(obj).withColumnRenamed("_o", obj)


def raw_values(line: Column | str) -> Column:
    """Top-level values of a JSON object line as text (numbers in their written form)."""
    return F.from_json(_col(line), T.MapType(T.StringType(), T.StringType()))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}" if name.isidentifier() else f"$['{name}']", "variant")


def json_string(obj: str, key: str) -> Column:
    """The value of a top-level key if it is a JSON string, else NULL."""
    value = _field(F.col(obj), key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def kind_of(variant_type: Column, raw_text: Column) -> Column:
    """Kind of one JSON value: 'null', 'integer', 'number', 'string', 'boolean', 'object', 'array'.

    ``variant_type`` is ``schema_of_variant`` of the value (NULL when absent) and ``raw_text`` its
    text from :func:`raw_values`. 'integer' means an integer token (no fraction, no exponent)
    that fits in 64 bits; larger integer tokens are 'number'.
    """
    s = variant_type
    lexical_int = F.coalesce(F.regexp_like(raw_text, F.lit(r"^-?[0-9]+$")), F.lit(False))
    return (
        F.when(s.isNull() | (s == "VOID"), F.lit("null"))
        .when(s.isin(*_INT_KINDS) & lexical_int, F.lit("integer"))
        .when(s.isin(*_INT_KINDS) | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def value_kind(v: Column, raw_text: Column) -> Column:
    """:func:`kind_of` of a VARIANT value."""
    return kind_of(F.schema_of_variant(v), raw_text)


_INT_TYPES = "(TINYINT|SMALLINT|INT|BIGINT)"


def _allowed_pattern(dtype: T.DataType, numeric_text_ok: bool) -> str:
    """Regex over '<variant type>|<I if written as an integer else N>' allowed for a field."""
    if isinstance(dtype, T.StringType):
        return r"^(STRING|VOID)\|" + (f"|^({_INT_TYPES[1:-1]}|DECIMAL.*|DOUBLE|FLOAT)\\|" if numeric_text_ok else "")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return f"^VOID\\||^{_INT_TYPES}\\|I$"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"^VOID\\||^({_INT_TYPES[1:-1]}|DECIMAL.*|DOUBLE|FLOAT)\\|"
    if isinstance(dtype, T.BooleanType):
        return r"^(VOID|BOOLEAN)\|"
    return ".*"


def _plain_object(schema: T.StructType, numeric_text_fields: tuple[str, ...] = ()) -> str:
    """Regex over ``schema_of_variant`` of an object without nested values whose declared fields all have allowed types.

    A number written as an integer of up to 64 bits is a BIGINT there, any other a DECIMAL or DOUBLE.
    """
    number = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    allowed = {T.StringType: "STRING", T.IntegerType: "BIGINT", T.LongType: "BIGINT", T.DoubleType: number, T.FloatType: number}
    names: dict[str, list[str]] = {}
    for f in schema.fields:
        kinds = f"STRING|{number}" if f.name in numeric_text_fields else allowed.get(type(f.dataType), "VOID")
        names.setdefault(kinds, []).append(f.name)
    declared = [f"(?:{'|'.join(fields)}): (?:VOID|{kinds})" for kinds, fields in names.items()]
    other = f"(?!(?:{'|'.join(schema.names)}): )\\w+: (?:VOID|STRING|BOOLEAN|{number})"
    return f"^OBJECT<(?:(?:{'|'.join([*declared, other])})(?:, |(?=>$)))*+>$"


def plainly_typed(obj: Column, schema: T.StructType, numeric_text_fields: tuple[str, ...] = ()) -> Column:
    """TRUE when the object's schema as a whole shows plain values of the declared types, as it does for most objects."""
    plain = F.regexp_like(F.schema_of_variant(obj), F.lit(_plain_object(schema, numeric_text_fields)))
    small = [F.try_variant_get(obj, f"$.{f.name}", "bigint").eqNullSafe(F.try_variant_get(obj, f"$.{f.name}", "int")) for f in schema.fields if isinstance(f.dataType, T.IntegerType)]
    return F.coalesce(reduce(Column.__and__, small, plain), F.lit(False))


def types_ok(obj: Column, raw: Column, schema: T.StructType, numeric_text_fields: tuple[str, ...] = ()) -> Column:
    """TRUE when every declared field present in the object has a JSON kind its type allows.

    One higher-order expression goes over the entries: each entry's VARIANT type and integer spelling form a short signature that is
    matched against the field's pattern (keys the schema does not declare are ignored). INT fields must also fit in 32 bits.
    """
    patterns = F.create_map(*[x for f in schema.fields for x in (F.lit(f.name), F.lit(_allowed_pattern(f.dataType, f.name in numeric_text_fields)))])
    int_fields = F.array(*[F.lit(f.name) for f in schema.fields if isinstance(f.dataType, T.IntegerType)])
    entries = F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>"))

    def ok(e: Column) -> Column:
        vtype = F.schema_of_variant(e["value"])
        spelled_int = F.coalesce(F.regexp_like(raw[e["key"]], F.lit(r"^-?[0-9]+$")), F.lit(False))
        signature = F.concat(vtype, F.lit("|"), F.when(spelled_int, F.lit("I")).otherwise(F.lit("N")))
        pattern = F.element_at(patterns, e["key"])
        fits = ~F.array_contains(int_fields, e["key"]) | (vtype == "VOID") | F.try_variant_get(e["value"], "$", "int").isNotNull()
        return pattern.isNull() | (F.regexp_like(signature, pattern) & fits)

    return F.coalesce(F.forall(entries, ok), F.lit(False))


def with_typed_fields(df: DataFrame, obj: str, line: str, schema: T.StructType, numeric_text_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add the schema's fields extracted from the object parsed from ``line``, and ``_types_ok``.

    Absent keys and JSON null give NULL. ``_types_ok`` is :func:`types_ok`; fields in
    ``numeric_text_fields`` are text but also accept integer numbers, rendered as their digits.
    Only lines that are not :func:`plainly_typed` are read a second time, for the spelling of their numbers.
    """
    others = [c for c in df.columns if c not in schema.names]
    df = df.withColumn("_plain", plainly_typed(F.col(obj), schema, numeric_text_fields))
    df = df.select("*", F.explode(F.array(F.when(~F.col("_plain") & F.col(obj).isNotNull(), raw_values(line)))).alias("_raw"))
    values = [F.try_variant_get(F.col(obj), f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    typed = F.col("_plain") | types_ok(F.col(obj), F.col("_raw"), schema, numeric_text_fields)
    return df.select(*others, *values, typed.alias("_types_ok"))
