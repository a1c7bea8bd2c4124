"""JSON shape tests, typed member access and encoding, all on the JVM.

Spark's JSON functions are lenient: they stop reading after the first complete value, accept single
quotes, and rewrite numbers.  The tests below therefore read the text once more inside an array and
inside an object: text that follows the value, or a bracket too many, breaks one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A JSON string with its quotes.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _is_one_value(c: Column) -> Column:
    alone = ((F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull())
    single_quotes = c.contains("'") & F.regexp_replace(c, _STRING, "").contains("'")
    return alone & ~single_quotes


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object (white space around it allowed)."""
    c = _col(c)
    return F.coalesce(c.rlike(r"\A\s*\{") & _is_one_value(c), F.lit(False))


def is_json_array(c) -> Column:
    """True when the whole text is one JSON array (white space around it allowed)."""
    c = _col(c)
    return F.coalesce(c.rlike(r"\A\s*\[") & _is_one_value(c), F.lit(False))


def _quote_numbers(c: Column, names: list[str]) -> Column:
    """Turn the numbers of the named members into strings, so that reading keeps them as written."""
    members = r'([{,]\s*"(?:' + "|".join(names) + r')"\s*:\s*)(-?\d[\d.eE+-]*)(?=\s*[,}])'
    return F.regexp_replace(c, members, '$1"$2"')


def object_members(c) -> Column:
    """``name, value`` of each member of text that is one JSON object, both exactly as written there.

    The text is read token by token: strings, signs, and what stands between them.  A sign at the outer
    level ends a name or a value; everything deeper belongs to the value.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(f'({_STRING}|[{{}}\\[\\],:]|[^"{{}}\\[\\],:]++)'), F.lit(1))
    member = "struct<name: string, value: string>"
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("name"), F.lit("").alias("text"),
                     F.array().cast(f"array<{member}>").alias("members"))

    def state(depth, name, text, members):
        return F.struct(depth.alias("depth"), name.alias("name"), text.alias("text"), members.alias("members"))

    def read(s, token):
        opens, closes = token.isin("{", "["), token.isin("}", "]")
        depth = s["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        done = F.when(s["name"].isNull(), s["members"]).otherwise(
            F.concat(s["members"], F.array(F.struct(s["name"].alias("name"), F.trim(s["text"], F.lit(" \t\r\n")).alias("value")))))
        nothing, empty = F.lit(None).cast("string"), F.lit("")
        return (F.when(opens & (s["depth"] == 0), state(depth, nothing, empty, s["members"]))
                 .when((s["depth"] == 1) & (closes | (token == ",")), state(depth, nothing, empty, done))
                 .when((s["depth"] == 1) & (token == ":"), state(depth, F.trim(s["text"], F.lit(" \t\r\n")), empty, s["members"]))
                 .otherwise(state(depth, s["name"], F.concat(s["text"], token), s["members"])))

    return F.aggregate(tokens, start, read, lambda s: s["members"])


def array_objects(c) -> Column:
    """The text of each element of a JSON array, exactly as written; null for elements that are not objects.

    The text is read bracket by bracket: what lies between two brackets, strings included, is one token.
    """
    tokens = F.regexp_extract_all(_col(c), F.lit(f'([{{}}\\[\\]]|(?:[^"{{}}\\[\\]]++|{_STRING})++)'), F.lit(1))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"), F.array().cast("array<string>").alias("found"))

    def state(depth, text, found):
        return F.struct(depth.alias("depth"), text.alias("text"), found.alias("found"))

    def others(text):
        """Nulls for the elements between two bracketed ones, whose commas and strings are in ``text``."""
        plain = F.regexp_replace(text, _STRING, "0")
        return F.array_repeat(F.lit(None).cast("string"), F.size(F.regexp_extract_all(plain, F.lit("([^,\\s]+)"), F.lit(1))))

    def read(s, token):
        depth = s["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        text = F.concat(s["text"], token)
        whole = F.when(text.startswith("{"), text)
        return (F.when((s["depth"] == 0) | (depth == 0), state(depth, F.lit(""), s["found"]))
                 .when((s["depth"] == 1) & (depth == 1), state(depth, F.lit(""), F.concat(s["found"], others(token))))
                 .when(depth == 1, state(depth, F.lit(""), F.concat(s["found"], F.array(whole))))
                 .otherwise(state(depth, text, s["found"])))

    return F.aggregate(tokens, start, read, lambda s: s["found"])


def _quote_values(c: Column, names: list[str]) -> Column:
    """Like ``_quote_numbers`` for objects with nested values: these too become strings that hold their text."""
    def member(m):
        text = m["value"]
        for raw, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            text = F.replace(text, F.lit(raw), F.lit(escaped))
        quoted = m["name"].isin(*[f'"{n}"' for n in names]) & m["value"].rlike(r"\A[-0-9{\[]")
        return F.concat(m["name"], F.lit(":"), F.when(quoted, F.concat(F.lit('"'), text, F.lit('"'))).otherwise(m["value"]))

    return F.concat(F.lit("{"), F.array_join(F.transform(object_members(c), member), ","), F.lit("}"))


def parse_object(c, schema: T.StructType) -> Column:
    """Parse text that is one JSON object under a declared schema; anything else gives null.

    Missing members are null and unknown members are ignored.  A member whose
    JSON type does not fit an integer column is null on its own; a number, object
    or array in a string column keeps its text as written.
    """
    c = _col(c)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    if not texts:
        return F.when(is_json_object(c), F.from_json(c, schema))
    nested = c.rlike(r"\A[^{]*+\{[^{\[]*+[{\[]")
    readable = F.when(nested, _quote_values(c, texts)).otherwise(_quote_numbers(c, texts))
    return F.when(is_json_object(c), F.from_json(readable, schema))


def read_records(df: DataFrame, text: str, schema: T.StructType, keep: list, whether: str | None = None) -> DataFrame:
    """The columns ``keep`` and those of ``schema``, parsed from ``text``; ``whether`` names a column that says
    if the text was an object.

    Parsing is a step of its own: taking every column straight from the expression would parse once for each.
    """
    parsed = df.select(*keep, parse_object(text, schema).alias("_record"))
    kept = [c for c in parsed.columns if c != "_record"]
    found = [] if whether is None else [F.col("_record").isNotNull().alias(whether)]
    return parsed.select(*kept, *[F.col(f"_record.{f}").alias(f) for f in schema.fieldNames()], *found)


def variant_of(c) -> Column:
    """The text as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(_col(c))


def variant_type(v) -> Column:
    """JSON type name of a VARIANT value: null, string, integer, number, boolean, object or array."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(kind.startswith("DECIMAL") & kind.endswith(",0)"), F.lit("integer"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("number"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(kind)))


def string_member(v, name: str) -> Column:
    """The member ``name`` of a VARIANT object when it is a JSON string, else null."""
    m = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def object_string_id(c) -> Column:
    """The ``id`` member of text that is one JSON object, when it is a non-empty JSON string."""
    c = _col(c)
    ident = string_member(variant_of(c), "id")
    return F.when(is_json_object(c) & (ident != F.lit("")), ident)


def encode_record(columns: list[str]) -> Column:
    """One line of JSON holding the columns in order, nulls written as null.

    Non-ASCII text is written as itself; quotes, backslashes and control
    characters are escaped so that the line parses back to the same values.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
