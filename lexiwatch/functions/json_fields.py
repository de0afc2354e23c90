"""JSON field extraction through Spark's VARIANT type (parsed in the JVM).

``try_parse_json`` gives SQL null for text that is not RFC 8259 JSON;
``schema_of_variant`` tells the JSON type of a value, so strings can be told
apart from numbers that a plain cast would silently stringify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything up to a number outside strings, and the number.
NEXT_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def select_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns that cost much to compute, such as parsed ones.

    Spark moves later filters below a plain selection and computes its expressions again in each
    of them. It leaves them above a generator, where they read the finished columns.

    Also has the session accept JSON objects that repeat a key, of which the last one counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select(F.inline(F.array(F.struct(*columns))))


def parse_json(c: Column) -> Column:
    """The text as a variant if it is exactly one JSON value, else null.

    The parser ignores what follows a first value, so the text is parsed as the first
    element of an array whose second element is its own digest.
    """
    digest = F.md5(c)
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.variant_get(pair, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (null), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def is_number(v: Column) -> Column:
    return json_type(v).rlike(NUMERIC_TYPE)


def member(v: Column, name: str) -> Column:
    """Member ``name`` of an object as a variant; SQL null when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def non_null(v: Column) -> Column:
    """The variant unless it is SQL null or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), v)


def first_element(v: Column) -> Column:
    return F.variant_get(v, "$[0]", "variant")


def as_string(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.variant_get(v, "$", "double")


def json_text(v: Column, source: Column, path: str) -> Column:
    """A JSON string's value, or the text of any other value, read at ``path`` of the ``source``.

    A variant stores 1.50 as 1.5 and sorts the members of objects, so it can't give the text. For
    numbers, those of the source are put in quotes and read as strings.
    """
    quoted = F.try_parse_json(F.regexp_replace(source, NEXT_NUMBER, '$1"$2"'))
    return (F.when(is_string(v), as_string(v)).when(is_number(v), F.try_variant_get(quoted, path, "string"))
            .when(v.isNotNull(), F.get_json_object(source, path)))


def object_values(v: Column) -> Column:
    """Values of a JSON object as ``array<variant>``."""
    return F.map_values(F.variant_get(v, "$", "map<string,variant>"))
