"""Parsing of list values held in text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c, delimiter: str, trim: bool = True) -> Column:
    """Split text on a literal delimiter (not a regex); each token trimmed of outer spaces.

    A null input gives a null array, so exploding it yields no rows.
    """
    parts = F.split(_c(c), re.escape(delimiter))
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return parts


def whole_array(c, element: str, **options: str) -> Column:
    """The array of `element` objects that a JSON text holds; null unless the text is one complete array and nothing else.

    The text is read inside a larger object, whose end is reached only if the text closes all it opens.
    """
    wrapped = F.concat(F.lit('{"all":['), _c(c), F.lit('],"end":1}'))
    read = F.from_json(wrapped, f"all array<array<{element}>>, end int, malformed string",
                       {"columnNameOfCorruptRecord": "malformed", **options})
    return F.when(read["malformed"].isNull() & (F.size(read["all"]) == 1), read["all"][0])


def genre_names(c) -> Column:
    """Names of the objects in a JSON-like array text, either quote style.

    Malformed or cut-off text, text after the array, a bare object, null and ``[]`` give an empty or null
    array; objects without a name give null elements (callers drop them).
    """
    return F.transform(whole_array(c, "struct<name:string>", allowSingleQuotes="true"), lambda o: o["name"])


# Characters that Unicode reserves for use inside programs; they stand for escaped ones while a text is taken apart.
_QUOTE, _DOUBLE, _BACKSLASH = "\ufdd0", "\ufdd1", "\ufdd2"


def literal_array(c, element: str) -> Column:
    """The array of `element` objects in a text written as a Python list of dicts; null if it isn't one complete list.

    Keys and texts stand in single or double quotes, and the other kind may occur inside.  A backslash before a quote or
    backslash marks that character as text; any other backslash stays.  None means null.
    """
    text = F.replace(_c(c), F.lit("\\\\"), F.lit(_BACKSLASH))
    text = F.replace(F.replace(text, F.lit("\\'"), F.lit(_QUOTE)), F.lit('\\"'), F.lit(_DOUBLE))
    # Quoted texts, what lies between them, and quotes that nothing closes (which JSON then rejects).
    parts = F.regexp_extract_all(text, F.lit("'[^']*+'|\"[^\"]*+\"|[^'\"]++|['\"]"), F.lit(0))

    def as_json(part: Column) -> Column:
        inner = F.substring(part, F.lit(2), F.length(part) - 2)
        inner = F.replace(F.replace(inner, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        bare = part
        for word, value in (("None", "null"), ("True", "true"), ("False", "false")):
            bare = F.replace(bare, F.lit(word), F.lit(value))
        return F.when((F.length(part) > 1) & part.rlike("\\A['\"]"), F.concat(F.lit('"'), inner, F.lit('"'))).otherwise(bare)

    text = F.array_join(F.transform(parts, as_json), "")
    text = F.replace(F.replace(text, F.lit(_QUOTE), F.lit("'")), F.lit(_DOUBLE), F.lit('\\"'))
    text = F.replace(text, F.lit(_BACKSLASH), F.lit("\\\\"))
    return whole_array(text, element, allowSingleQuotes="false", allowUnquotedControlChars="true")


def genre_list_tokens(c) -> Column:
    """Genre tokens of an array text read as plain text, tolerant of cut-off lists.

    Removes the bracket, brace and quote characters, then every ``id: <digits>, name: ``
    run, splits on commas and trims each token.
    """
    bare = F.regexp_replace(_c(c), r"[\[\]{}'\"]", "")
    bare = F.regexp_replace(bare, r"id: [0-9]+, name: ", "")
    return F.transform(F.split(bare, ","), lambda t: F.trim(t))
