"""Text column expressions: tokenizers, display titles and Java string hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# maximal runs of Unicode letters, decimal digits and underscore
WORD = r"[\p{L}\p{Nd}_]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array (empty for null text)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0),
                      F.array().cast("array<string>"))


def whitespace_tokens(text: Column) -> Column:
    """Pieces between runs of white space, empty pieces dropped."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != "")


def java_string_hash(s: Column) -> Column:
    """Java's ``String.hashCode``: fold ``31·h + unit`` over UTF-16 units, mod 2³², signed.

    The fold goes over code points; those outside the Basic Multilingual Plane count as
    their two surrogate units.
    """
    def fold(h: Column, char: Column) -> Column:
        point = F.ascii(char).cast("long")
        above = point - 0x10000
        pair = (h * 31 + 0xD800 + F.shiftright(above, 10)) * 31 + 0xDC00 + above.bitwiseAND(F.lit(0x3FF))
        return F.when(point < 0x10000, h * 31 + point).otherwise(pair) % F.lit(4294967296)

    folded = F.aggregate(F.split(s, ""), F.lit(0).cast("long"), fold)
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (what Java's ``String.length`` reports)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def clean_title(title: Column, width: int = 20) -> Column:
    """Display form of a title.

    Cut at the first ``-`` at 0-based position ≥ 5, then likewise at ``_``;
    if longer than ``width`` keep ``width`` characters and append ``...``;
    upper-case the first character.  Null gives an empty string.
    """
    t = F.coalesce(title, F.lit(""))
    for sep in ("-", "_"):
        # position of the first separator at index >= 5 (1-based locate from 6)
        pos = F.locate(sep, t, 6)
        t = F.when(pos > 0, F.substring(t, 1, pos - 1)).otherwise(t)
    t = F.when(F.length(t) > width, F.concat(F.substring(t, 1, width), F.lit("..."))).otherwise(t)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
