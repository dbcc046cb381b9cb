"""String trimming, regex matching and case conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: ASCII whitespace, Unicode space and line separators, and the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def trimmed(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only strips plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return F.nullif(text, F.lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Return false for null input."""
    return F.coalesce(F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def snake_case(text: Column | str) -> Column:
    """Convert a label to a snake_case identifier: ``"ﬁrst choice?"`` becomes ``first_choice``."""

    def decompose(values):
        import pyarrow.compute as pc

        return pc.utf8_normalize(values, "NFKD")

    decomposed = F.arrow_udf(decompose, "string")(text)
    return F.lower(
        F.btrim(F.regexp_replace(decomposed, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    )


def capitalised(text: Column) -> Column:
    """Uppercase the first character and, unlike ``initcap``, leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def display_label(code: Column | str) -> Column:
    """Convert a code to a display label: ``place_bus_stop`` becomes ``Place Bus Stop``."""
    return F.array_join(F.transform(F.split(code, "_"), capitalised), " ")
