"""Column expressions for parsing the loosely formatted text that ticket devices produce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING = r"\p{IsWhite_Space}*+"

_ITEM = r"""(?:'[^']*+'|"[^"]*+"|-?\d++)\s*+"""
_LIST = rf"\A\s*+\[\s*+(?:{_ITEM}(?:,\s*+{_ITEM})*+)?\]\s*+\z"
_ITEM_TEXT = r"""[\[,]\s*+(['"]?)((?<=')[^']*+|(?<=")[^"]*+|-?\d++)\1"""


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_list(text: Column) -> Column:
    """Parse a list literal such as `['A', "B"]` or `[401, 407]` into an array of strings.

    Null becomes an empty array, and text that is not a valid list is wrapped in a single-element array.
    """

    def parse_single_item(delimiter_length: int) -> Column:
        return F.array(
            text.substr(
                F.lit(delimiter_length + 1), F.length(text) - 2 * delimiter_length
            )
        )

    # Fast path: most lists have a single item, which can be extracted without the full regex.
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(
            text.startswith("['") & text.rlike(r"\A\['[^']*+'\]\z"),
            parse_single_item(delimiter_length=2),
        )
        .when(text.rlike(r"\A\[\d++\]\z"), parse_single_item(delimiter_length=1))
        .when(text.rlike(_LIST), F.regexp_extract_all(text, F.lit(_ITEM_TEXT), 2))
        .otherwise(F.array(text))
    )


def parse_boolean_flag(text: Column) -> Column:
    """Return whether the text is `true` (case-insensitive) or `1`, preserving nulls."""
    return F.upper(text).isin("TRUE", "1")
