"""Text normalisation built from Spark's own string functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Two-letter postal codes of US states that cleaning expands to the full name,
# in alphabetical order of the code. North Carolina ('NC') is deliberately not
# in the list: it is title-cased like any other text and becomes 'Nc'.
STATE_CODES = {
    "AK": "Alaska", "AL": "Alabama", "AR": "Arkansas", "AZ": "Arizona",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "IA": "Iowa",
    "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "MA": "Massachusetts", "MD": "Maryland",
    "ME": "Maine", "MI": "Michigan", "MN": "Minnesota", "MO": "Missouri",
    "MS": "Mississippi", "MT": "Montana", "ND": "North Dakota", "NE": "Nebraska",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NV": "Nevada",
    "NY": "New York", "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon",
    "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VA": "Virginia",
    "VT": "Vermont", "WA": "Washington", "WI": "Wisconsin", "WV": "West Virginia",
    "WY": "Wyoming",
}

UNKNOWN = "Unknown"
UNKNOWN_PRODUCT = "Unknown Product"


def trim_spaces(c: Column) -> Column:
    """Strip U+0020 from both ends; tabs and other white space stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """First letter of each space-separated word upper, the rest lower ('USB-C' -> 'Usb-c')."""
    return F.initcap(c)


def squeeze_whitespace(c: Column) -> Column:
    """Turn every run of white space (spaces, tabs, line breaks) into one space."""
    return F.regexp_replace(c, r"\s+", " ")


def state_name(c: Column, codes: dict[str, str] | None = None) -> Column:
    """Normalise a raw state: a known two-letter code in any case gives the full
    name, anything else is trimmed and title-cased, NULL gives 'Unknown'.

    The code table is one map literal, looked up once per row.
    """
    codes = STATE_CODES if codes is None else codes
    lookup = F.create_map(*[F.lit(x) for kv in sorted(codes.items()) for x in kv])
    t = trim_spaces(c)
    return F.when(c.isNull(), F.lit(UNKNOWN)).otherwise(
        F.coalesce(F.try_element_at(lookup, F.upper(t)), title_case(t))
    )


def category_name(c: Column) -> Column:
    """Normalise a raw category: squeeze white space, trim, title-case; NULL stays NULL."""
    return title_case(trim_spaces(squeeze_whitespace(c)))
