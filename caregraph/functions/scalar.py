"""Column expressions used while cleaning sources. All run inside the JVM."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US state postal codes and their names, as the graph spells them.
US_STATES = {
    "AL": "ALABAMA", "AK": "ALASKA", "AZ": "ARIZONA", "AR": "ARKANSAS", "CA": "CALIFORNIA",
    "CO": "COLORADO", "CT": "CONNECTICUT", "DE": "DELAWARE", "FL": "FLORIDA", "GA": "GEORGIA",
    "HI": "HAWAII", "ID": "IDAHO", "IL": "ILLINOIS", "IN": "INDIANA", "IA": "IOWA",
    "KS": "KANSAS", "KY": "KENTUCKY", "LA": "LOUISIANA", "ME": "MAINE", "MD": "MARYLAND",
    "MA": "MASSACHUSETTS", "MI": "MICHIGAN", "MN": "MINNESOTA", "MS": "MISSISSIPPI", "MO": "MISSOURI",
    "MT": "MONTANA", "NE": "NEBRASKA", "NV": "NEVADA", "NH": "NEW HAMPSHIRE", "NJ": "NEW JERSEY",
    "NM": "NEW MEXICO", "NY": "NEW YORK", "NC": "NORTH CAROLINA", "ND": "NORTH DAKOTA", "OH": "OHIO",
    "OK": "OKLAHOMA", "OR": "OREGON", "PA": "PENNSYLVANIA", "RI": "RHODE ISLAND", "SC": "SOUTH CAROLINA",
    "SD": "SOUTH DAKOTA", "TN": "TENNESSEE", "TX": "TEXAS", "UT": "UTAH", "VT": "VERMONT",
    "VA": "VIRGINIA", "WA": "WASHINGTON", "WV": "WEST VIRGINIA", "WI": "WISCONSIN", "WY": "WYOMING",
}

UNKNOWN = "UNKNOWN"
MISSING_NUMBER = -999
MISSING_TIME = "1900-01-01 00:00:00+00:00"


def recode_gender(column: Column, other: str) -> Column:
    """'F' becomes FEMALE, 'M' MALE and anything else ``other``; the match is case-sensitive."""
    return F.when(column == "F", "FEMALE").when(column == "M", "MALE").otherwise(other)


def expand_state(column: Column, keep: tuple[str, ...] = ()) -> Column:
    """Looks a two-letter code up in the table of 50 states; a miss is null.

    Values listed in ``keep`` map to themselves. The lookup is case-sensitive,
    so lower-case codes and DC miss.
    """
    mapping = F.expr("map(" + ", ".join(f"'{x}'" for x in chain.from_iterable(US_STATES.items())) + ")")
    looked_up = F.try_element_at(mapping, column)
    for value in keep:
        looked_up = F.when(column == value, F.lit(value)).otherwise(looked_up)
    return looked_up


# Text layouts accepted as a timestamp, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd")


def parse_timestamp(column: Column, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Parses text as UTC with the first matching layout; a date alone becomes midnight, anything else null."""
    in_utc = F.concat(column, F.lit("+00:00"))
    return F.coalesce(*[F.try_to_timestamp(in_utc, F.lit(fmt + "xxx")) for fmt in formats])


def utc_midnight(date: Column) -> Column:
    """The start of a date in UTC, whatever the session's time zone."""
    return F.concat(date.cast("string"), F.lit(" 00:00:00+00:00")).try_cast("timestamp")


def utc_text(time: Column, layout: str) -> Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), layout)
