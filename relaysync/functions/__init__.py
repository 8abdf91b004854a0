"""Column expressions shared by the operators; all JVM-side built-ins."""

from relaysync.functions.keys import blank_as_null, norm_key, phrase_is
from relaysync.functions.ordering import greatest_row
from relaysync.functions.zones import is_region_zone, usable_zone, utc_to_local

__all__ = [
    "blank_as_null",
    "greatest_row",
    "is_region_zone",
    "norm_key",
    "phrase_is",
    "usable_zone",
    "utc_to_local",
]
