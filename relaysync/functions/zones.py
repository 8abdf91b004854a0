"""Time-zone checks and conversions.

Spark's ``convert_timezone`` throws on a zone name it does not know, where the
source database returned NULL.  ``usable_zone`` asks the JVM's zone database
through ``try_reflect`` (NULL instead of an error), so bad names become NULL
before any conversion runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "US/Eastern"
# Names of the IANA database that the JVM lacks, with the region each stands for.
MISSING_LINKS = {"EST": "Etc/GMT+5", "MST": "Etc/GMT+7", "HST": "Etc/GMT+10", "ROC": "Asia/Taipei"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def jvm_zone(col: Column | str) -> Column:
    """The name under which the JVM knows a zone; other names stay as they are."""
    c = name = _c(col)
    for link, region in MISSING_LINKS.items():
        name = F.when(c == link, F.lit(region)).otherwise(name)
    return name


def zone_lookup(col: Column | str) -> Column:
    """The JVM's canonical id for a zone name, NULL if it is not one."""
    return F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), jvm_zone(col))


def usable_zone(col: Column | str) -> Column:
    """``col`` if Spark can convert into it, else NULL."""
    c = _c(col)
    return F.when(zone_lookup(c).isNotNull(), c)


def is_region_zone(col: Column | str) -> Column:
    """True for region names of the IANA database (links such as US/Eastern too).

    Fixed offsets such as ``+05:00`` or ``UTC+3`` convert but are not regions.
    """
    c = _c(col)
    return (
        zone_lookup(c).isNotNull()
        & c.rlike(r"^[A-Za-z][A-Za-z0-9_+\-]*(/[A-Za-z0-9_+\-]+)*$")
        & (~c.rlike(r"^((UTC|GMT|UT)[+\-]|(Z|UT)$)") | c.isin("GMT+0", "GMT-0"))
    ).eqNullSafe(F.lit(True))


def utc_to_local(ts: Column | str, zone: Column | str) -> Column:
    """UTC wall-clock ``ts`` as wall-clock time in ``zone`` (NULL zone gives NULL)."""
    return F.convert_timezone(F.lit("UTC"), jvm_zone(zone), _c(ts))
