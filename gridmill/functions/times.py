"""Timestamp text forms (session time zone is pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload times: year-month-day hour:minute:second, one space, fields possibly
# unpadded, no fraction and no zone. Date-only, slashed or 'T' forms fail.
PAYLOAD_TIME_PATTERN = "y-M-d H:m:s"
_PAYLOAD_TIME_SHAPE = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def iso_z(ts: Column) -> Column:
    """ISO-8601 UTC text ending in ``Z``; six fraction digits only when non-zero."""
    micros = F.date_format(ts, "SSSSSS")
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
            F.when(micros != F.lit("000000"), F.concat(F.lit("."), micros)).otherwise(F.lit("")),
            F.lit("Z"),
        ),
    )


def parse_payload_time(text: Column) -> Column:
    """Parse payload time text as a UTC instant; anything else gives NULL."""
    return F.when(
        text.rlike(_PAYLOAD_TIME_SHAPE),
        F.try_to_timestamp(text, F.lit(PAYLOAD_TIME_PATTERN)),
    )
