"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_local_text(ms: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds shown as wall-clock text in ``zone``.

    The instant is built as a TIMESTAMP_NTZ holding UTC wall time, converted with the zone's rules
    and formatted; no step reads ``spark.sql.session.timeZone``.
    """
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local_wall, fmt)
