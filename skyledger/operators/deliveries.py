"""Deduplicate deliveries, which are late-arriving or corrected daily summaries.

Each has a ``delivery_id`` and ``received_at``. Rows that share a ``delivery_id`` are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skyledger.schema import STATION_DAY_KEYS


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per station and date, breaking ties by highest ``delivery_id``.

    Deliveries without a station or date are dropped. This uses an aggregate rather than a ranking
    window, so hot keys are partially aggregated before the shuffle and streaming is supported.
    """
    order_cols = ["received_at", "delivery_id"]
    payload_cols = deliveries.drop(*STATION_DAY_KEYS, *order_cols).columns
    return (
        deliveries.dropna(subset=list(STATION_DAY_KEYS))
        .groupBy(*STATION_DAY_KEYS)
        .agg(F.max(struct(*order_cols, *payload_cols)).alias("standing"))
        .select(*STATION_DAY_KEYS, "standing.*")
    )
