"""Track the offsets loaded into a store, so that an incremental load can resume from any point.

A date or offset high-water mark is not enough: a day can be loaded before it is complete, and
ingestion times do not strictly follow offset order. Instead, every commit records the exact offsets
it loaded, as 64-bit bitmaps in a table of the same store.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racklake.functions.clock import utc_date
from racklake.operators.arrivals import arrival_days, filter_by_ingestion_date
from racklake.operators.joins import broadcast_if_small
from racklake.schemas import TOPIC_PARTITION, reading_columns
from racklake.sources.snapshots import Draft, Snapshot, Table

LOADED_OFFSETS = Table(
    "loaded_offsets",
    {
        **reading_columns(*TOPIC_PARTITION),
        "page": "bigint",
        "bitmap": "bigint",
        "day": "date",
    },
    ("day",),
)
_PAGE_KEY = [*TOPIC_PARTITION, "page"]


def _offset_page() -> Column:
    return F.shiftright("message_offset", 6).alias("page")


def _offset_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(message_offset & 63))")


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    day = utc_date("ingestion_time").alias("day")
    return messages.groupBy(*TOPIC_PARTITION, _offset_page(), day).agg(
        F.bit_or(_offset_bitmask()).alias("bitmap")
    )


def _has_unloaded_offsets(bitmap: Column) -> Column:
    return bitmap.bitwiseAND(F.bitwise_not(F.zeroifnull("loaded"))) != 0


def get_pending_days(snapshot: Snapshot, messages: DataFrame) -> list[date]:
    """Return the sorted ingestion dates that have unloaded messages, without reading payloads."""
    if not snapshot.folders(LOADED_OFFSETS):
        return arrival_days(messages)
    loaded_pages = (
        snapshot.read(LOADED_OFFSETS)
        .groupBy(*_PAGE_KEY)
        .agg(F.bit_or("bitmap").alias("loaded"))
    )
    pending = (
        _build_offset_bitmaps(messages)
        .join(loaded_pages, _PAGE_KEY, "left")
        .filter(_has_unloaded_offsets(F.col("bitmap")))
    )
    return sorted(day for (day,) in pending.select("day").distinct().collect())


def get_unloaded_messages(
    snapshot: Snapshot, messages: DataFrame, day: date
) -> DataFrame:
    """Return the messages for one ingestion date that have not been loaded yet."""
    day_messages = filter_by_ingestion_date(messages, day)
    loaded_offsets = snapshot.read(LOADED_OFFSETS, {(str(day),)})
    if not loaded_offsets.inputFiles():
        return day_messages
    loaded_pages = broadcast_if_small(
        loaded_offsets.groupBy(*_PAGE_KEY).agg(F.bit_or("bitmap").alias("loaded"))
    )
    joined = day_messages.select("*", _offset_page()).join(
        loaded_pages, _PAGE_KEY, "left"
    )
    return joined.filter(_has_unloaded_offsets(_offset_bitmask())).select(
        *messages.columns
    )


def mark_loaded(draft: Draft, messages: DataFrame) -> None:
    """Record the messages' offsets as loaded. Pass a materialized copy, as a live log may have grown."""
    draft.append(LOADED_OFFSETS, _build_offset_bitmaps(messages))
