"""The feed's record format: the symbol as key, and the trade event as a JSON object."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    octet_length,
    regexp_replace,
    substring_index,
    to_json,
    when,
)

from marketfeed import schemas
from marketfeed.functions.columns import build_struct, with_columns_no_pushdown
from marketfeed.functions.documents import (
    STRICT_JSON,
    number_at,
    parse_document,
    text_at,
    decode_utf8,
)
from marketfeed.functions.numbers import all_finite
from marketfeed.sources.feed import Feed, FileFeed, feed_partition
from marketfeed.sources.scratch import new_scratch_path
from marketfeed.sources.tables import read_table
from marketfeed.sources.versions import AppendTable

# Maps each event column to its JSON key, in serialization order.
JSON_KEYS = {
    name: "timestamp" if name == "time_text" else name
    for name in schemas.column_names(schemas.EVENT_SCHEMA)
}
_NUMERIC_FIELDS = ("price", "quantity")


def encode_events(events: DataFrame) -> DataFrame:
    """Add all feed record columns except the offset. `produced_at` is set to the event's `received_at`."""
    event = build_struct(**{key: name for name, key in JSON_KEYS.items()})
    event_json = to_json(event, {"ignoreNullFields": "false"})
    # Unquote NaN and Infinity: Spark serializes them as strings, which consumers don't accept as numbers.
    value = regexp_replace(
        event_json, '("(?:price|quantity)":)"(NaN|-?Infinity)"', "$1$2"
    )
    key = col("symbol").cast("binary")
    return events.withColumns(
        {
            "record_key": key,
            "record_value": when(all_finite(*_NUMERIC_FIELDS), event_json)
            .otherwise(value)
            .cast("binary"),
            "feed_partition": feed_partition(key),
            "produced_at": col("received_at"),
        }
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add the six event columns and a `rejected` flag, which is true if all six are null.

    `from_json` is fast but lenient: it ignores trailing text after the object and accepts the
    string "NaN" as a number. Its result is used for clearly well-formed records, and the few
    remaining ones fall back to the strict accessors.
    """
    fields = [
        f"{key} {'double' if name in _NUMERIC_FIELDS else 'string'}"
        for name, key in JSON_KEYS.items()
    ]
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "unread"}
    text, typed = col("_text"), col("_typed")
    is_single_flat_object = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    use_fast_path = (
        typed["unread"].isNull()
        & all_finite(*(typed[name] for name in _NUMERIC_FIELDS))
        & is_single_flat_object
    )
    parsed = (
        records.withColumn("_text", decode_utf8("record_value"))
        .withColumn(
            "_typed", from_json(text, ", ".join([*fields, "unread string"]), options)
        )
        .withColumn("_is_plain", use_fast_path.eqNullSafe(True))
        .withColumn("_document", when(~col("_is_plain"), parse_document(text)))
    )

    def extract_field(key: str) -> Column:
        strict_accessor = number_at if key in _NUMERIC_FIELDS else text_at
        return when(col("_is_plain"), typed[key]).otherwise(
            strict_accessor(col("_document"), key)
        )

    decoded = with_columns_no_pushdown(
        parsed, **{name: extract_field(key) for name, key in JSON_KEYS.items()}
    )
    is_rejected = reduce(operator.and_, map(isnull, JSON_KEYS))
    return decoded.select(*records.columns, *JSON_KEYS, is_rejected.alias("rejected"))


def publish_events(
    events: DataFrame, feed: Feed, dead_letter_table: AppendTable
) -> None:
    """Write events to the feed. Events without a symbol have no record key and go to `dead_letter_table`."""
    feed.append(encode_events(events.where(col("symbol").isNotNull())))
    dead_letter_table.append(events.where(col("symbol").isNull()))


def encode_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trade events as feed records, and return the feed."""
    base_dir = output_dir or new_scratch_path(spark, "publishing")
    feed = FileFeed(
        spark, f"{base_dir}/feed", f"{schemas.TRADE_FEED_SCHEMA}, event_id bigint"
    )
    dead_letter_table = AppendTable(
        spark, f"{base_dir}/keyless", schemas.TRADE_EVENTS_SCHEMA
    )
    publish_events(read_table(spark, data_dir, "trade_events"), feed, dead_letter_table)
    return feed.read().select(
        "event_id", "record_key", "record_value", "feed_partition"
    )


def decode_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every feed record into a typed trade event, flagging records with no event as rejected."""
    decoded = decode_records(read_table(spark, data_dir, "trade_feed"))
    return decoded.select("feed_partition", "feed_offset", *JSON_KEYS, "rejected")
