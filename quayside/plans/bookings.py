"""Booking enrichment: bookings joined to clients and hotels, dates and currency cleaned.

Plan shape: the hotel lookup does not grow with the data and is broadcast by size;
the client lookup grows, so Spark chooses (adaptive execution broadcasts it when it
is small, otherwise a shuffled join whose skewed partitions — one travel agency holds
a large share of bookings — are split). The hotel address is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.booking import convert_currency, normalize_dates, parse_date_text
from quayside.operators.joins import lookup_join, unmatched_flags
from quayside.plans.common import table
from quayside.sources.csv import inferred_types, read_csv_inferred, write_csv
from quayside.session import run_id
from quayside.spec import BOOKING_RECORD
from quayside.warehouse import Warehouse

BOOKING_COLUMNS = ["client_id", "booking_date", "room_type", "hotel_id", "booking_cost", "currency"]


def standardize(booking: DataFrame, date_column: str = "booking_date") -> DataFrame:
    """Each booking on its own: date text parsed to a date (junk fails the job), EUR
    costs converted to GBP."""
    dated = booking.withColumn(date_column, normalize_dates(F.col(date_column), date_column))
    return convert_currency(dated)


def enrich(booking: DataFrame, client: DataFrame, hotel: DataFrame,
           null_keys_match: bool = False) -> DataFrame:
    """Inner-join bookings to clients and then hotels, rename the clashing names, drop
    the hotel address, parse dates and convert currency."""
    clients = client.select("client_id", "age", F.col("name").alias("client_name"),
                            F.col("type").alias("client_type"))
    hotels = hotel.select("hotel_id", F.col("name").alias("hotel_name"))
    with_client = lookup_join(booking.select(*BOOKING_COLUMNS), clients, ["client_id"], null_keys_match)
    with_hotel = lookup_join(with_client, hotels, ["hotel_id"], null_keys_match)
    return standardize(with_hotel).select(*BOOKING_RECORD.columns)


def load_booking_record(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    """Replace table ``booking_record`` with the frame's rows and schema, then write the
    processed CSV (header, no index) from the stored rows."""
    record = warehouse.publish("stage.booking_record", enriched, replace_schema=True)
    warehouse.publish_csv("extract.booking_record", record)
    return record


def _enrichment(spark: SparkSession, source_dir: str, null_keys_match: bool, label: str) -> DataFrame:
    warehouse = Warehouse.fresh(spark, label)
    enriched = enrich(table(spark, source_dir, "booking"), table(spark, source_dir, "client"),
                      table(spark, source_dir, "hotel"), null_keys_match)
    return load_booking_record(warehouse, enriched)


def booking_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrichment job: null keys match nothing."""
    return _enrichment(spark, source_dir, False, "booking-enrichment")


def booking_enrichment_null_keys_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrichment job where null keys match each other, as in-memory frames join."""
    return _enrichment(spark, source_dir, True, "booking-enrichment-null-keys")


def booking_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking standardised before any join."""
    return standardize(table(spark, source_dir, "booking").select(*BOOKING_COLUMNS))


def orphans(booking: DataFrame, client: DataFrame, hotel: DataFrame) -> DataFrame:
    """Bookings the enrichment's inner joins drop, with reason 'client', 'hotel' or 'both'."""
    flagged = unmatched_flags(unmatched_flags(booking.select(*BOOKING_COLUMNS), client, ["client_id"],
                                              "no_client"), hotel, ["hotel_id"], "no_hotel")
    reason = (F.when(F.col("no_client") & F.col("no_hotel"), F.lit("both"))
              .when(F.col("no_client"), F.lit("client")).when(F.col("no_hotel"), F.lit("hotel")))
    return flagged.where(F.col("no_client") | F.col("no_hotel")).select(*BOOKING_COLUMNS, reason.alias("reason"))


def booking_enrichment_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings without a client, a hotel, or both."""
    return orphans(table(spark, source_dir, "booking"), table(spark, source_dir, "client"),
                   table(spark, source_dir, "hotel"))


def client_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client ids on two or more rows, with how many rows and how many distinct rows.

    Two grouped aggregations (by whole row, then by id), both partially aggregated on
    the map side, so a heavily repeated id never gathers its rows in one task."""
    client = table(spark, source_dir, "client")
    per_row = client.groupBy(*client.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("client_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def constraint_report(enriched: DataFrame, columns=BOOKING_RECORD.not_null) -> DataFrame:
    """Nulls in each declared NOT NULL column of the booking record: always one row per
    column (one aggregation pass, then unpivoted)."""
    counts = enriched.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows") \
        .select("column_name", F.col("null_rows").cast("bigint"))


def booking_record_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The NOT NULL report on the enriched booking record."""
    return constraint_report(enrich(table(spark, source_dir, "booking"), table(spark, source_dir, "client"),
                                    table(spark, source_dir, "hotel")))


def export_with_count(record: DataFrame, condition: str, path: str) -> tuple[int, int]:
    """Write rows matching ``condition`` as headed CSV; return (all rows, exported rows).

    Both counts are observed during the single write, so the table is scanned once."""
    source_seen, exported_seen = Observation("source_rows"), Observation("exported_rows")
    exported = (record.observe(source_seen, F.count(F.lit(1)).alias("n"))
                .where(condition)
                .observe(exported_seen, F.count(F.lit(1)).alias("n")))
    write_csv(exported, path, mode="errorifexists")
    return int(source_seen.get["n"]), int(exported_seen.get["n"])


def booking_record_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export booking records of clients above id 5; report the full and exported counts."""
    warehouse = Warehouse.fresh(spark, "booking-record-export")
    enriched = enrich(table(spark, source_dir, "booking"), table(spark, source_dir, "client"),
                      table(spark, source_dir, "hotel"))
    record = warehouse.publish("stage.booking_record", enriched, replace_schema=True)
    source_rows, exported_rows = export_with_count(record, "client_id > 5",
                                                   warehouse.path("processed", run_id("booking_record_export")))
    return spark.createDataFrame([(source_rows, exported_rows)], "source_rows bigint, exported_rows bigint")


def booking_csv_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking feed through headed CSV and back, with inferred types. Text stays text,
    dates and digits included."""
    warehouse = Warehouse.fresh(spark, "booking-csv-inferred")
    location = warehouse.path("processed", "booking")
    feed = table(spark, source_dir, "booking").select(*BOOKING_COLUMNS)
    write_csv(feed, location, mode="errorifexists")
    reread = read_csv_inferred(spark, location, overrides=inferred_types(feed.schema))
    return reread.select(*BOOKING_COLUMNS)


def booking_revenue_by_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, clients and revenue of the enriched bookings per hotel, month and currency."""
    record = enrich(table(spark, source_dir, "booking"), table(spark, source_dir, "client"),
                    table(spark, source_dir, "hotel"))
    return (record.groupBy("hotel_id", F.date_format("booking_date", "yyyy-MM").alias("month"), "currency")
            .agg(F.first("hotel_name").alias("hotel_name"), F.count("*").alias("bookings"),
                 F.countDistinct("client_id").alias("clients"), F.sum("booking_cost").alias("revenue")))


def date_order(booking: DataFrame, writer: str = "hotel_id", text: str = "booking_date") -> DataFrame:
    """What the slashed dates of each writer tell about their order: 13/05/2007 can only put
    the day first, 05/13/2007 only the month; 04/05/2007 leaves it open.

    The evidence is counts, so writers with very many rows are summed up before the shuffle,
    and reports of several feeds can be added."""
    slashed = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    read = booking.select(writer, text, parse_date_text(F.col(text), [(slashed, 3, 1, 2)]).alias("_month_first"),
                          parse_date_text(F.col(text), [(slashed, 3, 2, 1)]).alias("_day_first"))
    month, day = F.col("_month_first"), F.col("_day_first")
    order = (F.when((F.col("month_first") > 0) & (F.col("day_first") > 0), "mixed").when(F.col("month_first") > 0, "month")
             .when(F.col("day_first") > 0, "day").when(F.col("either_way") > 0, "open"))
    return read.groupBy(writer).agg(
        F.count_if(month.isNotNull() & day.isNull()).alias("month_first"), F.count_if(day.isNotNull() & month.isNull()).alias("day_first"),
        F.count_if(month != day).alias("either_way"),
        F.count_if(F.col(text).isNotNull() & day.isNull() & parse_date_text(F.col(text)).isNull()).alias("unreadable")).select(
        writer, "month_first", "day_first", "either_way", order.alias("date_order"), "unreadable")


def booking_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each hotel writes the month or the day first in its slashed booking dates."""
    return date_order(table(spark, source_dir, "booking"))


def shared_clients(guests: DataFrame) -> DataFrame:
    """Pairs of hotels with clients in common, from (client_id, hotel_id) rows.

    Clients with the same set of hotels are counted together first. Pairs are then made once
    per set and added up before the shuffle, so what is sent follows the pairs of hotels,
    not the clients."""
    sets = (guests.groupBy("client_id").agg(F.array_sort(F.collect_set("hotel_id")).alias("hotels"))
            .groupBy("hotels").agg(F.count("*").alias("clients")))
    firsts = sets.select("hotels", "clients", F.explode("hotels").alias("hotel_a"))
    pairs = (firsts.select("clients", "hotel_a", F.explode(F.filter("hotels", lambda h: h >= F.col("hotel_a"))).alias("hotel_b"))
             .groupBy("hotel_a", "hotel_b").agg(F.sum("clients").alias("clients_both")))
    size = pairs.where("hotel_a = hotel_b")  # a hotel with itself: all of its clients
    sizes = [size.select(F.col("hotel_a").alias(f"hotel_{s}"), F.col("clients_both").alias(f"clients_{s}")) for s in "ab"]
    either = F.col("clients_a") + F.col("clients_b") - F.col("clients_both")
    return (pairs.where("hotel_a < hotel_b").join(sizes[0], "hotel_a").join(sizes[1], "hotel_b")
            .select("hotel_a", "hotel_b", "clients_a", "clients_b", "clients_both", (F.col("clients_both") / either).alias("similarity")))


def hotel_shared_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels booked by the same clients, as far as their bookings enter the booking record."""
    guests = table(spark, source_dir, "booking").select("client_id", "hotel_id").distinct()
    for name in ("client", "hotel"):
        guests = guests.join(table(spark, source_dir, name).select(f"{name}_id"), f"{name}_id", "left_semi")
    return shared_clients(guests)
