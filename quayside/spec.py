"""Table specifications: typed columns, keys, required columns and length limits.

Plain Parquet tables enforce none of these, so a :class:`TableSpec` carries them and
the checks in :mod:`quayside.operators.checks` apply them on every load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: name, flat schema in column order, key, NOT NULL columns, lengths."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        """Non-key columns in table order: the order in which merges compare them."""
        return [c for c in self.columns if c not in self.keys]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def text_schema(self) -> T.StructType:
        """The same columns, all as text: how an extract file holds them."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


ACTOR = TableSpec(
    name="actor",
    schema=T.StructType([
        T.StructField("actor_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("last_update", T.TimestampNTZType()),
    ]),
    keys=("actor_id",),
    not_null=("actor_id", "first_name", "last_name"),
    max_lengths={"first_name": 45, "last_name": 45},
)

PAYMENT = TableSpec(
    name="payment",
    schema=T.StructType([
        T.StructField("payment_id", T.IntegerType()),
        T.StructField("customer_id", T.ShortType()),
        T.StructField("staff_id", T.ShortType()),
        T.StructField("rental_id", T.IntegerType()),
        T.StructField("amount", T.DecimalType(5, 2)),
        T.StructField("payment_date", T.TimestampNTZType()),
    ]),
    keys=("payment_id",),
    not_null=("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"),
)

BOOKING_RECORD = TableSpec(
    name="booking_record",
    schema=T.StructType([
        T.StructField("client_id", T.LongType()),
        T.StructField("booking_date", T.DateType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("booking_cost", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("client_type", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
    ]),
    keys=(),
    not_null=("client_id", "booking_date", "room_type", "hotel_id"),
)
