"""CSV in the source dialect: lossless round trips and by-position, checked loads."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from quayside.plans.loading import checked_rows
from quayside.sources.csv import read_csv_by_position, read_csv_inferred, read_csv_text, write_csv
from quayside.spec import ACTOR
from quayside.warehouse import LoadRejected

SCHEMA = T.StructType([T.StructField("actor_id", T.IntegerType()), T.StructField("first_name", T.StringType()),
                       T.StructField("last_name", T.StringType()), T.StructField("last_update", T.TimestampNTZType())])
# Made-up names for the test, with the characters the dialect must keep.
ROWS = [
    (1, "Ann", None, dt.datetime(2007, 3, 1)),
    (2, "", "O'Hara", dt.datetime(2007, 3, 1, 0, 0, 0, 120000)),
    (3, ' a "q", b\\ ', "two\nlines", None),
    (4, "Łnrovel  ", "  Ñibri", dt.datetime(2007, 3, 1, 1, 2, 3, 123456)),
]


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_round_trip_is_lossless(spark):
    path = os.path.join(scratch(), "actor")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), path)
    assert sorted(read_csv_by_position(spark, path, SCHEMA).collect()) == sorted(spark.createDataFrame(ROWS, SCHEMA).collect())


def write_text(name, text):
    folder = scratch()
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_header_is_skipped_not_matched(spark):
    folder = write_text("a.csv", "last_name,first_name,actor_id,last_update\n5,Ann,Lee,2007-03-01 00:00:00\n")
    row = read_csv_by_position(spark, folder, SCHEMA).first()
    assert (row.actor_id, row.first_name, row.last_name) == (5, "Ann", "Lee")


@pytest.mark.parametrize("text,rows", [("actor_id,first_name,last_name,last_update\n", 0), ("", 0)])
def test_header_only_or_empty_file_has_no_rows(spark, text, rows):
    folder = write_text("a.csv", text)
    assert read_csv_by_position(spark, folder, SCHEMA).count() == rows


def test_timestamp_fractions(spark):
    folder = write_text("a.csv", "h1,h2,h3,h4\n1,a,b,2007-03-01 10:00:00\n2,a,b,2007-03-01 10:00:00.12\n"
                                 "3,a,b,2007-03-01 10:00:00.123456\n")
    got = sorted(r.last_update for r in read_csv_by_position(spark, folder, SCHEMA).collect())
    assert got == [dt.datetime(2007, 3, 1, 10), dt.datetime(2007, 3, 1, 10, 0, 0, 120000),
                   dt.datetime(2007, 3, 1, 10, 0, 0, 123456)]


@pytest.mark.parametrize("line", ["1,a,b,2007-03-01 10:00:00,extra", "1,a"])
def test_wrong_field_count_rejects_the_load(spark, line):
    folder = write_text("a.csv", "h1,h2,h3,h4\n" + line + "\n")
    with pytest.raises(LoadRejected):
        checked_rows(read_csv_text(spark, folder, ACTOR.columns), ACTOR, "landing.actor").collect()


def test_bad_rows_reject_the_load(spark):
    folder = write_text("a.csv", "h1,h2,h3,h4\n1,a,b,\n1,c,d,\n")
    with pytest.raises(LoadRejected):
        checked_rows(read_csv_text(spark, folder, ACTOR.columns), ACTOR, "landing.actor")


def test_inferred_read_widens_and_keeps_text(spark):
    df = spark.createDataFrame([(1, "2007-03-05", 2.5, "EUR ", dt.datetime(2007, 5, 1, 0, 0, 0, 5)),
                                (None, "03/05/2007", None, "", None)],
                               "client_id int, booking_date string, cost double, currency string, ts timestamp_ntz")
    path = os.path.join(scratch(), "b")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "string", "double", "string",
                                                                      "timestamp_ntz"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_one_column_frame_with_nulls_is_refused(spark):
    with pytest.raises(ValueError):
        write_csv(spark.createDataFrame([(None,), ("a",)], "x string"), os.path.join(scratch(), "one"))
