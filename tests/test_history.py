"""Versions of actors over successive extracts, from rows written out by hand."""

from datetime import datetime

from quayside.plans.extracts import actor_versions
from quayside.plans.loading import provision_report
from quayside.warehouse import Warehouse


def test_versions_follow_accepted_batches_only(spark):
    day = [datetime(2007, 1, d) for d in range(32)[1:]]
    names = {  # batch: (day of extraction, names by actor id)
        10: (day[0], {1: "Ann", 2: "Bob"}),
        12: (day[1], {1: "Ann", 2: "Bob "}),
        11: (day[2], {1: "Eve", 2: None}),  # rejected: a missing first name
        13: (day[3], {1: "Ann"}),
        14: (day[4], {1: "Ann", 2: "Bob "})}
    rows = [(batch, at, str(actor), name, "Day", None) for batch, (at, actors) in names.items() for actor, name in actors.items()]
    lines = spark.createDataFrame(rows, "batch_id int, extracted_at timestamp_ntz, actor_id string, first_name string, "
                                        "last_name string, last_update string")
    found = {(r.actor_id, r.version): (r.first_name, r.valid_from, r.valid_to) for r in actor_versions(lines).collect()}
    assert found == {(1, 1): ("Ann", day[0], None), (2, 1): ("Bob", day[0], day[1]),
                     (2, 2): ("Bob ", day[1], day[3]), (2, 3): ("Bob ", day[4], None)}


def test_provisioning_again_creates_nothing(spark):
    warehouse = Warehouse.fresh(spark, "test-provision")
    first, second = provision_report(warehouse).collect(), provision_report(warehouse).collect()
    assert len(first) == 7 and all(r.created and r.rows == 0 for r in first)
    assert not any(r.created for r in second)
    assert first[0].column_types == ["actor_id int", "first_name string", "last_name string", "last_update timestamp_ntz"]
