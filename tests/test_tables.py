"""Any table reaches the stage row for row, or not at all."""

from collections import Counter

import pytest

from quayside.plans import tables
from quayside.plans.common import table
from quayside.spec import TableSpec
from quayside.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stage_tables_equal_their_sources(spark, folder, request):
    folder = request.getfixturevalue(folder)
    warehouse = Warehouse.fresh(spark, "tables")
    for name, keys in tables.BUSINESS_TABLES.items():
        source = table(spark, folder, name)
        rows = Counter(map(str, source.collect()))
        ids = [r[0] for r in source.select(*keys).collect()] if keys else []
        accepted = tables.take_table(warehouse, source, TableSpec(name, source.schema, keys))
        assert accepted == (None not in ids and len(ids) == len(set(ids)))
        assert warehouse.table(f"stage.{name}").dtypes == source.dtypes
        for zone in ("landing", "stage"):
            assert Counter(map(str, warehouse.table(f"{zone}.{name}").collect())) == (rows if accepted else Counter()), name


def test_awkward_text_survives_and_a_rejected_load_keeps_what_was_there(spark):
    warehouse = Warehouse.fresh(spark, "tables-awkward")
    texts = [None, "", " ", '"', '""', "a\nb", "a\r\nb", "\r", "\\", '\\"', ",", "'", "ż\U0001f600", "null", " x ", "#"]
    source = spark.createDataFrame([(n, t, 0.1 * n, t) for n, t in enumerate(texts)], "id long, a string, b double, c string")
    spec = TableSpec("awkward", source.schema, ("id",))
    report = tables.take_tables(warehouse, [(source, spec)]).collect()
    assert sorted(map(str, warehouse.table("stage.awkward").collect())) == sorted(map(str, source.collect()))
    length = sum(len(t or "") for t in texts)
    assert [tuple(r) for r in report] == [("awkward", "id", True, 16, 0, None), ("awkward", "a", True, 16, 1, length),
                                          ("awkward", "b", True, 16, 0, None), ("awkward", "c", True, 16, 1, length)]
    assert not tables.take_table(warehouse, source.union(source.where("id = 3")), spec)
    assert warehouse.count("stage.awkward") == warehouse.count("landing.awkward") == 16
