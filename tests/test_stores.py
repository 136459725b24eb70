"""The store dimension: bad lines are set aside, the last line of a store counts."""

from __future__ import annotations

import datetime as dt

from tessera.plans import stores
from tests.conftest import dataset

HEADER = ",".join(stores.STORE_FIELDS)


def _store(own_id, name="Shop", opened="1/9/1980", sqft="100", region="1"):
    return f"{own_id},{region},Kiosk,{name},1 Elm St,Town,State,Land,555,{opened},,{sqft},\r"


def test_good_bad_and_repeated_lines(spark, tmp_path):
    """All lines are made up for the test."""
    lines = [
        _store(1), HEADER + "\r", _store(1, name='"The ""Old"", Mill"'), _store(2, region="9"), _store(3, opened="2/30/1980"),
        _store("", name="no id"), _store(4, sqft="1.5"), _store(5) + ",more", "6,1", "", _store(7, sqft="", opened=""),
    ]
    rows = [("stores", i, x) for i, x in enumerate(lines)]
    rows += [("regions", 0, ",".join(stores.REGION_FIELDS)), ("regions", 1, "1,North District,North"), ("regions", 2, "x,bad,bad")]
    table, quarantine = str(tmp_path / "stores"), str(tmp_path / "bad")
    found = stores.load_stores(spark.createDataFrame(rows, "file string, line_no long, line string"), table, quarantine)
    got = {r.store_id: r for r in found.collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[1].store_name == 'The "Old", Mill' and got[1].first_opened_date == dt.date(1980, 1, 9)
    assert (got[1].sales_region, got[2].sales_region) == ("North", None)
    assert got[7].total_sqft is None and got[7].first_opened_date is None and got[1].last_remodel_date is None
    bad = {(r.file, r.line_no) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {("stores", i) for i in (4, 5, 6, 7, 8, 9)} | {("regions", 2)}


def test_whole_table_has_each_store_once(spark):
    found = stores.store_dimension_load(spark, dataset("odd"))
    assert found.count() == found.select("store_id").distinct().count() > 0
    assert found.where("sales_region is not null").count() > 0
