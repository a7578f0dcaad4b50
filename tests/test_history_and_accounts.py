"""Customer history, region at sale, line accounts and the database, against plain row-by-row models."""

import os

import pytest
from tallyhouse.plans import database, history, loads
from tallyhouse.sources.landing import Landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_database_has_typed_filled_tables_once(spark, folder):
    name = f"test_{os.path.basename(folder).replace('.', '_')}"
    tables = database.create_warehouse(spark, folder, name)
    described = database.describe(spark, name, tables).collect()
    assert len(described) == 28
    assert ("fact_sale", 5, "timestamp", "timestamp_ntz") in [tuple(r)[:4] for r in described]
    counts = {r.table_name: r.row_count for r in described}
    assert counts == {t: Landing(spark, folder).table(t).count() for t in tables}
    with pytest.raises(ValueError, match="already has"):
        database.create_warehouse(spark, folder, name)
