"""Test lake layout, tenant isolation and snapshots."""

from datetime import date

import pytest
from tallylake.sources.lake import BRONZE, SILVER, Lake
from tests.helpers import table

MONDAY = date(2026, 6, 1)
TUESDAY = date(2026, 6, 2)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), ["acme", "acme2"])


def list_data_folders(root):
    return sorted(
        {str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")}
    )


@pytest.mark.parametrize("name", ["../acme2", "a/b", "..", ""])
def test_unsafe_path_segments_are_rejected_without_blocking_other_tenants(
    spark, lake, name
):
    processed_tenants = []
    with pytest.raises(ValueError):
        Lake(spark, lake.root, [name, "acme"]).each(
            lambda tenant: processed_tenants.append(tenant.name)
        )
    assert processed_tenants == ["acme"]
    with pytest.raises(ValueError):
        lake.tenant("acme").table(BRONZE, "inventory", name)


def test_unknown_tenants_and_layers_are_rejected(lake):
    with pytest.raises(ValueError, match="Unknown tenant"):
        lake.tenant("ACME")
    with pytest.raises(ValueError, match="Unknown layer"):
        lake.tenant("acme").scan("platinum", "inventory")
    with pytest.raises(ValueError, match="cannot name"):
        lake.tenant("acme").scan(BRONZE, "inventory", "../../acme2/erp")


def test_reading_incomplete_snapshot_raises(spark, lake):
    silver_table = lake.tenant("acme").table(SILVER, "inventory")
    failing_df = spark.range(1).selectExpr(
        "'north' AS _region", "CAST(raise_error('made to fail') AS string) AS _country"
    )
    with pytest.raises(Exception, match="made to fail"):
        silver_table.replace(failing_df, MONDAY)
    with pytest.raises(RuntimeError, match="not complete"):
        silver_table.read_snapshot(MONDAY)
