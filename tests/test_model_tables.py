"""Tests for wide model tables whose columns are discovered at runtime."""

from datetime import UTC

from tagstream.plans.snapshots import discovered_column_snapshots
from tagstream.plans.snapshots_sql import DISCOVERED_COLUMNS
from tagstream.sources.model_tables import ModelTables
from tagstream.sources.workspace import unique_name
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plant import NOON, minutes


def test_model_tables_contain_all_averages(spark, odd_plant):
    summary_df = discovered_column_snapshots(spark, odd_plant)
    assert_matches_sql(
        summary_df.drop("column_name", "position"), DISCOVERED_COLUMNS, odd_plant
    )


def test_append_evolves_schema_for_new_tags_and_is_idempotent(spark, tmp_path):
    tables = ModelTables(spark, str(tmp_path))
    table_name = unique_name("model")

    def append_features(*features):
        noon = NOON.replace(tzinfo=UTC)
        rows = [
            (model_id, noon + minutes(offset), *rest)
            for model_id, offset, *rest in features
        ]
        schema = "model_id long, datetimeval timestamp, tagname string, feature double"
        df = spark.createDataFrame(rows, schema)
        tables.append(df.drop("model_id"), df.select("model_id", "tagname"))

    first_batch = [(1, 0, "Z.PV", 1.0), (2, 0, "datetimeval", 5.0)]
    append_features(*first_batch)
    assert tables.register(1, table_name).read().columns == ["datetimeval", "z_pv"]

    append_features(*first_batch, (1, 1, "A.PV", 2.0), (1, 1, "Z_pv", 3.0))
    wide_df = tables.register(1, table_name).read()
    assert wide_df.columns[:3] == ["datetimeval", "z_pv", "a_pv"]
    assert wide_df.columns[3].startswith("z_pv_")
    assert_same_rows(
        wide_df, [(NOON, 1.0, None, None), (NOON + minutes(1), None, 2.0, 3.0)]
    )
    assert_same_rows(tables.read(2), [(NOON, 5.0)])
