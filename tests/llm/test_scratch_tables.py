"""Test that iterative graph algorithms delete stale intermediate tables from shared storage."""

from basingrid.llm import warc
from basingrid.llm.components import connected_components
from basingrid.workspace import get_shared_folder
from tests.llm.test_warc import write_archive_files, record
from tests.test_workspace import list_stored_passes


def test_graph_contraction_retains_one_edge_table(spark):
    existing_tables = list_stored_passes(spark)
    edges_df = spark.range(0, 12, numPartitions=1).selectExpr("id as a", "id + 1 as b")
    roots_df = connected_components(edges_df, task_links=4)
    retained_paths = (
        f"{get_shared_folder(spark)}/{name}"
        for name in list_stored_passes(spark) - existing_tables
    )
    assert [spark.read.parquet(path).columns for path in retained_paths].count(
        ["a", "b"]
    ) == 1
    assert [group["count"] for group in roots_df.groupBy("root").count().collect()] == [
        13
    ]


def test_pointer_jumping_retains_only_final_position_and_jump_tables(spark, tmp_path):
    existing_tables = list_stored_passes(spark)
    records = warc.read_warc(
        spark, write_archive_files(tmp_path, pages=record(b"page") * 6), split_bytes=60
    )
    assert (
        len(list_stored_passes(spark) - existing_tables) == 2 and records.count() == 6
    )
