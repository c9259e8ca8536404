import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starweave.sources.archive import archive_files, restore_files
from starweave.sources.delimited import MalformedLineError, read_ratings
from starweave.sources.exports import (
    PREDICTIONS_SCHEMA,
    read_pairs,
    read_predictions,
    write_pairs,
    write_predictions,
)
from starweave.sources.folders import CommittableFolder
from starweave.sources.tables import ARCHIVED_LINES_SCHEMA
from starweave.workspace import materialize, scratch_scope, get_shared_dir
from tests.datasets import EDGE_CASE_IDS, PLAIN_TEXT_IDS
from tests.support import create_dataframe, collect_sorted_rows, read_output_lines

PAIRS_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"
KEY_VALUE_SCHEMA = "name string, value int"


def test_read_ratings_ignores_headers_blank_lines_and_extra_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'user_id,business_id,stars\r\nu1,b1,4\r\n\r\nuser_id, business_id, stars\n"u2", b1,+4.5e0 ,x'
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("é,b2,.5\n".encode()))
    assert collect_sorted_rows(read_ratings(spark, str(tmp_path), strict=True)) == [
        ('"u2"', " b1", 4.5),
        ("u1", "b1", 4.0),
        ("é", "b2", 0.5),
    ]


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    # Synthetic malformed lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        "u1,b1": "short",
        ",b1,4": "empty_id",
        "u1,b1,4.0f": "bad_number",
        "u1,b1,1e999": "bad_number",
    }
    source_path = tmp_path / "ratings.csv"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text("\n".join(["u1,b1,3", *malformed_lines]))
    assert collect_sorted_rows(
        read_ratings(spark, str(source_path), quarantine_path)
    ) == [("u1", "b1", 3.0)]
    assert set(collect_sorted_rows(spark.read.parquet(quarantine_path))) == {
        (f"file:{source_path}", *entry) for entry in malformed_lines.items()
    }
    with pytest.raises(MalformedLineError, match="ratings.csv"):
        read_ratings(spark, str(source_path), strict=True)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    for file_name, line_count in (("long.csv", 150), ("short.csv", 3)):
        (tmp_path / file_name).write_text("\n".join(map(str, range(1, line_count + 1))))
    lines = archive_files(session, str(tmp_path)).collect()
    assert len(lines) == 153 and all(row.line_no == int(row.line) for row in lines)


@pytest.mark.parametrize(
    ("spaced", "header"),
    [
        (False, "user_id,business_id,prediction"),
        (True, "user_id, business_id, prediction"),
    ],
)
def test_predictions_round_trip_exactly_and_overwrite_previous_output(
    spark, tmp_path, spaced, header
):
    rows = [
        (user_id, business_id, 1 / (i + 3) ** 9)
        for i, (user_id, business_id) in enumerate(
            zip(EDGE_CASE_IDS, EDGE_CASE_IDS[::-1])
        )
    ]
    for batch in ([("earlier", "run", 1.0)], rows):
        write_predictions(
            create_dataframe(spark, batch, PREDICTIONS_SCHEMA).repartition(2),
            str(tmp_path),
            spaced,
        )
    assert read_output_lines(tmp_path)[0] == header
    assert collect_sorted_rows(
        read_predictions(spark, str(tmp_path), spaced)
    ) == collect_sorted_rows(rows)


def test_pairs_are_written_sorted_and_unquoted(spark, tmp_path):
    rows = sorted(
        (left_id, right_id, 2 / 3)
        for left_id in PLAIN_TEXT_IDS
        for right_id in PLAIN_TEXT_IDS
        if left_id < right_id
    )
    write_pairs(create_dataframe(spark, rows[::-1], PAIRS_SCHEMA), str(tmp_path))
    assert read_output_lines(tmp_path) == [
        "business_id_1, business_id_2, similarity",
        *[
            f"{left_id},{right_id},{similarity}"
            for left_id, right_id, similarity in rows
        ],
    ]
    assert collect_sorted_rows(
        read_pairs(spark, str(tmp_path), strict=True)
    ) == collect_sorted_rows(rows)


def test_write_pairs_rejects_id_containing_comma(spark, tmp_path):
    with pytest.raises(PySparkException, match="cannot hold the id: a,b"):
        write_pairs(
            create_dataframe(spark, [("a,b", "c", 1.0)], PAIRS_SCHEMA), str(tmp_path)
        )


def test_quarantine_records_original_names_of_restored_files(spark, tmp_path):
    original_names = ["train_00000.csv", "a b+c%20/é*=.csv"]
    restore_files(
        create_dataframe(
            spark,
            [(name, 1, "short") for name in original_names],
            ARCHIVED_LINES_SCHEMA,
        ),
        f"{tmp_path}/files",
    )
    read_ratings(spark, f"{tmp_path}/files", f"{tmp_path}/quarantine")
    assert {
        row.file_name for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    } == set(original_names)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and outer_df.count() == 3


def test_existing_folder_cannot_be_created_or_removed_as_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        CommittableFolder(spark, str(tmp_path)).create_temporary()
    with pytest.raises(PermissionError):
        CommittableFolder(spark, str(tmp_path)).remove_temporary()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
