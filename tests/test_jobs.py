"""Tests for batch job outputs and rerun behavior."""

import json
from datetime import timedelta

import pytest

from starweave import cli
from starweave.jobs import model_refresh
from starweave.jobs.dictionaries import AppendOnlyDictionary
from starweave.jobs.ingest import RatingStore, build_rating_table
from starweave.jobs.similar_pairs import run_pairs_audit
from starweave.models.als import fit_als
from starweave.models.factors import AlsSettings
from starweave.sources.delimited import read_ratings
from starweave.sources.exports import read_predictions
from starweave.sources.tables import RATING_EVENTS_SCHEMA
from tests.datasets import (
    PLAIN_TEXT_IDS,
    START_TIME,
    TINY_EXPECTED,
    TINY_TEST,
    TINY_TRAIN,
    names,
    make_skewed_ratings,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    read_output_lines,
)

OLD_RATINGS = {
    row[:2]: row[2]
    for row in [
        *make_skewed_ratings(31, names("u", 12), names("b", 14), 4),
        ("u0", "closing", 2.0),
    ]
}
NEW_RATINGS = {
    pair: stars
    for i, (pair, stars) in enumerate(OLD_RATINGS.items())
    if i % 6 and pair[1] != "closing"
}
NEW_RATINGS |= {
    row[:2]: row[2]
    for row in make_skewed_ratings(32, names("u", 14), names("b", 16), 1)[:16]
}


def make_event(
    event_id: int, user: str, business: str, kind: str, stars: float | None, hour: int
) -> tuple:
    return (
        event_id,
        user,
        business,
        kind,
        stars,
        START_TIME + timedelta(hours=hour),
        START_TIME,
    )


def metrics(output_dir) -> dict:
    return json.loads(*read_output_lines(output_dir / "metrics"))


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner that resolves uppercase arguments (TRAIN, TEST, OUT) to paths in a temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    for name, rows in (("TRAIN", TINY_TRAIN), ("TEST", TINY_TEST)):
        (tmp_path / name).write_text(
            "user_id,business_id,stars\n"
            + "".join(f"{u},{b},{stars}\n" for u, b, stars in rows)
        )
    return lambda command_line: cli.main(
        [str(tmp_path / arg) if arg.isupper() else arg for arg in command_line.split()]
    )


def test_split_writes_each_pair_once_without_cold_start_test_ids(
    spark, tmp_path, command
):
    rows = [
        (user, business, 1 / 3)
        for user in PLAIN_TEXT_IDS
        for business in PLAIN_TEXT_IDS[:10]
    ]
    rows += [("loner", business, 1e-7) for business in names("rare", 5)]
    (tmp_path / "ALL").write_text(
        "".join(f"{user},{business},{stars}\n" for user, business, stars in rows),
        "utf-8",
    )
    assert command("split TRAIN OUT") == command("split ALL OUT --strict") == 0
    train, test = (
        collect_sorted_rows(read_ratings(spark, f"{tmp_path}/OUT/{split}", strict=True))
        for split in ("train", "test")
    )
    assert collect_sorted_rows(train + test) == collect_sorted_rows(rows)
    assert sorted(user for user, _, _ in test) == sorted(PLAIN_TEXT_IDS * 2)
    assert (
        read_output_lines(tmp_path / "OUT" / "test")[0] == "user_id,business_id,stars"
    )


def test_rerun_overwrites_entire_output(spark, tmp_path, command, capsys):
    output_dir = tmp_path / "OUT"
    for job, column, expected_rmse in (
        ("user-based", 3, 2.823508),
        ("item-based", 4, 2.1414),
    ):
        assert command(f"{job} TRAIN TEST OUT --strict") == 0
        assert_same_rows(
            read_predictions(spark, f"{output_dir}/predictions"),
            [(*row[:2], row[column]) for row in TINY_EXPECTED],
            1e-6,
        )
        assert metrics(output_dir) == pytest.approx(
            {"n": 7, "mse": expected_rmse**2, "rmse": expected_rmse}
        )
        assert (
            capsys.readouterr().out
            == f"RMSE {metrics(output_dir)['rmse']} over 7 test ratings\n"
        )
        (output_dir / "predictions" / "part-left-by-a-stopped-run.csv").write_text(
            "header\nu,b,1.0\n"
        )


def test_als_job_drops_cold_start_pairs(tmp_path, command):
    assert command("als TRAIN TEST OUT --iterations 2") == 0
    lines = read_output_lines(tmp_path / "OUT" / "predictions")
    assert lines[0] == "user_id, business_id, prediction"
    assert {line[:5] for line in lines if line != lines[0]} == {
        "u1,b4",
        "u3,b3",
        "u4,b1",
        "u5,b1",
        "u1,b1",
    }
    assert metrics(tmp_path / "OUT")["n"] == 5


def test_similar_pairs_job_applies_threshold(tmp_path, command):
    assert command("similar-pairs TRAIN OUT --threshold 0.6") == 0
    assert read_output_lines(tmp_path / "OUT" / "pairs")[1:] == [
        "b1,b2,1.0",
        f"b1,b3,{2 / 3}",
        f"b2,b3,{2 / 3}",
    ]


def test_malformed_line_fails_validation_and_strict_run(tmp_path, command, capsys):
    # The second line is deliberately malformed.
    (tmp_path / "TEST").write_text("u1,b1,4\nu1,b2,five\n")
    assert (command("validate TRAIN"), command("validate TEST")) == (0, 1)
    assert "TEST:2:" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        command("item-based TRAIN TEST OUT --strict")
    assert (
        "five" in capsys.readouterr().err
        and not (tmp_path / "OUT" / "predictions").exists()
    )


def test_matrix_and_quarantine_account_for_every_row(spark, tmp_path):
    matrix = build_rating_table(
        create_dataframe(spark, [("u", "b", 2.0), ("u", "b", 4.0), ("u", None, 1.0)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(matrix) == [("u", "b", 3.0, 2)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        ("u", None, 1.0, "null_business_id")
    ]


def test_audit_reports_precision_and_recall(spark, tmp_path):
    reported_pairs = create_dataframe(
        spark,
        [("b2", "b1", 0.1), ("b3", "b4", 0.9)],
        "business_id_1 string, business_id_2 string, similarity double",
    )
    run_pairs_audit(reported_pairs, create_dataframe(spark, TINY_TRAIN), str(tmp_path))
    assert metrics(tmp_path) == {
        "n_confirmed": 1,
        "n_wrong": 1,
        "n_missed": 4,
        "precision": 0.5,
        "recall": 0.2,
    }


def test_merge_is_idempotent_and_late_event_does_not_undo_delete(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    store.initialize(
        create_dataframe(
            spark, [("u", "kept", 1.0), ("u", "edited", 1.0), ("u", "deleted", 1.0)]
        )
    )
    first_batch = [
        make_event(1, "u", "edited", "rate", 2.0, 5),
        make_event(2, "u", "deleted", "delete", 5.0, 5),
        make_event(3, "u", "x", "flag", 1.0, 5),
    ]
    late_batch = [
        make_event(4, "u", "edited", "rate", 3.0, 4),
        make_event(5, "u", "deleted", "rate", 3.0, 4),
        make_event(6, "u", "new", "rate", 3.0, 4),
    ]
    for events in (first_batch, late_batch, first_batch):
        store.merge(create_dataframe(spark, events, RATING_EVENTS_SCHEMA))
    assert collect_sorted_rows(store.ratings()) == [
        ("u", "edited", 2.0, "updated", 1),
        ("u", "kept", 1.0, "kept", None),
        ("u", "new", 3.0, "inserted", 6),
    ]
    assert collect_sorted_rows(
        store.quarantine.read().select("event_id", "reason")
    ) == [(3, "unknown_kind")]


def test_extending_dictionary_preserves_existing_indices(spark, tmp_path):
    dictionary = AppendOnlyDictionary(spark, str(tmp_path))
    for rows in (
        [("m", "m", 1.0)],
        [("a", "m", 1.0), ("z", "m", 1.0)],
        [("a", "m", 1.0)],
    ):
        dictionary.extend(create_dataframe(spark, rows))
    assert collect_sorted_rows(dictionary.read()) == [
        ("business", "m", 0, 0),
        ("user", "a", 1, 1),
        ("user", "m", 0, 0),
        ("user", "z", 2, 1),
    ]


def test_interrupted_refresh_keeps_published_model_and_resumes(
    spark, tmp_path, monkeypatch
):
    events = create_dataframe(
        spark, [make_event(1, "u5", "b5", "rate", 3.0, 0)], RATING_EVENTS_SCHEMA
    )
    published = model_refresh.ModelPointer(spark, f"{tmp_path}/published")
    training_sizes = []

    def fail_first_fit_on_merged_ratings(ratings, settings):
        training_sizes.append(size := ratings.count())
        if size == 14 and training_sizes.count(14) == 1:
            raise InterruptedError
        return fit_als(ratings, settings)

    def refresh(tolerance: float) -> str:
        inputs = (
            create_dataframe(spark, TINY_TRAIN),
            events,
            create_dataframe(spark, TINY_TEST),
        )
        report = model_refresh.refresh_model(
            *inputs, str(tmp_path), AlsSettings(iterations=1), tolerance
        )
        return report.filter("is_published").first().version

    monkeypatch.setattr(model_refresh, "fit_als", fail_first_fit_on_merged_ratings)
    with pytest.raises(InterruptedError):
        refresh(1.05)
    assert published.load().factors.count() == 11
    assert (refresh(0.0), published.path()) == ("old", f"{tmp_path}/models/old")
    assert (refresh(1000.0), published.path()) == ("new", f"{tmp_path}/models/new")
    assert sorted(training_sizes) == [13, 14, 14]
