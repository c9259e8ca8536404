import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starweave.llm import joins, line_dedup
from starweave.llm.line_dedup import LineIndex, remove_common_lines
from starweave.llm.sorted_runs import COUNTS_SCHEMA, SortedRuns
from starweave.sources.folders import CommittableFolder
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> bytes:
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    counts = Counter(
        key
        for _, text in rows
        for key in set(map(normalize_line, (text or "").split("\n")))
        if key
    )
    report = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if counts[normalize_line(line)] < min_documents
        ]
        report.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return report


@pytest.mark.parametrize(
    ("parts", "hot_keys", "broadcast_lines"),
    [(1, 20_000, 0), (3, 40, 0), (2, 40, 1000)],
)
def test_random_and_edge_case_rows_match_reference(
    spark, monkeypatch, capsys, parts, hot_keys, broadcast_lines
):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    monkeypatch.setattr(line_dedup, "HOT_LINE_SAMPLE", 0.8)
    rng = random.Random(2)
    templates = [
        "line {}",
        " LINE {}\r",
        "\tLine {}\x0b",
        "é{}",
        "É{}",
        " line {}",
        "",
        "  ",
    ]
    texts = (
        "\n".join(rng.choice(templates).format(rng.randrange(60)) for _ in range(6))
        for _ in range(80)
    )
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_common_lines(
        with_conflicting_columns(documents(spark, rows)), min_documents=3, parts=parts
    )
    expected = reference_line_dedup(rows, 3)
    assert_same_rows(result.report(), expected)
    assert_same_rows(
        result.documents(),
        with_conflicting_columns(documents(spark, [row[:2] for row in expected])),
    )
    result.documents().explain()
    assert ("Exchange" in capsys.readouterr().out) == (broadcast_lines == 0)


def test_default_threshold_is_ten_documents_including_duplicate_rows(spark):
    rows = [(doc_id, "nine\nnine\nten") for doc_id in range(8)] + [
        (8, "nine"),
        (None, "ten"),
        (None, "ten"),
    ]
    expected = (
        [(doc_id, "nine\nnine", 3, 1) for doc_id in range(8)]
        + [(8, "nine", 1, 0)]
        + [(None, "", 1, 1)] * 2
    )
    assert_same_rows(remove_common_lines(documents(spark, rows)).report(), expected)


def test_empty_input(spark):
    assert remove_common_lines(documents(spark, [])).report().collect() == []


def test_deduplicates_across_batches_and_replay_is_idempotent(spark, tmp_path):
    def ingest(batch_id: int, text: str) -> str:
        index = LineIndex(spark, str(tmp_path / "it's here"), min_documents=2, fan_in=2)
        return (
            index.ingest(documents(spark, [(batch_id, text)]), batch_id)
            .documents()
            .first()
            .text
        )

    assert ingest(0, "menu\nfirst") == ingest(0, "menu\nfirst") == "menu\nfirst"
    assert ingest(1, "MENU\nsecond") == "second"
    assert ingest(2, "menu\nthird\nsecond") == "third"
    index = LineIndex(spark, str(tmp_path / "it's here"), min_documents=2)
    assert (
        index.strip(documents(spark, [(9, "first\nsecond\nmenu")]))
        .documents()
        .first()
        .text
        == "first"
    )
    assert sorted(row["count"] for row in index.runs.totals().collect()) == [1, 1, 2, 2]
    with pytest.raises(ValueError, match="only up to 2 documents"):
        LineIndex(spark, str(tmp_path / "it's here"), min_documents=3)


def test_late_batch_is_counted_once_even_within_compacted_run(spark, tmp_path):
    def ingest(batch_id: int, num_copies: int) -> int:
        result = LineIndex(spark, str(tmp_path), fan_in=2).ingest(
            documents(spark, [(batch_id, "menu")] * num_copies), batch_id
        )
        return sum(row.n_dropped for row in result.report().collect())

    assert [ingest(0, 1), ingest(3, 1), ingest(1, 6), ingest(1, 6), ingest(2, 2)] == [
        0,
        0,
        0,
        0,
        2,
    ]
    runs = SortedRuns(spark, str(tmp_path))
    assert [runs.holds(batch_id) for batch_id in range(5)] == [True] * 4 + [False]
    with pytest.raises(ValueError, match="added before"):
        runs.append(runs.totals(), 1)


def test_ingest_aggregates_only_batch_lines_and_strip_aggregates_none(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    aggregated_row_counts = []
    index.ingest(
        documents(spark, [(doc_id, f"menu\nold {doc_id}") for doc_id in range(50)]), 0
    )
    original_totals = index.runs.totals

    def spy_totals(among=None):
        aggregated_row_counts.append(original_totals(among).count())
        return original_totals(among)

    monkeypatch.setattr(index.runs, "totals", spy_totals)
    docs = documents(spark, [(50, "menu\nold 7\nnew")])
    assert (
        index.ingest(docs, 1).documents().first().text
        == index.strip(docs).documents().first().text
        == "new"
    )
    assert aggregated_row_counts == [2]


def test_common_lines_are_backfilled_after_interruption_or_lower_threshold(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    index = LineIndex(spark, str(tmp_path), min_documents=3)
    docs = documents(spark, [(9, "thrice\ntwice\nnew")])
    monkeypatch.setattr(index.common_runs, "append", raise_interrupted)
    with pytest.raises(InterruptedError):
        index.ingest(
            documents(
                spark, [(1, "thrice\ntwice"), (2, "thrice\ntwice"), (3, "thrice")]
            ),
            0,
        )
    for batch_id, (min_documents, expected_text) in enumerate(
        [(3, "twice\nnew"), (2, "new")], start=1
    ):
        index = LineIndex(spark, str(tmp_path), min_documents)
        assert index.strip(docs).documents().first().text == expected_text
        index.ingest(documents(spark, [(batch_id, f"other {batch_id}")]), batch_id)
        assert index.common_runs.batches == set(range(batch_id + 1))
        assert index.strip(docs).documents().first().text == expected_text


def test_batch_lines_are_aggregated_before_join_with_runs(
    spark, tmp_path, monkeypatch, capsys
):
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    docs = documents(spark, [(1, "menu"), (2, "menu")])
    index.ingest(docs, 0)
    monkeypatch.setattr(index.runs, "append", lambda counts, batch: counts.explain())
    index.ingest(docs, 1)
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") < plan.index("Exchange") < plan.index("partial_count")


def test_line_that_becomes_hot_key_after_ingest_does_not_skew_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    max_key_counts = []
    original_bucketed = SortedRuns.bucketed
    index.ingest(documents(spark, [(1, "menu\nonce"), (2, "menu")]), 0)

    def spy_bucketed(runs, df):
        max_key_counts.append(max(Counter(df.toArrow()["hash"].to_pylist()).values()))
        return original_bucketed(runs, df)

    monkeypatch.setattr(SortedRuns, "bucketed", spy_bucketed)
    result = index.strip(
        documents(
            spark, [(doc_id, f"menu\nonce\n{doc_id}\nnew") for doc_id in range(2000)]
        )
    )
    assert_same_rows(
        result.documents(), [(doc_id, f"once\n{doc_id}\nnew") for doc_id in range(2000)]
    )
    assert max(max_key_counts) == 1


def test_runs_are_sorted_compacted_by_level_and_merged_without_shuffle(
    spark, tmp_path, capsys
):
    runs = SortedRuns(spark, str(tmp_path), fan_in=2, buckets=3)
    for batch_id in range(7):
        runs.append(
            runs.bucketed(
                create_dataframe(
                    spark,
                    [(bytes([key]), 1) for key in range(30, batch_id, -1)],
                    COUNTS_SCHEMA,
                )
            ),
            batch_id,
        )
    reopened = SortedRuns(spark, str(tmp_path), buckets=5)
    assert [(run.level, run.first, run.last) for run in reopened.live] == [
        (2, 0, 3),
        (1, 4, 5),
        (0, 6, 6),
    ]
    assert reopened.buckets == 3 and len(reopened.obsolete()) == 8
    assert_same_rows(
        reopened.totals(), [(bytes([key]), min(key, 7)) for key in range(1, 31)]
    )
    for path in Path(tmp_path).glob("run-*/part-*"):
        hashes = pq.read_table(path)["hash"].to_pylist()
        assert hashes == sorted(hashes)
    reopened.totals().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_uncommitted_run_is_ignored(spark, tmp_path, monkeypatch):
    counts_df = create_dataframe(spark, [(b"k", 1)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(CommittableFolder, "commit", lambda folder: None)
        SortedRuns(spark, str(tmp_path)).append(counts_df, 0)
    runs = SortedRuns(spark, str(tmp_path))
    assert not runs.holds(0)
    runs.append(counts_df, 0)
    assert collect_sorted_rows(runs.totals()) == [(b"k", 1)]
