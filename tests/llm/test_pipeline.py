import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starweave.workspace import materialize
from tests.llm.corpus import (
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_labelled_document
from tests.support import create_arrow_table, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output rows keyed by stage name, with the source rows under "input"."""
    labelled_docs = [make_labelled_document(doc_id) for doc_id in range(300)]
    long_text = generate_text(5000, 3000)
    rows = [
        (doc_id, f"Home | About\n{text}") for doc_id, text, _ in labelled_docs
    ] + make_edge_case_rows()
    rows += [
        (1000, long_text),
        (1001, long_text + " ba"),
        (1002, f"{generate_text(5001)} {generate_text(5002)}"),
        (1003, "Ba grobnik."),
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=[row[::2] for row in labelled_docs],
        benchmark=[(1, generate_text(5002))],
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def get_dropped_ids(stages: dict, before: str, after: str) -> list:
    ids = get_sorted_ids(stages[before])
    for doc_id in get_sorted_ids(stages[after]):
        ids.remove(doc_id)
    return ids


def test_each_filter_drops_only_expected_documents(stages):
    assert sorted(get_dropped_ids(stages, "input", "toxicity")) == [
        *range(0, 300, 4),
        1003,
    ]
    assert get_dropped_ids(stages, "toxicity", "line_dedup") == []
    assert get_dropped_ids(stages, "line_dedup", "simhash_near_dedup") == [
        -1,
        -2,
        -4,
        1001,
        None,
    ]
    assert get_dropped_ids(stages, "simhash_near_dedup", "decontamination") == [1002]


def test_removes_boilerplate_and_preserves_columns(stages):
    retained_rows = stages["decontamination"]
    assert retained_rows[0].__fields__ == stages["input"][0].__fields__
    assert all(
        row.n_chars == len(row.text) and "Home" not in row.text for row in retained_rows
    )


def test_all_retained_documents_are_packed(stages):
    assert get_sorted_ids(
        piece for piece in stages["packing"] if piece.start == 0
    ) == get_sorted_ids(stages["decontamination"])


def test_nine_copies_are_deduplicated_and_ten_are_stripped_as_boilerplate(spark):
    docs = documents(spark, enumerate([generate_text(1)] * 9 + [generate_text(2)] * 10))
    stripped_df = materialize(corpus_pipeline.strip_boilerplate(spark, docs, ""))
    assert collect_sorted_rows(
        corpus_pipeline.drop_near_duplicates(spark, stripped_df, "")
    ) == [(0, generate_text(1)), (9, "")]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
