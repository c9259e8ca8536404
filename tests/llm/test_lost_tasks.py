"""Verify that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starweave.llm.decontamination import Decontaminator
from starweave.llm.line_dedup import remove_common_lines
from starweave.llm.queries import build_packing_plan
from starweave.llm.simhash import near_duplicate_groups
from starweave.llm.warc import list_archives, read_warc, write_warc
from starweave.workspace import run_concurrently, materialize, create_scratch_path
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, create_dataframe


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits half of its first batch."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(inject_failure, df.schema)


def read_warc_records(docs: DataFrame) -> DataFrame:
    warc_dir = create_scratch_path(docs.sparkSession)
    write_warc(
        docs.selectExpr(
            "doc_id AS page_id", "'http://a.example/' AS url", "text AS html"
        ),
        warc_dir,
    )
    return read_warc(list_archives(docs.sparkSession, warc_dir)).select(
        "record_id", "record_type", "payload"
    )


OPERATORS = {
    "warc": read_warc_records,
    "line_dedup": lambda docs: remove_common_lines(docs).report(),
    "simhash": near_duplicate_groups,
    "decontamination": lambda docs: Decontaminator(
        create_dataframe(
            docs.sparkSession, [(1, generate_text(3))], "item_id long, text string"
        )
    ).report(docs),
    "packing": build_packing_plan,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, f"Menu {doc_id % 21}\n{generate_text(doc_id % 42)}")
        for doc_id in range(200)
    ]
    return materialize(documents(spark, rows))


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_do_not_change_result(spark, docs, operator):
    transform = OPERATORS[operator]
    retried, baseline = run_concurrently(
        spark,
        lambda: transform(fail_first_attempt(docs)).toArrow(),
        lambda: transform(docs).toArrow(),
    )
    assert len(baseline) == 200
    assert_same_rows(retried, baseline)
