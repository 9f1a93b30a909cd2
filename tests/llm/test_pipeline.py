"""Test that each corpus pipeline stage handles the test rows aimed at it and leaves other rows unchanged."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from slatemill.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from slatemill.sources.scratch import materialize
from slatemill.sources.tables import table_path
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import frame

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_ROWS = [
    (
        n,
        generate_text(n, 20_000 if n == 7 else 150),
        "en",
        ["web", "web", "books", None][n % 4],
    )
    for n in range(100)
]
NULL_ID_ROWS = [(None, generate_text(900, 150), None, "web")]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (200, "$$$ | " * 200, "en", "web"),
    (201, None, "en", "web"),
    (202, "", None, None),
]
DUPLICATE_ROWS = [
    (n, replace_random_words(CLEAN_ROWS[1][1], n, n % 2), "en", "web")
    for n in range(300, 360)
] + [CLEAN_ROWS[2]]
CONTAMINATED_ROWS = [
    (
        400,
        f"{generate_text(400, 90)} {BENCHMARK_ITEM} {generate_text(401, 40)}",
        "en",
        "books",
    )
]
RAW_ROWS = (
    CLEAN_ROWS + NULL_ID_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
)


def write_corpus(spark, folder, tables):
    for name, schema in SCHEMAS.items():
        frame(spark, schema, tables.get(name, [])).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def count_ids(rows):
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "labels": [(n, 1, 0) for n in range(50)] + [(200, 0, 0), (None, None, None)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs_df, results = documents(spark, RAW_ROWS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        results[name] = docs_df.collect()
    return results


def test_each_filter_drops_only_expected_rows(after):
    assert count_ids(after["quality"]) == count_ids(
        CLEAN_ROWS + NULL_ID_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    assert count_ids(after["near_duplicates"]) == count_ids(
        CLEAN_ROWS + NULL_ID_ROWS + CONTAMINATED_ROWS
    )
    assert count_ids(after["decontamination"]) == count_ids(CLEAN_ROWS + NULL_ID_ROWS)


def test_mixing_upsamples_documents_and_sharding_preserves_rows(after):
    assert (
        set(after["mixing"]) <= set(after["decontamination"])
        and max(count_ids(after["mixing"]).values()) == 2
    )
    assert Counter(tuple(row[:5]) for row in after["sharding"]) == Counter(
        map(tuple, after["mixing"])
    )
    assert len({(row.shard, row.slot) for row in after["sharding"]}) == len(
        after["mixing"]
    )
    assert [tuple(rows[0].asDict()) for rows in after.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4


def inject_task_failures(df):
    """Make each task reading ``df`` fail mid-batch on its first attempt and reverse each batch's rows on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise RuntimeError("this task is lost on purpose")
            yield batch[::-1]

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "place", range(len(corpus_pipeline.STAGES)), ids=list(dict(corpus_pipeline.STAGES))
)
def test_stage_returns_same_rows_after_task_retries(spark, folder, after, place):
    name, stage = corpus_pipeline.STAGES[place]
    docs_df = frame(spark, SCHEMAS["documents"], [RAW_ROWS, *after.values()][place])
    rows = materialize(stage(spark, inject_task_failures(docs_df), folder)).collect()
    assert Counter(row[:6] for row in rows) == Counter(row[:6] for row in after[name])
    # Input that is not file-backed has no row order to preserve, so rows fill the same slots in a different order.
    assert Counter(row[5:] for row in rows) == Counter(row[5:] for row in after[name])


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))
    assert result_df.isEmpty() and result_df.columns == [
        *DOCUMENT_COLUMNS,
        "shard",
        "slot",
    ]
