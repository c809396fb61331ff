"""End-to-end tests for the corpus jobs and pipeline."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction, signature
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from spokeflow.llm import jobs, sql
from spokeflow.llm.corpus import SCHEMAS, load
from spokeflow.llm.tokenizer_files import TokenizerFile
from tests.llm.texts import to_multiset, apply_random_edits, make_random_text
from tests.support import assert_same_rows, simulate_executor_loss


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicates", "repeated_passages"],
)
def test_job_matches_reference_sql_after_executor_loss(
    spark, sample_dir, job, statement
):
    result = job(spark, sample_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(result, connection.sql(statement).to_arrow_table())


@pytest.mark.parametrize(
    ("job", "label", "fold", "min_recall"),
    [
        (jobs.toxicity_scores, "toxic", (5, 0), 0.5),
        (jobs.quality_scores, "quality", (3, 1), 0.9),
    ],
)
def test_held_out_accuracy(spark, sample_dir, job, label, fold, min_recall):
    rows = (
        job(spark, sample_dir)
        .join(load(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    confusion_matrix = Counter(
        (row[label], row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() >= 0.95
    assert all(
        confusion_matrix[cls, cls]
        >= min_recall * (confusion_matrix[cls, 0] + confusion_matrix[cls, 1])
        for cls in (0, 1)
    )


def test_page_main_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in load(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(
        jobs.page_main_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
    ) == Counter(expected)


def test_jobs_and_pipeline_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)

    def is_job(member):
        required_params = [
            param.name
            for param in signature(member).parameters.values()
            if param.default is param.empty
        ]
        return required_params == ["spark", "data_dir"]

    all_jobs = [
        corpus_pipeline.run,
        *(member for _, member in getmembers(jobs, isfunction) if is_job(member)),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(
                    lambda job: job(spark.newSession(), data_dir).toArrow().num_rows,
                    all_jobs,
                )
            )
            == [0] * 10
        )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [make_random_text(seed, 120) for seed in range(30)]
    passage = make_random_text(100, 60)
    benchmark_item = make_random_text(101, 15)
    texts = {
        **dict(enumerate(clean_texts)),
        **{
            doc_id: make_random_text(doc_id, 80).replace(" ", " | ")
            for doc_id in range(30, 42)
        },
        50: None,
        51: "too short",
        52: clean_texts[3],
        53: apply_random_edits(clean_texts[4], 1, 1),
        54: f"{make_random_text(54, 90)}({passage})",
        55: f"{make_random_text(55, 90)}[{passage}]",
        56: passage,
        57: f"{make_random_text(57, 90)} {apply_random_edits(benchmark_item, 1, 1)}",
    }
    rows = [
        (doc_id, text, None, "made up", text and len(text))
        for doc_id, text in texts.items()
    ]
    label_rows = [(doc_id, int(doc_id < 30), 0) for doc_id in range(40)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[0]],
        labels=label_rows,
        benchmark=[(1, benchmark_item)],
    )

    docs, dropped_ids = load(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == input_docs.schema
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(input_docs, "doc_id")
                - to_multiset(docs, "doc_id")
            )
        )
    assert dropped_ids == [[*range(30, 42), 50, 51], [0, 52, 53], [56], [57]]
    assert docs.filter("n_chars != length(text)").isEmpty()

    expected_texts = {
        **dict(enumerate(clean_texts)),
        54: texts[54],
        55: f"{make_random_text(55, 90)}[]",
    }
    tokenizer = TokenizerFile().load()
    expected = Counter(
        (doc_id, text, tuple(tokenizer.encode(text).ids))
        for doc_id, text in expected_texts.items()
    )
    assert (
        to_multiset(corpus_pipeline.run(spark, data_dir), "doc_id", "text", "ids")
        == expected
    )
