from __future__ import annotations

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from cartlake.llm.token_store import TokenStore
from cartlake.sources.scratch import materialize
from tests.helpers import column, create_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "size passes kept component_id item_id start store _route"


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (doc_id, text, None, "web" if (doc_id or 0) % 3 else None, None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, *rows), CONFLICTING_COLUMNS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, "item_id long, text string", (1, generate_text(99, 20))
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_token_store_excludes_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(12)]
    rejected_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150),
        replace_words(generate_text(2, 150), 2, 0),
        f"{generate_text(50, 60)} {generate_text(99, 20)} and on",
    ]
    manifest_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [*clean_rows, *enumerate(rejected_texts, 20)]),
    )
    starts, token_counts, doc_ids, store_paths = zip(
        *values(manifest_df, "start", "n_tokens", "doc_id", "store")
    )
    assert list(doc_ids) == sorted(doc_ids) and set(doc_ids) <= set(range(12))
    assert Counter(doc_id % 3 > 0 for doc_id in doc_ids) == {True: 14, False: 5}
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))
    assert TokenStore.open(spark, store_paths[0]).read(
        starts[1] - 1, starts[1]
    ).tolist() == [0]


def test_stages_handle_edge_cases_and_preserve_schema(cramped, tmp_path):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 40)),
        (20, generate_text(2, 40)),
        (20, generate_text(2, 40)),
        (21, generate_text(3, 30_000)),
    ]
    corpus_dir = write_corpus(cramped, tmp_path, texts)
    docs_df = cramped.read.parquet(f"{corpus_dir}/documents.parquet")
    *filtered_dfs, manifest_df = [
        materialize(stage(cramped, docs_df, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    for df in filtered_dfs:
        assert df.schema == docs_df.schema and set(values(df)) <= set(values(docs_df))
        assert {20, 21} <= set(column(df, "doc_id"))
    assert column(manifest_df, "doc_id") == column(docs_df, "doc_id")


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
