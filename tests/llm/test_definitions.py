from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.llm import definitions, queries
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, replace_words

pytestmark = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicates,
            definitions.NEAR_DUPLICATE_GROUPS_SQL,
            id="near_duplicates",
        ),
        pytest.param(
            queries.quality_rules,
            definitions.QUALITY_ASSESSMENT_SQL,
            id="quality_rules",
        ),
    ],
)


def test_query_matches_reference_sql_on_typical_corpus(
    spark, data_dir, query, statement
):
    corpus_dir = str(data_dir / "sf0.01")
    assert_same_rows(query(spark, corpus_dir).toArrow(), run_sql(corpus_dir, statement))


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, query, statement):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "na " * 40,
        "- a...\n• b…\r\n" * 12,
        f"{generate_text(1, 30)} {generate_text(1, 12)} <b> 5% & more",
    ]
    texts += [
        replace_words(generate_text(2, 100), n_replacements, n_replacements)
        for n_replacements in range(5)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, generate_text(2, 100))]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), ["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(
        query(spark, str(tmp_path)).toArrow(), run_sql(tmp_path, statement)
    )
