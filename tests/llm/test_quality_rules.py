from __future__ import annotations

import random
import re
from collections import Counter

from cartlake.llm.quality_rules import Rule, assess_quality, drop_low_quality
from cartlake.llm.queries import quality_rules, read_table
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\n x\nx\r\n \n \n",
        f"{generate_text(1, 60_000)} {generate_text(1, 300)}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#|<\t"], [5, 3, 1], k=rng.randint(5, 120)))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result_df = assess_quality(
        documents(spark, rows, "n_words measures kept broken_rules col")
    )
    assert Counter(values(result_df, "doc_id", *COUNT_COLUMNS)) == Counter(
        (doc_id, *counted(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_violating_text_and_keeps_clean_texts(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 15)} {generate_text(3, 69)} {generate_text(2, 15)}",
        "word_length": " ".join(
            f"the {word * 9}" for word in generate_text(4, 30).split()
        ),
        "symbols": generate_text(5, 30).replace(" ", " | "),
        "few_stop_words": " ".join(f"word{i}" for i in range(30)),
        "doubled_words": " ".join(
            f"{word} {word}" for word in generate_text(6, 20).split()
        ),
        "repeated_lines": "\n".join([generate_text(7, 200), *["home page"] * 4]),
        "short_lines": generate_text(8, 30).replace(" ", "\n"),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\r\n".join(f"{line}..." for line in lines),
    }
    clean_texts = [
        generate_text(1, 20),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
        "\n".join(lines),
    ]
    docs = documents(
        spark, enumerate([*failing_text_by_rule.values(), *clean_texts]), "kept n_words"
    )
    results = [
        row[1:]
        for row in values(assess_quality(docs), "doc_id", "broken_rules", "kept")
    ]
    assert results == [([name], False) for name in failing_text_by_rule] + [
        ([], True)
    ] * len(clean_texts)
    assert values(drop_low_quality(docs).drop("doc_id")) == sorted(
        (text, "extra", "extra") for text in clean_texts
    )


def test_custom_rules_override_defaults(spark):
    docs = documents(spark, [(1, "ja nej"), (2, "ja nej tak"), (3, None)])
    filtered_df = drop_low_quality(
        docs, [Rule("danish", "n_stop_words", per="n_words", at_least=0.5)], {"ja"}
    )
    assert values(filtered_df, "doc_id") == [(1,), (3,)]
    assert assess_quality(documents(spark, [])).isEmpty()


def test_query_runs_natively_without_shuffle_and_matches_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    result_df = quality_rules(spark, dataset_dir)
    assert_native_plan(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    labelled_df = read_table(spark, dataset_dir, "documents").join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    for row in result_df.join(labelled_df, "doc_id").collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == counted(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)
