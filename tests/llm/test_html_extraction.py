"""All pages here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.html_blocks import parse_blocks
from cartlake.llm.html_extraction import extract_main_text
from cartlake.llm.suffix_array import repeat_page_counts, suffix_array
from tests.helpers import executed_plan, create_df, values
from tests.llm.corpus import generate_text, with_conflicting_columns

TOKENS = st.lists(st.integers(0, 2), max_size=60)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", *rows),
        "text host shard blocks",
    )


def to_html_paragraphs(text):
    return "".join(f"<p>{line}</p>" for line in text.split("\n"))


def render_non_semantic_page(article, page_id):
    """Render an article in a page with non-semantic markup and rotating ads."""
    return (
        f'<div class="a">{generate_text(900, 9)}</div><div class="b">{to_html_paragraphs(article)}</div>'
        f'<div class="c">{generate_text(910 + page_id % 4, 30)}</div><div class="d">{generate_text(901, 8)} {page_id}</div>'
    )


@settings(deadline=None, database=None)
@given(TOKENS)
def test_suffix_array_sorts_suffixes(tokens):
    order, _ = suffix_array(np.array(tokens, np.uint64), len(tokens))
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None, database=None)
@given(TOKENS, st.integers(1, 7))
def test_repeat_page_counts_match_brute_force(tokens, ngram_size):
    positions = range(len(tokens))
    ngram_page_counts = [
        len(
            {
                j // 9
                for j in positions
                if tokens[j : j + ngram_size] == tokens[i : i + ngram_size]
            }
        )
        for i in positions
    ]
    actual = repeat_page_counts(
        np.array(tokens, np.uint64), np.arange(len(tokens)) // 9, ngram_size
    )
    assert actual.tolist() == [
        max(ngram_page_counts[max(0, i - ngram_size + 1) : i + 1]) for i in positions
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a &amp;lt; <B>b</B>c\n\t d<p>e&#x41;&eacute;<br>f",
            ["a &lt; bc d", "eAé", "f"],
        ),
        (
            '<script>x="</p><p>no"</SCRIPT><style>p{}</style><!-- <p>no -->1 < 2 <a title="a>b">yes</a>',
            ["1 < 2 yes"],
        ),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d</table>e<!-- open",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>buy <button>now</button>this<span hidden>not</span></p><script>open",
            ["buy this"],
        ),
        (f"&#{'9' * 9000};{'<div>' * 50_000}deep<a href='", ["�", "deep"]),
    ],
    ids=["references", "scripts", "unclosed", "inline", "hostile"],
)
def test_parse_blocks_handles_malformed_html(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@pytest.mark.parametrize(
    "limit",
    [{"shard_pages": 1000}, {"shard_pages": 60}, {"shard_bytes": 60_000}],
    ids=str,
)
def test_detects_host_boilerplate_from_repetition_alone(cramped, limit):
    articles = [
        f"{generate_text(i, 6)}\n{generate_text(100 + i, 40)}\n{generate_text(500 + i // 2, 20)}"
        for i in range(150)
    ]
    articles += articles[:2]
    rows = [
        (
            i,
            f"https://{'www.' * (i % 2)}Shop.example/{i}",
            render_non_semantic_page(text, i),
        )
        for i, text in enumerate(articles)
    ]
    result_df = extract_main_text(create_pages_df(cramped, rows), **limit)
    columns = ("page_id", "text", "n_repeated_blocks", "n_furniture_blocks")
    assert values(result_df, *columns) == [
        (i, text, 3, 0) for i, text in enumerate(articles)
    ]


@pytest.mark.parametrize("shard_pages", [1, 7, 1000])
def test_detects_block_repeated_on_two_pages_across_shards(cramped, shard_pages):
    def render_page(article_seed, ad_seed):
        return f"<div class='a'>{generate_text(ad_seed, 25)}</div><div class='b'>{generate_text(article_seed, 40)}</div>"

    cases = [
        (
            i,
            f"http://big.example/{i}",
            render_page(i, 1000 + i // 2),
            generate_text(i, 40),
        )
        for i in range(60)
    ]
    cases += [
        (100 + i, f"http://big.example/copy/{i}", *cases[0][2:]) for i in range(9)
    ]
    cases += [(200 + i, "http://big.example/", None, "") for i in range(3)]
    cases += [
        (
            300 + i,
            "http://other.example/",
            render_page(300 + i, 1000 + i),
            f"{generate_text(1000 + i, 25)}\n{generate_text(300 + i, 40)}",
        )
        for i in range(20)
    ]
    result_df = extract_main_text(
        create_pages_df(cramped, [case[:3] for case in cases]), shard_pages=shard_pages
    )
    assert values(result_df, "page_id", "text") == [
        (page_id, text) for page_id, _, _, text in cases
    ]


def test_removes_sitewide_notice_despite_many_duplicate_pages(cramped):
    articles = [generate_text(i, 30) for i in range(100)] + [
        generate_text(0, 30)
    ] * 5000
    notice = generate_text(990, 12)
    rows = [
        (i, f"http://big.example/{i}", f"<article><p>{article}<p>{notice}")
        for i, article in enumerate(articles)
    ]
    assert values(
        extract_main_text(create_pages_df(cramped, rows)), "page_id", "text"
    ) == [*enumerate(articles)]


@pytest.mark.parametrize("shard_pages", [3, 40])
def test_template_threshold_applies_per_host_not_per_shard(cramped, shard_pages):
    rows, expected = [], []
    for host, n_pages_with_notice in enumerate([149, 150]):
        for i in range(200):
            text = generate_text(i, 30) + f"\n{generate_text(990, 12)}" * (
                i < n_pages_with_notice
            )
            rows.append(
                (
                    len(rows),
                    f"http://{host}.example/{i}",
                    f"<article>{to_html_paragraphs(text)}",
                )
            )
            expected.append(text if n_pages_with_notice < 150 else generate_text(i, 30))
    result_df = extract_main_text(
        create_pages_df(cramped, rows), shard_pages=shard_pages
    )
    assert values(result_df, "page_id", "text") == [*enumerate(expected)]


def test_texts_and_counts_are_independent_of_shard_size(cramped):
    rng = random.Random(0)

    def render_page(pool_size):
        a, b, c, d, e = (
            generate_text(seed, 8 + seed % 20)
            for seed in rng.choices(range(pool_size), k=5)
        )
        headline = f"<h1>{generate_text(rng.randrange(10**6), 4)}</h1>"
        return rng.choice(
            [
                f"<div class='a'>{a}</div>{headline}<div class='b'>{b}</div><div class='c'>{c}</div><aside>{d}",
                f"<nav>{a}</nav><article><p>{b}<p>{c}<p>{d}<p class='{'ad' * (pool_size % 20 == 0)}'>{e}",
                f"<article class='wide'><p>{a}<p>{b}</article><footer>{c}",
            ]
        )

    pages_by_host = {
        pool_size: [render_page(pool_size) for _ in range(40)]
        for pool_size in range(10, 130, 10)
    }
    for host_pages in pages_by_host.values():
        host_pages += [
            *host_pages[:3] * 10,
            *[html.replace("h1", "h2") for html in host_pages[:9]],
            None,
        ]
    rows = [
        (f"http://{host}.example/", html)
        for host, host_pages in pages_by_host.items()
        for html in host_pages
    ]
    pages_df = create_pages_df(
        cramped, [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    expected = values(extract_main_text(pages_df))
    for shard_pages in (2, 25):
        assert values(extract_main_text(pages_df, shard_pages=shard_pages)) == expected


def test_pages_are_parsed_and_shuffled_once(spark):
    rows = [
        (
            i,
            f"http://big.example/{i}",
            render_non_semantic_page(generate_text(i, 30), i),
        )
        for i in range(20)
    ]
    plan = executed_plan(extract_main_text(create_pages_df(spark, rows), shard_pages=4))
    assert plan.count("MapInArrow") == 1 and "ReusedExchange" in plan


def test_removes_unique_teasers_and_comments_around_non_semantic_article(spark):
    def render_page(page_id, article):
        comments = "".join(
            f"<div class='y'><p>{generate_text(3000 + 10 * page_id + i, 25)}</p></div>"
            for i in range(page_id)
        )
        return (
            f"<div class='t'>{generate_text(2000 + page_id, 12)}</div><div><h1>{article[0]}</h1><div class='l'>{article[1]}</div>"
            f"<div class='s'><p>{article[2]}</p><table><tr><td>{article[3]}</table></div>{comments}{page_id} readers</div>"
        )

    articles = [
        [
            generate_text(10 * i + part, n_words)
            for part, n_words in enumerate((5, 15, 90 if i % 4 else 8, 3))
        ]
        for i in range(9)
    ]
    rows = [
        (i, "http://blog.example/", render_page(i, article))
        for i, article in enumerate(articles)
    ]
    assert values(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    ) == [*enumerate(map("\n".join, articles))]


def test_handles_structural_boilerplate_edge_cases_and_duplicates(spark):
    def render_semantic_page(text, seed):
        return (
            "<title>T</title><body class='has-sidebar'><header>Logo</header><nav><a>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><article>{to_html_paragraphs(text)}<p>{generate_text(990, 7)}</p>"
            f"<section id='comments'><article>{generate_text(700 + seed, 30)}</article></section><form>Reply</form></article>"
            f"<aside>{generate_text(800 + seed, 9)}</aside><footer>Imprint"
        )

    long_text = "\n".join(generate_text(i, 200) for i in range(1000))
    cases = [
        (
            f"http://news.example/{i}",
            render_semantic_page(generate_text(i, 30), i),
            generate_text(i, 30),
        )
        for i in range(6)
    ]
    cases += [
        (
            "http://lone.example/",
            render_semantic_page("Short 😀.", 0),
            f"Short 😀.\n{generate_text(990, 7)}",
        )
    ]
    cases += [
        (
            f"http://mirror.example/{i}",
            f"{i}<article>{generate_text(1, 50)}</article>",
            generate_text(1, 50),
        )
        for i in range(6)
    ]
    cases += [
        (None, None, ""),
        ("", "", ""),
        ("no url", "plain text", "plain text"),
        ("http://e.example", "<nav>x", ""),
    ]
    cases += [("http://long.example", to_html_paragraphs(long_text), long_text)]
    cases = [(i or None, *case) for i, case in enumerate(cases)]
    cases.append(cases[3])
    result_df = extract_main_text(create_pages_df(spark, [case[:3] for case in cases]))
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert Counter(values(result_df, "page_id", "url", "text", "n_chars")) == expected
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
