"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from staplewatch.llm import html_extraction, jobs
from staplewatch.llm.html_extraction import extract_main_text
from staplewatch.llm.suffix_array import count_sharing_streams
from tests.llm.support import make_partitioned_df, generate_prose
from tests.support import assert_same_rows, rows_moved, read_table_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article>"
    "<header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}</article>"
    '<section id="comments"><article><p>{comment}</article></section></main>'
    "<form><label>Mail</label><input><button>Send</button></form><footer>{legal}</footer>",
    "named": '<form><div class="page with-sidebar"><div class="cookie-notice">{notice}</div>'
    '<div id="mainMenu"><ul>{menu}</ul></div><div class="post"><div class="post-header">'
    '<h1>{title}</h1></div><div class="body">{first}<div class="ad">{advert}</div>{rest}</div>'
    '<div class="comment">{comment}</div></div><div class="footer">{legal}</div></div></form>',
    "opaque": '<div class="a"><ul>{menu}</ul></div><div class="b"><p>{notice}</div>'
    '<div class="c"><h1>{title}</h1>{first}<div class="d">{advert}</div>{rest}<p>{plea}</div>'
    '<div class="e"><h3>Readers say</h3><div class="f"><p>{comment}</div></div>'
    '<div class="g">{legal}</div>',
    "bare": "<div><ul>{menu}</ul></div><div>{advert}</div><div><div>{title}</div>{first}{rest}"
    "</div><div><h3>Readers say</h3><div><b>Ann</b><p>{comment}</div></div><div>{legal}</div>",
    "thread": "<article><h1>{title}</h1><section>{first}</section><section>{rest}</section>"
    "<div><h3>Readers say</h3><div><p>{comment}</p><a>Reply</a></div></div></article>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>"
    "{first}{rest}<tr><td>{legal}</table>",
    "flat": "<p>{notice}<h1>{title}</h1>{first}{rest}<p>{plea}<p>{legal}",
    "inner_plea": "<article><h1>{title}</h1>{first}<div>{advert}</div>{rest}<p>{plea}</article>",
}


def generate_page(layout: str, page_id: int, article_id: int) -> tuple[str, str]:
    """Return a page's HTML and article text. A quarter of the articles quote the same passage."""
    title, *parts = (
        generate_prose(f"{article_id} {part}", size)
        for part, size in enumerate([6, 60, 3, 7, 50])
    )
    parts.append(
        generate_prose("quoted" if article_id % 4 == 0 else f"{article_id} end", 60)
    )
    body = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        first=f"<p>{parts[0]}</p>",
        rest="<h2>{}</h2><ul><li>{}</ul><p>{}</p>\n<p>{}</p>".format(*parts[1:]),
        advert=generate_prose(f"advert {page_id % 3}", 15),
        comment=generate_prose(f"comment {page_id}", 70),
        legal=f"{generate_prose('legal', 30)} Page {page_id}.",
        **{name: generate_prose(name, 25) for name in ("notice", "plea")},
    )
    return f"<html><head><title>{title}</title></head><body>{body}", " ".join(
        [title, *parts]
    )


def run_extraction(spark, rows, **options):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return extract_main_text(make_partitioned_df(spark, table), **options)


@pytest.mark.parametrize("pages, shard_pages", [(12, 256), (150, 50)])
def test_extracts_full_article_without_boilerplate_in_every_layout(
    spark, pages, shard_pages
):
    rows, expected = [], []
    for layout in LAYOUTS:
        for page_id in range(pages):
            # The first two pages contain the same article.
            page, article = generate_page(layout, page_id, max(page_id, 1))
            rows.append((page_id, f"https://{layout}.example/{page_id}", page))
            expected.append((*rows[-1][:2], article))
    assert_same_rows(run_extraction(spark, rows, shard_pages=shard_pages), expected)


@pytest.mark.parametrize("shard_pages", [256, 3])
def test_removes_rare_ads_regardless_of_shard_size(spark, shard_pages):
    rows, expected = [], []
    for page_id in range(130):
        # The last ten pages are duplicates, and each ad appears on three distinct pages.
        article_id = page_id % 120
        page, article = generate_page("inner_plea", 0, article_id)
        page = page.replace(
            generate_prose("advert 0", 15),
            generate_prose(f"teaser {article_id % 40}", 15),
        )
        rows.append((page_id, f"https://a.example/{page_id}", page))
        expected.append((*rows[-1][:2], article))
    for page in ("", "Hi"):
        rows.append((None, "https://a.example/", page))
        expected.append(rows[-1])
    assert_same_rows(run_extraction(spark, rows, shard_pages=shard_pages), expected)


def test_removes_repeated_text_only_within_same_host(spark):
    shared_text = generate_prose("shared", 30)
    unique_texts = [generate_prose(n, 30) for n in range(4)]
    hosts = ["a.example", "A.example", "a.example", "b.example"]
    rows = [
        (n, f"http://{hosts[n]}/", f"<p>{shared_text}<p>{unique_texts[n]}")
        for n in range(4)
    ]
    texts = dict(run_extraction(spark, rows).select("page_id", "text").collect())
    assert texts == {
        0: unique_texts[0],
        1: unique_texts[1],
        2: unique_texts[2],
        3: f"{shared_text} {unique_texts[3]}",
    }


def test_preserves_text_when_host_has_only_near_duplicates(spark):
    text = generate_prose("mirrored", 300)
    rows = [
        (n, "http://mirror.example/", f"<p>{text} {n}") for n in (0, 0, 1, 2, 3, 4, 5)
    ]
    assert_same_rows(
        run_extraction(spark, rows), [(n, url, f"{text} {n}") for n, url, _ in rows]
    )


@pytest.mark.parametrize("shard_pages", [256, 10])
def test_detects_boilerplate_in_small_sections_and_alongside_near_duplicates(
    spark, shard_pages
):
    notice, article, cases = (
        generate_prose("notice", 25),
        generate_prose("story", 300),
        [],
    )
    for n in range(40):
        unique_text = generate_prose(n, 60)
        lang = "fr" if n < 6 else "en"
        page = f"<p>{unique_text}<p>{notice if n < 6 else ''}"
        cases.append((f"http://folders.example/{lang}/{n}", page, unique_text))
        cases.append(
            (f"http://declared.example/{n}", f'<html lang="{lang}">{page}', unique_text)
        )
        text = unique_text if n < 15 else f"{article} {n}"
        cases.append((f"http://mirror.example/{n}", f"<p>{text}<p>{notice}", text))
    # In near duplicates the article is indistinguishable from boilerplate, so both are kept.
    cases = [
        (url, page, text + f" {notice}" * (article in text))
        for url, page, text in cases
    ]
    extended_parts = [article, notice, generate_prose("update", 30)]
    cases.append(
        (
            "http://mirror.example/longer",
            "<p>".join(extended_parts),
            " ".join(extended_parts),
        )
    )
    for n in range(5):
        cases.append(
            (
                f"http://folders.example/drafts/{n}",
                f"<p>{article} {n}",
                f"{article} {n}",
            )
        )
    result_df = run_extraction(
        spark, [(0, url, page) for url, page, _ in cases], shard_pages=shard_pages
    )
    assert_same_rows(result_df, [(0, url, text) for url, _, text in cases])


@pytest.mark.parametrize("shard_pages", [256, 1])
def test_infers_article_container_from_other_pages_on_host(spark, shard_pages):
    rows, expected = [], []
    for n in range(20):
        article = [generate_prose(f"{n} {part}", 30) for part in "ab"]
        comments = [generate_prose(f"{n} {part}", 150 if n < 3 else 5) for part in "cd"]
        page = "<table><td class=a><p>{}<p>{}<td class=b><p>{}<p>{}".format(
            *article, *comments
        )
        rows.append((n, "http://a.example/", page))
        expected.append((n, "http://a.example/", " ".join(article)))
    assert_same_rows(run_extraction(spark, rows, shard_pages=shard_pages), expected)


def test_heavily_duplicated_row_does_not_affect_other_pages_on_host(spark):
    cases = [
        (n, f"http://a.example/{n}", *generate_page("flat", n, n)) for n in range(12)
    ]
    cases += cases[:1] * 1500
    result_df = run_extraction(spark, [row[:3] for row in cases], shard_pages=20)
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in cases])


def test_layout_only_steps_do_not_shuffle_text(spark, tmp_path):
    # Use one long random word per page so it cannot compress to fewer than n_bytes.
    rng, n_bytes = random.Random(1), 50_000
    rows = [(n, "http://a.example/", rng.randbytes(n_bytes).hex()) for n in range(20)]
    pages_dir = str(tmp_path / "pages")
    spark.createDataFrame(rows, PAGE_SCHEMA.names).write.parquet(pages_dir)
    with rows_moved(spark) as metrics:
        assert_same_rows(
            extract_main_text(spark.read.parquet(pages_dir), shard_pages=5), rows
        )
    # The text is shuffled three times compressed, and once uncompressed at twice that size.
    assert 0 < metrics["shuffled_bytes"] < 6.5 * n_bytes * len(rows)


def test_large_host_shuffles_text_once_with_small_per_word_overhead(spark, tmp_path):
    rng, n_words = random.Random(1), 20_000
    rows = [
        (n, "http://a.example/", rng.randbytes(3 * n_words).hex(" ", 3))
        for n in range(20)
    ]
    pages_dir = str(tmp_path / "pages")
    tables_before = spark.catalog.listTables()
    spark.createDataFrame(rows, PAGE_SCHEMA.names).write.parquet(pages_dir)
    with rows_moved(spark) as metrics:
        assert_same_rows(
            extract_main_text(spark.read.parquet(pages_dir), shard_pages=5), rows
        )
    # A compressed word takes under 4 bytes and its short hash under 2. A full hash would take 8.
    assert 0 < metrics["shuffled_bytes"] < 6.5 * n_words * len(rows)
    assert spark.catalog.listTables() == tables_before


def test_short_hash_collisions_are_not_treated_as_repeated_text(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "SHORT_HASH_BITS", 1)
    cases = [
        (n, f"http://a.example/{n}", *generate_page("opaque", n, n)) for n in range(24)
    ]
    result_df = run_extraction(spark, [row[:3] for row in cases], shard_pages=6)
    assert_same_rows(result_df, [(n, url, article) for n, url, _, article in cases])


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(n, 30) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><p>&nbsp;</p>": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<p>a&amp;b &lt;i&gt; &#233;&#x1F600;\t\n c<br>d <b>in</b>line": "a&b <i> é😀 c d inline",
        '<P title="a > b">x<SCRIPT>"</p>"</SCRIPT>y<!-- <p>z --></P><style>p{}': "xy",
        "<p>seen<span hidden>not</span><p style='display: none'>not</i></div><p>too<a": "seen too",
        '<main><h1>Top</h1><article class="has-ads"><h2 id="related-work">Related work</h2>'
        '<pre>x <span class="comment"># why</span></pre></article>': "Top Related work x # why",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<p>".join(paragraphs): " ".join(paragraphs),
    }
    rows = [(None, None, page) for page in cases] * 2
    assert_same_rows(
        run_extraction(spark, rows), [(None, None, text) for text in cases.values()] * 2
    )
    assert run_extraction(spark, []).collect() == []


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search(
            "<article>(.*?)(</article>|$)", page["html"] or "<article>", re.S
        )[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.html_extraction(spark, sample_dir), expected)


@pytest.mark.parametrize("length", [1, 2, 3, 6])
def test_suffix_array_counts_match_brute_force(length):
    rng = random.Random(length)
    streams = [[rng.randrange(2) for _ in range(rng.randrange(25))] for _ in range(12)]
    ngrams = [
        [tuple(s[i : i + length]) for i in range(len(s) - length + 1)] for s in streams
    ]
    expected = [
        max(
            (
                sum(ngram in other for other in ngrams)
                for ngram in stream_ngrams[max(i - length + 1, 0) : i + 1]
            ),
            default=1,
        )
        for stream, stream_ngrams in zip(streams, ngrams)
        for i in range(len(stream))
    ]
    stream_ids = np.repeat(np.arange(len(streams)), list(map(len, streams)))
    assert (
        count_sharing_streams(np.array(sum(streams, [])), stream_ids, length).tolist()
        == expected
    )
