import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.slow_quotes import QUOTE_EXTRACTORS, TreeBuilder, reference_parse_page
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    run_sql,
    collect_sorted_rows,
)
from tillhouse.operators.markup import Layout, ParsedPage, extract_records
from tillhouse.plans.ingestion import competitor_prices
from tillhouse.sources.price_pages import LAYOUT_CHAIN, extract_quotes
from tillhouse.sql_text import expand_placeholders

SUCCESSFUL_DOWNLOADS_SQL = """
    SELECT fetch_id, html FROM paginas_precos WHERE http_status = 200 AND html IS NOT NULL
"""
DAILY_PAGES_SQL = expand_placeholders("""
    SELECT fetch_id, page.url, page.dt, html
    FROM paginas_precos AS page JOIN ${price_page_downloads} USING (fetch_id)
    WHERE ok ORDER BY page.dt
""")


@pytest.fixture(params=["odd_rows", "supplied"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd_rows" else get_dataset_path("sf0.01")


@pytest.mark.parametrize(
    ("strategy", "query"),
    [
        ("A", competitor_prices.html_table_quotes),
        ("B", competitor_prices.html_card_quotes),
        ("C", competitor_prices.html_composite_quotes),
        ("fallback", competitor_prices.html_fallback_quotes),
    ],
)
def test_each_layout_matches_reference_parser(spark, data_dir, strategy, query):
    expected = [
        (fetch_id, position, *quote)
        for fetch_id, html in run_sql(data_dir, SUCCESSFUL_DOWNLOADS_SQL)[1]
        for position, quote in enumerate(reference_parse_page(html, [strategy])[1], 1)
    ]
    assert expected
    assert_same_rows(query(spark, data_dir).collect(), expected)


def test_scraping_job_loads_quotes_and_quarantines_rejected_pages(
    spark, data_dir, warehouse
):
    quotes, rejected, fallback_count = [], [], 0
    for fetch_id, url, day, html in run_sql(data_dir, DAILY_PAGES_SQL)[1]:
        strategy, page_quotes = reference_parse_page(html)
        quotes += [
            (fetch_id, position, *quote, strategy, day)
            for position, quote in enumerate(page_quotes, 1)
        ]
        rejected += [] if page_quotes else [(fetch_id, url, strategy, html, day)]
        fallback_count += len(page_quotes) * (strategy == "fallback")
    loaded = competitor_prices.ingest_competitor_prices(
        spark, data_dir, warehouse.root.path
    )
    assert_same_rows(loaded.collect(), quotes)
    assert_same_rows(warehouse.quarantine("rejected_pages").read().collect(), rejected)
    assert_same_rows(
        competitor_prices.rejected_price_pages(spark, data_dir).collect(), rejected
    )
    check_results = warehouse.audit("check_results", "raw_precos_concorrentes").read()
    totals = collect_sorted_rows(
        check_results.groupBy("check_name", "severity").sum("failures")
    )
    assert ("check_fallback_quotes", "warn", fallback_count) in totals
    assert ("check_rejected_pages", "error", len(rejected)) in totals
    assert ("check_load_reconciles", "error", 0) in totals


def test_layout_drift(spark, data_dir):
    page_counts = Counter()
    quote_counts = Counter()
    switch_counts = Counter()
    pages_per_day = Counter()
    last_strategy = {}
    for _, url, day, html in run_sql(data_dir, DAILY_PAGES_SQL)[1]:
        strategy, page_quotes = reference_parse_page(html)
        pages_per_day[day] += 1
        page_counts[day, strategy] += 1
        quote_counts[day, strategy] += len(page_quotes)
        switch_counts[day, strategy] += last_strategy.get(url, strategy) != strategy
        last_strategy[url] = strategy
    expected = [
        (*key, n, quote_counts[key], switch_counts[key], n / pages_per_day[key[0]])
        for key, n in page_counts.items()
    ]
    assert_same_rows(
        competitor_prices.html_layout_drift(spark, data_dir).collect(), expected
    )


def test_extracts_records_with_custom_layout(frame):
    layout = Layout("list", "ul", ("li.offer",), {"price": "b"}, {"sku": "data-sku"})
    html = "<UL><li class=offer data-sku=7><b>1</b></li><li>ad</li></UL>"
    records = extract_records(
        frame([(1, html), (2, None)], "id int, html string"), [layout]
    )
    assert collect_sorted_rows(records, "id", "layout", "row_pos", "sku", "price") == [
        (1, "list", 1, "7", "1"),
        (2, None, None, None, None),
    ]


def test_malformed_html_does_not_fail_or_hang(frame):
    # Deliberately malformed synthetic pages.
    fragments = (
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>",
        "</p>",
        "<a b='c' =",
        "<b>x</i>",
    )
    pages = frame(
        [("<p>7</p>" + fragment * 30_000,) for fragment in fragments], "html string"
    )
    assert collect_sorted_rows(extract_quotes(pages), "preco") == [(7.0,)] * len(
        fragments
    )
    corrupt_pages = frame(
        [(b"<p>\xff7</p>",), (b"<p>&#" + b"9" * 5000 + b";</p>",)], "html binary"
    )
    quotes = extract_quotes(corrupt_pages.selectExpr("string(html) AS html"))
    assert collect_sorted_rows(quotes, "preco", "parser_strategy") == [
        (None, "nenhuma"),
        (7.0, "fallback"),
    ]


def test_oversized_entity_decodes_to_replacement_character(frame):
    # A deliberately malformed synthetic page.
    oversized, padded = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    cells = f"<p class=pc-cat>{padded}{oversized}</p><p class=pc-price>3</p><p class=pc-stock></p>"
    card = f"<div class=price-card data-product='Pá{oversized}'>{cells}</div>"
    pages = frame(
        [(f"<!-- {oversized} --><div id=price-grid>{card}</div>",)], "html string"
    )
    actual = collect_sorted_rows(
        extract_quotes(pages), "parser_strategy", "produto_nome", "categoria", "preco"
    )
    assert actual == [("B", "Pá\ufffd", "A\ufffd", 3.0)]


def random_markup(rng, depth):
    """Generate random, correctly nested HTML that exercises parser edge cases."""
    leaves = [
        "",
        " ",
        "7,5",
        "a (b)",
        "&nbsp;x&#32;",
        "&lt;p&gt;",
        "1 < 2",
        "&",
        "<!-- <p>3 -->",
    ]
    leaves += [
        "<br>",
        "<IMG alt='>' src=a/b/>",
        "<i/>",
        "<?x 4?>",
        "<Script a='>'>5<b></SCRIPT >",
    ]
    if depth == 0 or rng.random() < 0.25:
        return rng.choice(leaves)
    classes = [
        "nome categoria\tpreco concorrente estoque",
        "pc-cat pc-price pc-stock col-loja col-item col-valor col-disp",
        "produto-row price-card comparativo",
        "Nome price-cards",
    ]
    attributes = [f'class="{rng.choice(classes)}"', f"CLASS = '{rng.choice(classes)}'"]
    attributes += [
        "id=tabela-precos",
        'ID="price-grid"',
        "data-store",
        "data-product='a\"&amp;>'",
    ]
    tag = rng.choice(["tr", "TR", "tbody", "div"])
    inner_html = "".join(
        random_markup(rng, depth - 1) for _ in range(rng.randrange(1, 3))
    )
    return (
        f"<{tag}\n{' '.join(rng.sample(attributes, 3))}>{inner_html}</{tag.lower()} >"
    )


def test_parser_matches_standard_parser_on_random_html():
    rng, match_counts = random.Random(1), Counter()
    for _ in range(5000):
        html = random_markup(rng, 5)
        root, page = TreeBuilder(html).root, ParsedPage(html, {})
        actual = [
            (node.tag, node.attributes, page.text(node)) for node in page.elements
        ]
        expected = [(node.tag, node.attributes, node.text) for node in root.below()]
        assert actual == [node for node in expected if node[0] != "script"], html
        for layout in LAYOUT_CHAIN:
            competitors = [record.get("concorrente") for record in layout.records(page)]
            assert competitors == [
                quote[3] for quote in QUOTE_EXTRACTORS[layout.name](root)
            ], html
            match_counts[layout.name] += bool(competitors)
    assert all(match_counts.values())


def test_tag_cache_size_is_bounded():
    tag_cache = {}
    page = ParsedPage("".join(f"<p id={i}>x</p>" for i in range(10_000)), tag_cache)
    assert [node.attributes["id"] for node in page.elements] == list(
        map(str, range(10_000))
    )
    assert len(tag_cache) <= 2_000


def test_arrow_batch_size_is_bounded_without_truncating_pages(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    # Synthetic pages: the first is 5 MB and the rest are 100 kB each.
    pages = spark.range(0, 200, 1, 1).selectExpr(
        "repeat('x', if(id = 0, 5000000, 100000)) html"
    )
    lengths = extract_records(pages, []).selectExpr("length(html)")
    assert collect_sorted_rows(lengths) == [(100_000,)] * 199 + [(5_000_000,)]

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    map_in_arrow = type(pages).mapInArrow
    monkeypatch.setattr(
        type(pages),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, get_batch_sizes, "size long"),
    )
    assert max(size for (size,) in extract_records(pages, []).collect()) < 6_000_000
