"""Small edge-case input tables that are far dirtier than real data.

All values, including names, tax IDs and malformed text, are synthetic. They are sampled from
small pools, so ties, duplicates and conflicting records are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from tillhouse import schemas

NAN, INF = float("nan"), float("inf")
IDS = [None, -3, 0, 1, 1, 1, 2, 3, 4, 5, 6, 7, 10, 2**53 + 1, 2**63 - 1]
CPFS = [
    None,
    "",
    "111.111.111-11",
    "11111111111",
    "111.111.111-11 ",
    "000.000.000-00",
    "sem cpf",
]
CPFS += [f"222.333.444-0{digit}" for digit in range(5)]
TEXTS = [None, None, "", " ", "Ana", "ana", "Zé", "Zé", "�", "\U0001f381", "a\nb", '"']
EMAILS = [
    None,
    "",
    "a@loja.example",
    " A@LOJA.example",
    "sem.email@balcao.example",
    "b@loja.example",
]
SEGMENTS = [None, "", "Consumidor", "Revenda", "Corporativo"]
DATES = [
    None,
    "",
    "2025",
    "2025-1-2",
    "2025-01-02",
    "2025-12-31",
    "2025-02-30",
    " 2025-01-02",
]
DATES += [
    "2025-01-02\n",
    "2025-01-02 10:00:00",
    "02/01/2025",
    "0000-01-01",
    "2024-02-29",
]
TIMES = DATES + [
    "2026-01-05T23:59:59.999999",
    "2026-1-6 1:2:3.5",
    "2026-01-06 24:00:00",
    "08:33:18",
]
TIMES += [
    "2026-01-06 10:00:60",
    "2026-01-06 10:00",
    "2026-01-06 10:00:00.1234567",
    "31/2/2026",
]
TIMES += [
    "2026-01-06T23:30:00-03:00",
    "2026-01-07T01:00:00+05:30",
    "2026-01-06T12:00:00Z",
    "7/1/2026",
]
TIMES += [
    "2026-01-06T12:00:00+25:00",
    "2026-01-06Z",
    "2026-01-06 10:00:0Z",
    "2026-01-06 10:00:0 ",
]
TIMES += [
    "2026-01-06 10:00:0.",
    "2025-03-09 02:30:00",
    "2026-02-20 12:00:00",
    "2026-01-09 08:00:00",
]
QUANTITIES = [None, 0, -2, 1, 1, 2, 3, 7, 2**31 - 1]
PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -1.5,
    9.99,
    9.99,
    10.0,
    0.1 + 0.2,
    5e-10,
    1.0000000005,
]
PRICES += [123456.78, 1e15 + 0.5, 8.489357060032714e16, 1e18, 1e300]
LIST_PRICES = [
    None,
    "",
    "a combinar",
    "R$ 41,90",
    "2.345,60",
    "-8.8",
    "- 8",
    "+3",
    "0",
    "12.",
    ".5",
]
LIST_PRICES += ["0.0000000005", "9" * 18, "9" * 19, "٣", "3x 13.92"]
NAMES = [None, "", "Trena X", " trena  x ", "Trena Y", "Trêna X", "Kit (2 peças)", "Pá"]
STATUSES = [
    None,
    "",
    "pago",
    "pago",
    "PAGO",
    "pago ",
    "pendente",
    "cancelado",
    "reembolsado",
]
HTTP_STATUSES = [None, 200, 200, 200, 200, 200, 200, 404, 429, 429, 500, 503]


def march_date(day: int) -> date:
    return date(2026, 3, day)


def generate_edge_case_tables(seed: int = 1) -> dict[schemas.InputTable, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)

    def sample_rows(count: int, *pools) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def add_row_ids(rows: list[tuple]) -> list[tuple]:
        return [(row_id, *row) for row_id, row in enumerate(rows, -5)]

    def march_dates(*days: int) -> list[date]:
        return [march_date(day) for day in days]

    keys = [None, *range(150)]
    event_times = [
        datetime(2026, 3, 6, 9) + timedelta(seconds=20 * step) for step in range(12)
    ]
    validity_times = [
        datetime(2025, 1, 2),
        datetime(2025, 1, 2, 10),
        datetime(2026, 1, 6, 1, 2, 3, 500000),
    ]
    validity_times += [datetime(2024, 1, 1), datetime(2025, 6, 1), datetime(2026, 2, 1)]
    sale_pools = IDS, IDS, TIMES
    customer_pools = IDS, TEXTS, CPFS, EMAILS, TEXTS, TEXTS
    tied_customer_pools = (
        [20, 21],
        ["Ana"],
        ["tie"],
        [None],
        [""],
        ["SP"],
        DATES[3:5],
        [None],
    )
    flags = [None, "1", "0", "S", "N", "s", " 1"]
    stores = [None, "Loja A", "loja a", "Loja B"]
    stock_statuses = [None, "Esgotado", " ESGOTADO ", "Pronta entrega"]
    strategies = ["A", "B", "C", "fallback"]
    quote_dates = [date(2026, 1, day) for day in (1, 2, 6, 7, 9)] + march_dates(6)
    validity_pools = validity_times, [None, None, *validity_times]
    request_pools = (
        range(6),
        march_dates(6, 7),
        [1, 1, *range(1, 8)],
        event_times,
        event_times,
    )
    response_pools = (
        HTTP_STATUSES,
        [None, 0, 7],
        [_random_response_body(rng) for _ in range(60)],
    )
    failed_request_pools = (
        [9],
        march_dates(7),
        [1],
        event_times,
        event_times,
        [None, 429, 500],
        [None, 3],
        [None],
    )
    urls = [f"https://loja.example/{number}" for number in range(8)]
    download_pools = (
        march_dates(5, 6, 7),
        urls,
        event_times,
        HTTP_STATUSES,
        [None, *PAGES],
    )
    successful_downloads = [
        (march_date(7), f"p{n}", event_times[0], 200, page)
        for n, page in enumerate(PAGES)
    ]
    batch_pools = (
        ["raw_clientes", "raw_produtos", "RAW_CLIENTES", "outra"],
        march_dates(2, 3, 9),
        range(3),
    )
    customers = sample_rows(
        60, *customer_pools, DATES, SEGMENTS, march_dates(3, 4, 6, 8)
    ) + sample_rows(12, *tied_customer_pools, march_dates(6, 8))
    return {
        schemas.CUSTOMERS: customers,
        schemas.PRODUCTS: sample_rows(
            40, IDS, NAMES, TEXTS, LIST_PRICES, flags, march_dates(2, 5)
        ),
        schemas.ORDER_LINES: sample_rows(
            300, keys, IDS, *sale_pools, QUANTITIES, PRICES, march_dates(2, 4, 7)
        ),
        schemas.API_ORDERS: sample_rows(
            250,
            keys,
            *sale_pools,
            TIMES,
            STATUSES,
            QUANTITIES,
            PRICES,
            [1, 2],
            march_dates(2, 3, 6),
        ),
        schemas.QUOTES: sample_rows(
            250, NAMES, TEXTS, PRICES, stores, stock_statuses, strategies, quote_dates
        ),
        schemas.STORED_HISTORY: sample_rows(
            70,
            range(60),
            *customer_pools,
            [None, march_date(1)],
            SEGMENTS,
            *validity_pools,
        ),
        schemas.API_REQUESTS: add_row_ids(
            sample_rows(220, *request_pools, *response_pools)
            + sample_rows(9, *failed_request_pools)
        ),
        schemas.PAGE_DOWNLOADS: add_row_ids(
            sample_rows(70, *download_pools) + successful_downloads
        ),
        schemas.LOAD_REPORTS: add_row_ids(
            sample_rows(40, *batch_pools, event_times[:2], [None, 0, 5, 12])
        ),
    }


def _random_response_body(rng: random.Random) -> str | None:
    invalid_values = [None, "12", 1.5, True, [1], {"a": 1}, 2**70]
    field_pools = {
        "pedido_id": [*range(140, 170), *invalid_values],
        "cliente_id": IDS + invalid_values,
        "produto_id": IDS,
        "data_pedido": [*TIMES, 20260106],
        "updated_at": TIMES,
        "status": [*STATUSES, False],
        "quantidade": [*QUANTITIES, 2**31],
        "valor_unitario": [
            9.99,
            12345678.5,
            7,
            "41.90 BRL",
            "-7,5",
            "2.345,60",
            "grátis",
            *invalid_values,
        ],
        "Status": ['"},{\n\U0001f381'],
    }
    orders = [
        {
            name: rng.choice(pool)
            for name, pool in field_pools.items()
            if rng.random() < 0.85
        }
        for _ in range(rng.randrange(4))
    ]
    body = json.dumps(
        {
            "data": orders + rng.sample([None, 3, "x", [], {}], rng.randrange(2)),
            "total_pages": rng.choice([None, "3", -1, 0, 1, 3, 7, 7]),
            "total_records": rng.choice([None, 1.5, len(orders), 9]),
        }
    )
    malformed_bodies = [
        None,
        "",
        body[:-9],
        body + " x",
        body + body,
        f"[{body}]",
        "{}",
        '{"data": {}}',
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.2 else f" {body}\n"


def _render_table_row(name: str, price: str) -> str:
    return (
        f"<tr class='par produto-row'><td class=nome>{name}</td><TD CLASS='categoria'>Jardim</TD>"
        f'<td class="preco-antigo">1</td><td class="preco">{price}</td>'
        '<td class="concorrente">Loja&nbsp;A&nbsp;</td><td class="estoque"><br>Esgotado</td></tr>'
    )


def _render_card(attributes: str, price: str) -> str:
    return (
        f'<div class="price-card" {attributes}><img alt="a > b"><span class="pc-cat"></span>'
        f'<p><span class="pc-price">{price}</span></p><span class="pc-stock">sim</span></div>'
    )


def _render_composite_row(item: str) -> str:
    return (
        f'<tr><td class="col-loja">Loja B</td><td class="col-item">{item}</td>'
        '<td class="col-valor">-7,5</td><td class="col-disp">a <!-- 9 --> b</td></tr>'
    )


_TABLE_HTML = _render_table_row("Trena <b> X</b>", "R$ 1.234,56") + _render_table_row(
    "P&aacute; &#49;", "sob consulta"
)
_CARDS_HTML = _render_card(
    'data-product=" Pá &amp; cia " DATA-STORE=Loja', "3"
) + _render_card("data-product", "4.5")
_ITEMS = [
    "Trena (refil) (Jardim)",
    "Trena(Jardim)",
    "Pá ( Casa )",
    "Pá ()",
    "a\nb (c)",
    "(só)",
]
_COMPOSITE_HTML = "".join(map(_render_composite_row, _ITEMS))
_SCRIPT_HTML = "<script>x='<tr class=produto-row>1'</script>"
_HEAD_HTML = f"<!DOCTYPE html><head><style>a{{top:1px}}</style>{_SCRIPT_HTML}</head>"
PAGES = [
    f'{_HEAD_HTML}<table id="tabela-precos">{_TABLE_HTML}<!-- {_TABLE_HTML} --></table>',
    f'<table id="tabela-precos"></table><table id="tabela-precos">{_TABLE_HTML}</table>',
    f'<table id="tabela&#45;precos">{_TABLE_HTML}</table>',
    f'<table id="tabela-precos">{_TABLE_HTML.replace("estoque", "Estoque", 1)}</table>',
    f'<div id="price-grid">{_CARDS_HTML}<div id=price-grid>{_CARDS_HTML}</div></div>{_CARDS_HTML}',
    f'<div id="price-grid">{_CARDS_HTML}</div><hr/><p id="price-grid">{_CARDS_HTML}</p>',
    f'<table class="larga comparativo"><thead><tr></tr></thead><tbody>{_COMPOSITE_HTML}</tbody></table>',
    f'<table class="comparativo">{_COMPOSITE_HTML}</table>',
    f'<div class=comparativo><tbody>{_COMPOSITE_HTML}</tbody></div><div id="price-grid">{_CARDS_HTML}</div>',
    "10 soltos <p>Só hoje: 2 < 3 por R$ 70,16</p><ul><li><i></i><b>Pá</b><b>&#53;</b></li></ul>",
    f"<html>{_HEAD_HTML}<body><p>Sem ofertas ٣</p></body></html>",
    "",
]
