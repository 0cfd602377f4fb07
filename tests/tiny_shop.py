"""A synthetic shop dataset small enough to compute every expected result by hand."""

from datetime import date, datetime

from tillhouse import schemas

FEB_27 = date(2026, 2, 27)
FEB_28 = date(2026, 2, 28)
MAR_1 = date(2026, 3, 1)
MON = date(2026, 3, 2)
TUE = date(2026, 3, 3)
WED = date(2026, 3, 4)
JANUARY = datetime(2026, 1, 1)
FEBRUARY = datetime(2026, 2, 1)
FIRST_PAGE = """{"total_pages": 2, "total_records": 3,
    "data": [{"pedido_id": 1, "valor_unitario": "4,5 BRL"}, {"pedido_id": 1}]}"""


def timestamp_at_second(second: int) -> datetime:
    return datetime(2026, 3, 4, 9, 0, second)


TINY_SHOP = {
    schemas.CUSTOMERS: [
        (1, "Ana", "111", None, "Vila A", "SP", "2025-01-01", "Revenda", MON),
        (1, "Ana", "111", "a@x.example", "Vila B", "SP", "2025-01-01", "Revenda", WED),
        (2, "Ana", "111", None, None, None, "2025-6-1", None, WED),
        (3, "Rui", "222", "A@x.example", "", None, "junk", None, WED),
        (4, "Bia", "333", None, None, None, None, None, WED),
        (4, "Eva", "444", None, None, None, None, None, WED),
        (5, "Zé", None, None, None, None, None, None, WED),
    ],
    schemas.PRODUCTS: [
        (7, "Pá", "Jardim", "R$ 10,50", "S", MON),
        (8, "Kit", None, "a combinar", "x", MON),
        (9, "Rodo", "Jardim", "4", "0", MON),
    ],
    schemas.ORDER_LINES: [
        (1, 10, 1, 7, "2026-02-28 10:00:00", 1, 10.0, MON),
        (2, 11, 3, 9, "2026-03-01", 2, 2.5, MON),
        (1, 10, 1, 7, "2026-02-28 10:00:00", 1, 10.0, WED),
        (2, 11, 3, 9, "2026-03-01", 6, 2.5, WED),
        (3, 12, 2, 8, "2026-03-01", None, 5.0, WED),
        (3, 13, 4, 99, "junk", 1, 1.0, WED),
        (None, 13, None, 7, "2026-03-01", 0, 3.0, WED),
    ],
    schemas.API_ORDERS: [
        (10, 1, 7, "1/3/2026", "2026-03-01T12:00:00", "pago", 3, 0.1, 1, MON),
        (10, 1, 7, "1/3/2026", "2026-03-01T06:00:00", "pendente", 3, 0.1, 1, TUE),
        (20, 6, 9, "2026-03-01T22:00:00-03:00", None, "PAGO", 1, 4.0, 1, TUE),
    ],
    schemas.QUOTES: [
        ("pá", None, 7.0, "X", "Esgotado", "A", FEB_27),
        ("Pá", None, 21.0, "Y", "sim", "B", FEB_27),
        ("pá", None, 14.0, "X", "Esgotado", "A", FEB_28),
        ("pá", None, 14.0, "X", "sim", "A", MON),
        ("Pá", None, 1.0, None, None, "fallback", MON),
    ],
    schemas.STORED_HISTORY: [
        (1, 1, "Ana", "111", None, None, None, None, "Consumidor", JANUARY, None),
        (2, 1, "Ana", "111", None, None, None, None, "Revenda", FEBRUARY, None),
        (3, 3, "Rui", "222", None, None, None, None, None, JANUARY, FEBRUARY),
    ],
    schemas.LOAD_REPORTS: [
        (1, "raw_itens_pedido", WED, 1, JANUARY, 1),
        (2, "raw_itens_pedido", WED, 1, FEBRUARY, 3),
        (3, "raw_itens_pedido", WED, 2, JANUARY, 2),
        (4, "raw_produtos", MON, 1, JANUARY, 4),
    ],
    schemas.API_REQUESTS: [
        (1, 1, WED, 1, timestamp_at_second(1), timestamp_at_second(1), 429, 7, None),
        (
            2,
            1,
            WED,
            1,
            timestamp_at_second(2),
            timestamp_at_second(2),
            200,
            None,
            FIRST_PAGE,
        ),
        (3, 1, WED, 2, timestamp_at_second(3), timestamp_at_second(3), 404, None, None),
        (4, 2, WED, 1, timestamp_at_second(4), timestamp_at_second(4), 401, None, None),
    ],
}
