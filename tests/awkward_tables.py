"""Small edge-case source tables with nulls, duplicates, ties, boundary values and malformed text.

All data, including the corrupted text, is synthetic. Each column is sampled from a small pool of
values with a fixed seed, so collisions and ties are common.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from math import inf, nan

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_random = random.Random(7)


def _generate_rows(count: int, *pools: Sequence) -> list[tuple]:
    """Generate rows by sampling one value from each pool, with about 10% nulls."""
    return [
        tuple(
            _random.choice(pool) if _random.random() > 0.1 else None for pool in pools
        )
        for _ in range(count)
    ]


def _generate_keyed_rows(keys: Sequence, *pools: Sequence) -> list[tuple]:
    """Generate one row for each entry in ``keys``, in random order."""
    rows = [(key, *row) for key, row in zip(keys, _generate_rows(len(keys), *pools))]
    return _random.sample(rows, len(rows))


def _with_hot_key(keys: Sequence, count: int) -> list:
    """Sample keys with replacement, skewed so that the first key makes up about a third."""
    return [keys[0]] * (count // 3) + _random.choices(keys, k=count - count // 3)


_ORDER_IDS = [f"order-{number}" for number in range(400)]
_AMOUNTS = [
    Decimal(text)
    for text in "0 0.01 0.05 350 700 750 1500 5522 15000 100000 -20.25".split()
]
_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 31, 23),
    datetime(2023, 4, 1, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
]
_NUMERIC_STRINGS = [
    *[
        "0",
        "0.0",
        "3",
        "8",
        "10.9",
        "11",
        "30",
        "79",
        "80.0",
        "101",
        "-1",
        "+2.5",
        ".5",
        "7.",
    ],
    *[
        "8e1",
        " 4.25 ",
        "72.5",
        "1e999",
        "1,25",
        "81d",
        "80/100",
        "0x10",
        "1_0",
        "Infinity",
    ],
    *["5\n", "\t5", "tbd", " unknown", "none ", "N/A", "nan", "", "  ", "²", "-", "."],
]
_TEXTS = [
    *[
        "plain",
        "PLAIN",
        " plain",
        "plain ",
        "Über",
        "über",
        'say "hi", twice',
        "two\nlines",
    ],
    *[
        "cr\r\nlf",
        "back\\slash",
        '"',
        "#hash",
        "",
        " ",
        "null",
        "NA",
        "\N{SLICE OF PIZZA}",
        "ｚ",
    ],
]
_VENUE_IDS = [f"venue-{number}" for number in range(200)] + ["", " venue-1", "VENUE-2"]
_VENUE_NAMES = [
    *[
        "Кафе Уют",
        "кафе  уют",
        f"КАФЕ{NO_BREAK_SPACE}УЮТ\t",
        "Чай\N{IDEOGRAPHIC SPACE}и кофе",
    ],
    *["Пышки, №1", "Ёлка\N{LINE SEPARATOR}", "очень длинное " * 500, *_TEXTS],
]
_HOURS = [
    *[
        "ежедневно, круглосуточно",
        " Ежедневно,  Круглосуточно",
        "пн-пт круглосуточно",
        "",
    ],
    *["ежедневно, круглосуточно; перерыв 03:00–04:00", "ежедневно, 10:00–22:00"],
]
_BILL_TEXTS = [
    *[
        "Средний счёт: 100–101 ₽",
        "Средний счёт:101–102 ₽",
        "средний счёт: от 300 ₽",
        ":",
        "",
    ],
    *[
        "Чашка кофе: 150–250 ₽ на 2 гостей",
        "Бокал пива: 1 000 ₽",
        "по запросу",
        "0",
        "007",
    ],
    *["Счёт: 2147483647", "Счёт: 2147483648", "Счёт: 0–3000000000", "9" * 400],
]
_ENTRIES = [
    *[
        "0",
        "-0",
        "+5",
        "5",
        "007",
        " 12\t",
        f"{NO_BREAK_SPACE}13",
        "42",
        "-3",
        "2.5",
        "1e3",
        "²",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775809",
        "",
        " ",
        "1 2",
    ],
    *[f"a 1{NO_BREAK_SPACE}b  22\n-3 +4 a 1", "word " * 2000 + "7"],
]

EDGE_CASE_TABLES = {
    "shop_users": _generate_keyed_rows(
        range(120), range(50), ["north", "south", "North", "east", "запад"]
    ),
    "shop_orders": _generate_keyed_rows(
        _ORDER_IDS,
        _with_hot_key(range(125), 600),
        ["Доставлено"] * 5 + ["Отменено"] * 3 + ["доставлено", "Создано"],
        _TIMESTAMPS,
    ),
    "order_items": _generate_keyed_rows(
        _with_hot_key([*_ORDER_IDS, "stray"], 700), [1, 2], _AMOUNTS, _AMOUNTS[:4]
    ),
    "order_payments": _generate_keyed_rows(
        _with_hot_key([*_ORDER_IDS, "stray"], 900),
        [0, 1, 2, 3, 4],
        ["денежный перевод", "промокод", "банковская карта", "Промокод"],
        [0, 1, 1, 2],
    ),
    "order_reviews": _generate_keyed_rows(
        _with_hot_key([*_ORDER_IDS, "stray"], 700),
        [-15, 0, 1, 2, 4, 5, 5, 6, 9, 10, 45, 50],
    ),
    "new_games": _generate_keyed_rows(
        range(1, 2400, 3),
        _TEXTS,
        ["PS", "ps", " PS", "X", "A", "B", "C", "D", "E", "unknown"],
        ["1999", "2000.0", "2006", " 2006.0 ", "2.013e3", "2014", "2006.5", "N/A"],
        ["Action", "ACTION", "Puzzle ", "tbd"],
        *[_NUMERIC_STRINGS] * 6,
        ["E", " T", "none", "K-A"],
    ),
    "rest_info": _generate_keyed_rows(
        range(5, 1405, 2),
        _with_hot_key(_VENUE_IDS, 900),
        _VENUE_NAMES,
        ["кафе", " КАФЕ", "бар,паб", "ресторан", "столовая", "не указано", ""],
        [f"улица,{space}{number}" for number in range(14) for space in (" ", "\n ")],
        [
            "Центральный округ",
            "Северо-Западный округ",
            "юго-восточный",
            "Южный",
            "юго-центральный",
        ],
        _HOURS,
        [-1.0, 0.0, 2.9, 3.0, 4.0, 4.1, 4.1, 4.3, 4.3, 4.4, 4.5, 5.0, 5.1, nan, inf],
        [0, 1, 1, 2],
        [None, None, -400, 0, 4, 5, 20, 21, 40, 40, 41, 75, 999, 1000, 1288],
    ),
    "rest_price": _generate_keyed_rows(
        range(400),
        _with_hot_key(_VENUE_IDS, 900),
        ["низкие", "Средние ", "выше  среднего", "высокие", "особые", "акция", None],
        _BILL_TEXTS,
        [0, 300, 450, 500, 1250, 35000],
        [60, 200],
    ),
    "bank_information": _generate_keyed_rows(
        _with_hot_key(range(250), 300) + [1, 1],
        [350, 500, 655, 660, 850],
        [0, 1, 5, 10, 128],
        [-2500.5, 0.0, 2500.0, 52500.0, 61234.56, 97499.5, nan, -inf],
        [1, 2, 2, 3, 4],
        [1],
        [0, 1],
        [0.1 * step + 5000 * (step % 7) for step in range(40)] + [inf],
        [0, 0, 0, 1, 1, 2],
    ),
    "clients_information": _generate_keyed_rows(
        [*range(240), 0, 1, 7, 300],
        _TEXTS,
        _TEXTS,
        ["Город", "город", "Город ", ""],
        ["М", "Ж"],
        [18, 19, 20, 37, 38, 55, 91, 92],
    ),
    "grade_book": _generate_keyed_rows(
        range(0, 450, 3),
        _with_hot_key(
            [f"student {number}" for number in range(60)] + ["", "нет в журнале"], 200
        ),
        [[], [None], [5], [5, 5], [2, None, 4], [3, 4, 5], [0], [-2, 1], [5] * 500],
    ),
    "typed_entries": _generate_keyed_rows(
        range(0, 800, 2), _with_hot_key(range(60), 200), _ENTRIES
    ),
}
