"""Generate a small dataset of edge-case values, with low cardinality so ties and duplicates are common.

All names, addresses and phone numbers are synthetic test data, and much of the text is
deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from meterlake.schema import CUSTOMERS, SUPPLIERS, TRANSACTIONS
from tests.support import INF, NAN, delivery_types, write_table

RUN_DATES = [
    "2024-01-05",
    "2024-06-28",
    "2024-07-05",
    "2024-10-04",
    "2024-11-01",
    "2025-01-03",
]
DELIVERY_DATES = [
    "2025-01-10",
    "2025-01-17",
    "2025-02-07",
    "2025-02-14",
    "2025-03-21",
    "2025-05-09",
]
NAMES = [
    "josé PÉREZ",
    "Jose Perez",
    "ana-lucía o'NEIL",
    "  óscar  ñandú ",
    'la "güera", s.a.s.',
    "tab\tdentro",
    "línea\nrota",
    "barra\\",
    "Zoé ⚡",
    "\U0001f50c enchufe",
    "Ａncho",
    " ",
]
CUSTOMER_TYPES = ["residencial", "Residencial ", "PEQUEÑA empresa", "público"]
REGIONS = ["costa BRUMA", "Sierra Añil", " "]
BAD_EMAILS = [
    " a@x.co",
    "a@x.c",
    "josé@x.co",
    "a@x.co\n",
    "@x.co",
    "a..b@x..co",
    "A1@X.CO",
]
EDGE_CASE_PHONES = [
    "573001234567",
    "+573001234567",
    "abcdefghij",
    "300123456",
    "⚡⚡3001234567",
    "0123456789",
]
NUMERIC_STRINGS = [
    *[
        "12.5",
        "12,5",
        "1,000",
        " 7 ",
        "\t3",
        "-2,5",
        "+.5",
        "5.",
        "1e3",
        "2E-2",
        "0",
        "0.005",
        "-0.015",
    ],
    *[
        "16777217",
        "1e15",
        "999999999999999",
        "MIL",
        "Dieciséis",
        "cero",
        "dieciseis",
        " dos",
    ],
    *[
        "treinta y uno",
        "1.234,56",
        "12f",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "$ 5",
        "٣",
        "\t",
        " ",
    ],
]
DATE_STRINGS = [
    *[
        "2025-01-08",
        "2025-1-9",
        " 2025-02-01 ",
        "2025-01-17 23:59:59",
        "2025-02-06T23:00:00-05:00",
    ],
    *[
        "2025-03-20 tarde",
        "2024-12-11",
        "2024-12-10",
        "2025",
        "2025-5",
        "2025-02-30",
        "2025-13",
    ],
    *["07/05/2025", "20250108", "2025-01-08x", "2025-01 10:00", "ayer", " "],
]
COMMENTS = [
    "Revisión del año, revisión",
    'Plan "noche"; ver actas\\2024',
    "DESAGÜE desagüe pago2pagos",
    "queja\r\nurgente",
    " ",
    "medidor " * 3000 + "final",
]
AMOUNTS = [100.0, 100.0, 100.0, 250.5, 90.0, 1000.0, 12.25, 0.0, -50.0, NAN, INF, -INF]
KWH_VALUES = [1.0, 1.0, 2.0, 2.5, 8.0, 64.0, 0.0, -1.0, NAN, INF]

_HEADER = "transaccion_id;cliente_id;proveedor_id;fecha;valor;consumo_kwh;comentarios"
CSV_FILES = {
    "plain.csv": [
        _HEADER,
        "1;2;3;2025-01-08;1.5;2;true",
        "4;;6;2025-01-09 10:00:00;3;-2;FALSE",
    ],
    "plain copy+1.csv": [
        _HEADER,
        "1;2;3;2025-01-08;1.5;2;true",
        "4;;6;2025-01-09 10:00:00;3;-2;FALSE",
    ],
    "_swapped.csv": [
        _HEADER,
        "4;;6;2025-01-09 10:00:00;3;-2;FALSE",
        "1;2;3;2025-01-08;1.5;2;true",
    ],
    "año%20.csv": [
        "",
        "  ",
        _HEADER,
        '7;8;9;2025-02-30; 1 ;1,5;"a;b \\"c\\""',
        "TOTAL;2",
        _HEADER,
        "1;2;3;4;5;6;7;8",
        " 1;2;3;;;;",
        "+1;99999999999999999999;-3;;;;",
        '"10";"";;;;;"' + "largo; " * 3000 + '"',
        " ",
        "\t",
        ";;;;;;",
    ],
    "reordered.csv": [
        " VALOR ;canal;;Cliente_ID;valor",
        "1;web;;x;2",
        "3;web;;5;4",
        "6;web",
    ],
    "days.csv": [
        "fecha;hora",
        "2025-01-08;2025-01-08T10:00:00.5Z",
        "2024-02-29;2025-01-08 24:00:00",
    ],
    "header only.csv": [_HEADER],
    "blank.csv": ["", " "],
}


def write_edge_case_tables(folder: Path, size: int = 600, seed: int = 7) -> str:
    """Write all tables to ``folder`` and return its path. Transaction tables have about ``size`` rows."""
    choice = random.Random(seed).choice

    def sample_with_missing(values: list):
        return choice([None, ""]) if choice(range(12)) == 0 else choice(values)

    def sample_id(cardinality: int, hot_key: int | None = None) -> int | None:
        """Return an ID wider than 32 bits, occasionally null. Use ``hot_key``, if set, a third of the time."""
        roll = choice(range(15))
        return (
            None
            if roll == 0
            else 2**33
            + (hot_key if hot_key and roll <= 5 else choice(range(cardinality)))
        )

    def sample_business_date() -> date | None:
        base_date = choice(
            [date(2023, 12, 29), *(date(2024, month, 1) for month in range(1, 13))]
        )
        typical_date = base_date + timedelta(days=choice([0, 0, 1, 3, 4]))
        return choice(
            [
                None,
                date(1970, 1, 1),
                date(2042, 5, 5),
                date(2024, 12, 31),
                *[typical_date] * 26,
            ]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rows[::7]

    emails = [f"c{n}@x.co" for n in range(60)] + ["C1@X.CO"]
    phones = [f"30012345{n:02d}" for n in range(60)]
    customers = [
        (
            2**33 + choice(range(40)),
            choice(NAMES),
            choice(CUSTOMER_TYPES),
            choice(emails),
            choice(phones),
            choice(RUN_DATES),
        )
        for _ in range(size // 10)
    ]
    customers += [(*row[:-1], choice(RUN_DATES)) for row in customers[::3]]
    customers += [
        (n, "X", "Y", "todos@x.co", f"{n:010d}", RUN_DATES[0])
        for n in range(min(size, 21))
    ]
    suppliers = [
        (2**33 + choice(range(6)), choice(NAMES), choice(REGIONS), choice(RUN_DATES))
        for _ in range(size // 40)
    ]
    transactions = [
        (
            sample_id(size),
            sample_id(50, hot_key=1),
            sample_id(8, hot_key=2),
            sample_business_date(),
            choice(AMOUNTS),
            choice(KWH_VALUES),
            sample_with_missing(COMMENTS[:-1]) if n % 100 else COMMENTS[-1],
            choice(RUN_DATES),
        )
        for n in range(size)
    ]
    transactions = with_duplicates(transactions)
    dwh_transactions = [row for row in transactions if row[-1] in RUN_DATES[2:5]]
    dwh_transactions += [(*row[:-1], "2024-12-06") for row in transactions[:3]]
    dwh_transactions += [
        (*row[:4], 1.0, *row[5:])
        for row in transactions[:20]
        if row[-1] == RUN_DATES[5]
    ]
    for entity, rows in (
        (CUSTOMERS, with_duplicates(customers)),
        (SUPPLIERS, with_duplicates(suppliers)),
    ):
        write_table(folder, entity.table, entity.curated_types, rows)
    write_table(folder, TRANSACTIONS.table, TRANSACTIONS.curated_types, transactions)
    write_table(
        folder, "dwh_transacciones", TRANSACTIONS.curated_types, dwh_transactions
    )
    manual_entries = [
        (2**33 + n, "Ñandú", "Y", "mano@x.co", "0", RUN_DATES[n % 6])
        for n in range(38, size // 10)
    ]
    write_table(
        folder,
        "dwh_clientes",
        CUSTOMERS.curated_types,
        with_duplicates(customers[::2]) + manual_entries,
    )

    extracts = {
        CUSTOMERS: [
            (
                sample_id(70),
                sample_with_missing(NAMES),
                sample_with_missing(CUSTOMER_TYPES),
                sample_with_missing(emails[:20] + BAD_EMAILS),
                sample_with_missing(phones[:12] + EDGE_CASE_PHONES),
            )
            for _ in range(size // 4)
        ],
        SUPPLIERS: [
            (sample_id(9), sample_with_missing(NAMES), sample_with_missing(REGIONS))
            for _ in range(size // 20)
        ],
        TRANSACTIONS: [
            (
                sample_id(size * 2),
                sample_id(80, hot_key=55),
                sample_id(8, hot_key=2),
                sample_with_missing(DATE_STRINGS),
                sample_with_missing(NUMERIC_STRINGS),
                sample_with_missing(NUMERIC_STRINGS),
                sample_with_missing(COMMENTS[:-1]) if n % 100 else COMMENTS[-1],
            )
            for n in range(size)
        ],
    }
    for entity, rows in extracts.items():
        delivery_rows = [
            (*row, choice(DELIVERY_DATES)) for row in with_duplicates(rows)
        ]
        write_table(
            folder,
            entity.extract,
            delivery_types(entity),
            with_duplicates(delivery_rows),
        )

    # Line numbers are non-contiguous, with a stride that varies by file.
    lines = [
        (name, 5 + i * len(name) * 5000, text)
        for name, texts in (CSV_FILES.items() if size else ())
        for i, text in enumerate(texts)
    ]
    line_types = {"archivo": "string", "num_linea": "bigint", "texto": "string"}
    write_table(folder, "lineas_csv", line_types, lines[::-1])

    # Multiline records, some malformed; one file ends with an unterminated quoted field.
    header = ",".join(TRANSACTIONS.columns)
    records = [
        "",
        header,
        '1,2,3,2025-01-02,"1,5",dos," sí',
        "",
        header,
        '""a"" \\"',
        " ",
    ]
    records += ['x,+2,,,,,di "no"', '4,,,,,,"a"b', "5,6", '"7","","","","","",""']
    records += ['8,,,,,,"sin cerrar', "9,,,,,,"]
    files = {"a.csv": records, "b.csv": records[:-2], "c.csv": [header]} if size else {}
    lines = [
        (name, 9000 * n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts)
    ]
    write_table(folder, "lineas_multilinea", line_types, lines)
    channels = [None, "", ' Web, "app" ', "007"]
    channel_rows = [
        (channels[n % 4], *row, "2025-06-06")
        for n, row in enumerate(extracts[TRANSACTIONS])
    ]
    channel_types = {"canal": "string", **delivery_types(TRANSACTIONS)}
    write_table(folder, "transacciones_canal_ext", channel_types, channel_rows)

    timestamps = [
        None,
        datetime(2024, 3, 31, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 0, 0, 1),
    ]
    events = [(choice(range(5)), choice(timestamps)) for _ in range(size // 30)]
    write_table(folder, "events", {"event_id": "bigint", "ts": "timestamp_ntz"}, events)
    doubles = [None, 0.1, -2.5, 16777217.0, NAN, INF]
    order_lines = [
        (
            choice(range(5)),
            choice([None, 1, 16777217]),
            choice(doubles),
            choice(doubles),
        )
        for _ in range(size // 20)
    ]
    measure_types = {
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
    }
    write_table(
        folder, "lineitem", {"l_orderkey": "bigint", **measure_types}, order_lines
    )
    return str(folder)
