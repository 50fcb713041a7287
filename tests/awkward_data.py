"""A small synthetic dataset of edge cases: boundary values, nulls, unusual ids and malformed lines."""

import random

from muletrace.sources.csv_files import DATA_FIELDS, SOURCE_HEADER
from muletrace.sources.schemas import RECORD_SCHEMA
from tests.support import assign_tx_ids, make_tx

EDGE_CASE_IDS = [
    "",
    " ",
    "C1 ",
    " C1",
    "c1",
    "m7",
    "Ｍ7",
    "Ｃ1",
    "😀",
    "é",
    "é",
    'C"1',
    "#C1",
    "NULL",
    "C" * 500,
]
TYPES = (
    ["TRANSFER"] * 4
    + ["CASH_OUT"] * 4
    + ["PAYMENT", "CASH_IN", "transfer", "CASH_OUT ", "DÉBIT", ""]
)
AMOUNTS = [
    100.0,
    100.0,
    90.0,
    110.0,
    90.01,
    109.99,
    99.0,
    121.0,
    1.1,
    1.0,
    0.99,
    0.0,
    -5.0,
    500.0,
    9e12,
]
BALANCES = [0.0, -0.0, 9.0, 9.99, 10.0, 11.0, 49.99, 50.0, -1.0] + [5000.0] * 30
EDGE_CASE_NUMBERS = [
    *(
        "1.25E7",
        "7.75",
        "-7.75",
        " 5.00 ",
        "+3",
        ".5",
        "5.",
        "1e-2",
        "007",
        "2147483647.9",
        "2147483648",
    ),
    *(
        "n/a",
        "NaN",
        "Infinity",
        "12.5d",
        "0x10",
        "1_0",
        "1e999",
        "١٢",
        "\t5",
        "5 5",
        ".",
        "e5",
        "-",
        " ",
        "",
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for all five input tables."""
    rng = random.Random(seed)
    transactions = assign_tx_ids(
        _inject_nulls(
            rng,
            _generate_mixed_transactions(rng, 420)
            + _generate_ring_transactions(rng)
            + _generate_similar_senders(rng),
        ),
        2**32,
    )
    return {
        "tx_edges": transactions,
        "account_nodes": _generate_nodes(rng),
        "tx_feed": _generate_feed(rng, transactions),
        "tx_labels": _generate_labels(rng, transactions),
        "csv_lines": _generate_csv_lines(
            rng,
            _inject_nulls(
                rng,
                _generate_mixed_transactions(rng, 200)
                + _generate_ring_transactions(rng),
            ),
        ),
    }


def _random_account_id(rng):
    random_value = rng.random()
    if random_value < 0.08:
        return rng.choice(EDGE_CASE_IDS)
    return f"C{rng.randrange(6 if random_value < 0.3 else 260)}"


def _generate_mixed_transactions(rng, count):
    rows = []
    while len(rows) < count:
        sender = _random_account_id(rng)
        receiver = sender if rng.random() < 0.05 else _random_account_id(rng)
        step = rng.choice([*range(-1, 7), *range(22, 28), 170, 171, 552, 553, 744])
        row = make_tx(
            sender,
            receiver,
            step,
            rng.choice(AMOUNTS),
            rng.choice(TYPES),
            rng.choice(BALANCES),
        )
        rows += [row] * (2 if rng.random() < 0.05 else 1)
    return rows


def _ring_sizes():
    return enumerate([2, 3, 3, 4, 4, 5, 6, 15, 16])


def _generate_ring_transactions(rng):
    rows = []
    for ring, size in _ring_sizes():
        members = [f"R{ring}-{i}" for i in range(size)]
        rows += [
            make_tx(members[i - 1], members[i], 10 + i, 1000.0) for i in range(size)
        ]
        rows += [
            make_tx(*rng.choices(members, k=2), rng.randrange(8, 18), 0.1)
            for _ in range(3)
        ]
        rows += [
            make_tx(members[0], "M1", 30, 10.0, "CASH_OUT")
            for _ in range(rng.randrange(2, 5))
        ]
        rows += [
            make_tx(
                members[1],
                f"R{rng.randrange(9)}-0",
                40,
                rng.choice([50.0, 50.0, None, 5000.0]),
            )
        ]
    return rows


def _generate_similar_senders(rng):
    rows = []
    for sender in range(70):
        for merchant in rng.sample(
            ["M1", *(f"M{rng.randrange(2, 9)}" for _ in range(5))], rng.randint(1, 4)
        ):
            rows.append(
                make_tx(f"L{sender}", merchant, rng.randrange(1, 4), 20.0, "PAYMENT")
            )
    return rows


def _inject_nulls(rng, rows):
    nullable_cols = [
        name for name in RECORD_SCHEMA.names if not name.startswith("name_")
    ]
    return [
        row | {name: None for name in nullable_cols if rng.random() < 0.015}
        for row in rows
    ]


def _generate_nodes(rng):
    ring_nodes = [
        (f"R{ring}-{i}", 2**40 + ring)
        for ring, size in _ring_sizes()
        for i in range(size + 1)
    ]
    other_ids = [f"C{i}" for i in range(3, 280)] + EDGE_CASE_IDS
    return ring_nodes + [
        (account_id, rng.choice([None, 7, 7, 0, -1, rng.randrange(60)]))
        for account_id in other_ids
    ]


def _generate_feed(rng, existing_rows):
    intra_ring_rows = [make_tx(f"R{ring}-0", f"R{ring}-1", 800) for ring in (0, 3)]
    new_rows = (
        _inject_nulls(rng, _generate_mixed_transactions(rng, 300))
        + intra_ring_rows
        + [make_tx("C0", f"N{n}", 5) for n in range(9)]
    )
    new_rows += [
        make_tx(None, "N20"),
        make_tx("N21", None),
        make_tx(None, None),
        *(make_tx("C2", "N22", None) for _ in range(15)),
    ]
    replayed_rows = [row | {"amount": 1.5} for row in rng.sample(existing_rows, 40)]
    rows = [
        row | {"batch_no": rng.choice([1, 2, 3, 7])}
        for row in assign_tx_ids(new_rows, 2**33) + replayed_rows
    ]
    return rows + rng.choices(rows, k=60)


def _generate_labels(rng, transactions):
    label_values = [0, 0, 0, 0, 1, None]
    tx_ids = [row["tx_id"] for row in transactions if rng.random() < 0.7]
    return [
        (tx_id, rng.choice(label_values), rng.choice(label_values))
        for tx_id in [*tx_ids, 5]
    ]


def _generate_csv_lines(rng, records):
    def make_csv_line(record):
        fields = [
            "" if record[name] is None else str(record[name])
            for name in RECORD_SCHEMA.names
        ]
        if rng.random() < 0.35:
            fields[rng.choice([2, 4, 5, 7, 8])] = rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.1:
            fields[0] = rng.choice(["7.75", "-0.5", "1e1", "2147483648", "h3"])
        return ",".join([*fields, rng.choice("01"), "0"])

    malformed_lines = [
        *(
            "",
            "   ",
            "\t",
            SOURCE_HEADER,
            "," * 10,
            "," * 9,
            "," * 11,
            "1;TRANSFER;5",
            "x" * 5000,
        ),
        ",".join([*DATA_FIELDS, "0", "0"]),
        '1,"TRANSFER,5,"C1",1,\\,C2\\",1,1,0,0',
        "#1,PAYMENT,5,C\x001,1,1,C2,1,1,,",
    ]
    lines = [make_csv_line(record) for record in records] + malformed_lines * 2
    rng.shuffle(lines)
    files = {
        "ledger_1.csv": [SOURCE_HEADER, *lines[:200]],
        "../ledger 2+é.txt": [SOURCE_HEADER, *lines[200:-20]],
        "": [SOURCE_HEADER, *lines[-20:]],
        "only_header.csv": [SOURCE_HEADER],
        "unlabelled.csv": [",".join(DATA_FIELDS), *lines[:3]],
        "padded.csv": [SOURCE_HEADER + " ", *lines[:3]],
        "marked.csv": ["\N{ZERO WIDTH NO-BREAK SPACE}" + SOURCE_HEADER, *lines[:3]],
        "late_header.csv": ["", SOURCE_HEADER, *lines[:3]],
    }
    missing_first_line_rows = [
        ("headless.csv", 2, SOURCE_HEADER),
        ("headless.csv", 3, make_csv_line(records[0])),
    ]
    return [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ] + missing_first_line_rows
