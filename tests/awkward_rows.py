"""Small input tables with a high rate of edge-case values and duplicate keys.

All names, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import utc

ACCOUNT_IDS = [*(f"u{n}" for n in range(12)), "u0", "u0", "u0", " u1", "U2", "", None]
CONTENT_IDS = [*(f"c{n}" for n in range(14)), "c0", "c0", "c0", "c1 ", "", None]
COUNTRIES = [
    "México",
    " México ",
    "México",
    "Perú",
    "chile",
    "Costa Rica",
    "",
    " ",
    None,
]
PLANS = [
    "Premium",
    " Premium",
    "Con Publicidad",
    "Gratis",
    "premium",
    "Gratis\t",
    "",
    None,
]
NAMES = ["Ana Ejemplo", " Bo Muestra ", "Ñ\tÑ", 'Quote " \\ Slash', "😀", "null", ""]
GENRES = [
    "Pop",
    " Pop ",
    "pop",
    "Rock",
    "Ópera",
    "Zarzuela",
    "Ring",
    "Self",
    "😀",
    "￮",
    "",
    " ",
]
ARTISTS = [
    "Al",
    "Ali",
    " Natalia Ali ",
    "a_i",
    "50%",
    "A\\l",
    "li",
    "x" * 301,
    "😀 Band",
    "😀",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
    "2023-12-31 23:59:59",
    "2024-01-01T00:30:00+01:00",
    "2026-12-31T23:30:00-01:00",
    "2031-05-05",
    "1500-03-01 10:00:00",
    "2024-02-30 10:00:00",
    "2024-09-01 24:00:00",
    "2024-9-1",
    "2024-09-01 10:00:00\n",
    "01/09/2024",
    "",
    None,
]
DURATIONS = [
    "83 min",
    "1:23:00",
    "4:10",
    "83",
    "min",
    "2.1.5 min",
    "-1:30",
    "4:",
    "1" * 45,
    "",
    None,
]
PERCENTAGES = [
    "87%",
    "90",
    "89.995%",
    "0.875",
    "1%",
    "-3",
    "100",
    "n/d",
    "1e2",
    "999.995",
    "",
    None,
]
AMOUNTS = [
    "$4.99",
    "EUR 13.49",
    "59.960,00 COP",
    "-4.995",
    "4.99.",
    "99999999.995",
    " ",
    None,
]
METADATA = [
    '{"ad_duration_sec": 15, "advertiser": "Acme"}',
    '{"advertiser": "Acm\\u0065", "ad_duration_sec": "15"}',
    '{"ad_duration_sec": 7.505, "advertiser": " Acme"}',
    '{"ad_duration_sec": 1e1, "advertiser": ""}',
    '{"ad_duration_sec": null, "advertiser": "' + "N" * 250 + '"}',
    '{"ad_duration_sec": 30, "advertiser": null}',
    '{"ad_duration_sec": "15s", "advertiser": "Only Rejected"}',
    '{"ad_duration_sec": true}',
    '{"nested": {"ad_duration_sec": "x", "advertiser": "Nested"}}',
    '{"ad_duration_sec": "x", "advertiser": "Cut Off"',
    None,
]
ARRIVAL_TIMES = [
    utc("2024-08-01"),
    utc("2024-08-31 23:59:59.999999"),
    utc("2024-09-01"),
    None,
]
DAYS = [
    datetime(2024, month, day)
    for month, day in [(2, 29), (3, 1), (8, 31), (9, 1), (9, 2), (9, 23), (9, 30)]
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_datetime() -> datetime:
        return pick(DAYS) + timedelta(hours=pick([0, 5, 6, 18, 23]))

    def make_timestamp_str(timestamp: datetime) -> str | None:
        formats = ["{} {}"] * 6 + [
            "{}T{}Z",
            " {} {} ",
            "{} {}.005",
            "{}T{}-06:00",
            "{}T{}.5+15:59",
        ]
        return (
            pick(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.15
            else pick(formats).format(*str(timestamp).split())
        )

    def make_delimited_str(values: list[str]) -> str | None:
        return pick(
            [",".join(rng.choices(values, k=size)) for size in (0, 1, 1, 3)] + [None]
        )

    def make_raw_rows(serial_id_column: str, count: int, row_factory) -> list[dict]:
        return [
            {serial_id_column: n, "fecha_ingesta": pick(ARRIVAL_TIMES), **row_factory()}
            for n in range(count)
        ]

    def make_registration() -> dict:
        email = f"person{rng.randrange(40)}@example.org"
        return {
            "user_id": pick(ACCOUNT_IDS),
            "nombre": pick([*NAMES, *NAMES, None]),
            "email": pick(
                [
                    email,
                    email,
                    f" {email.upper()} ",
                    "Ñ@example.org",
                    "u1",
                    "",
                    " ",
                    None,
                ]
            ),
            "fecha_registro": make_timestamp_str(random_datetime()),
            "pais": pick(COUNTRIES),
            "tipo_suscripcion": pick(PLANS),
        }

    def make_catalog_row() -> dict:
        return {
            "content_id": pick(CONTENT_IDS),
            "titulo": pick(
                ["Same", " Same ", "Other", "a | b", "Élan", "😀", "￮", "", None]
            ),
            "tipo": pick(
                ["video", "music", "music", "Video", " video", "t" * 51, "", None]
            ),
            "genero": make_delimited_str([*GENRES, "g" * 201]),
            "director_artista": make_delimited_str(ARTISTS),
            "anio": pick(
                ["1999", " +2020 ", "-5", "", " ", None] * 3 + ["2020.0", "2147483648"]
            ),
            "duracion": pick(DURATIONS),
            "descripcion": pick([' "quoted",\r\nbroken\\ ', "", None]),
        }

    def make_streaming_log() -> dict:
        start = random_datetime()
        seconds = pick([0, 9, 10, 18, 3600, 3600, 18000, 18001, -60, 40 * 86400])
        return {
            "user_id": pick([*ACCOUNT_IDS, "stranger"]),
            "content_id": pick([*CONTENT_IDS, "unlisted"]),
            "timestamp_inicio": make_timestamp_str(start),
            "timestamp_fin": pick(
                [make_timestamp_str(start + timedelta(seconds=seconds))] * 6 + [None]
            ),
            "dispositivo": pick(
                ["Smart Phone", "iPad", " TV ", "tv", "Web", "Car", "", " ", None]
            ),
            "tiempo_visto_pct": pick(PERCENTAGES),
        }

    def make_impression() -> dict:
        ad_index = rng.randrange(len(METADATA))
        return {
            "impression_time": make_timestamp_str(random_datetime()),
            "ad_id": pick(
                [f"a{ad_index // 2}"] * 30 + [f"rare{rng.randrange(99)}", "", None]
            ),
            "user_id": pick([*ACCOUNT_IDS, "stranger"]),
            "content_id": pick([*CONTENT_IDS, "unlisted"]),
            "ad_placement": pick(["pre-roll", " MID-ROLL ", "p" * 51, "", None]),
            "clicked": pick(["true", " Y ", "1", "false", "sí", "true\t", "", None]),
            "metadata_raw": METADATA[ad_index],
        }

    def make_subscription() -> dict:
        return {
            "subscription_id": pick([f"s{rng.randrange(40)}"] * 9 + [None]),
            "user_id": pick([*ACCOUNT_IDS, "stranger"]),
            "plan_type": pick(PLANS),
            "start_date": make_timestamp_str(pick(DAYS[:2])),
            "end_date": pick([make_timestamp_str(DAYS[0]), None]),
            "payment_status": pick(
                ["active", " Active ", "ACTIVE", "expired", "s" * 51, None]
            ),
            "payment_amount": pick(AMOUNTS),
            "currency": pick([" usd ", "EUR", "", None]),
        }

    def make_edits(key_column: str, **column_values: list) -> list[dict]:
        rows = [
            {
                "edit_id": edit_id,
                key_column: pick([3, rng.randrange(45), rng.randrange(45)]),
                "operation_type": pick(
                    ["INSERT", "UPDATE", "UPDATE", "DELETE", "update"]
                ),
                **{
                    name: pick([*choices, None])
                    for name, choices in column_values.items()
                },
                "changed_by": pick(["portal", None]),
                "changed_at": utc(str(random_datetime())),
                "received_at": pick(ARRIVAL_TIMES),
            }
            for edit_id in range(120)
        ]
        return rows + rng.choices(rows, k=15)

    genre_tree = [
        (1, "Music", None),
        (2, "Pop", 1),
        (3, "Rock", 2),
        (4, "Pop", 3),
        (5, "Ópera", 99),
        (6, "Self", 6),
        (7, "Ring", 8),
        (8, "Loop", 7),
        (9, "Zarzuela", 7),
        (10, "pop", 4),
    ]
    return {
        "user_registrations": make_raw_rows("raw_id", 40, make_registration),
        "raw_catalog_data": make_raw_rows("raw_catalog_id", 36, make_catalog_row),
        "raw_streaming_logs": make_raw_rows("raw_log_id", 600, make_streaming_log),
        "raw_ad_impressions": make_raw_rows("raw_impression_id", 250, make_impression),
        "raw_subscription_data": make_raw_rows(
            "raw_subscription_id", 120, make_subscription
        ),
        "genre_tree": [
            dict(zip(("genre_id", "genre_name", "parent_genre_id"), r))
            for r in genre_tree
        ],
        "playlists": [
            {
                "playlist_id": n,
                "user_key": rng.randrange(20),
                "playlist_name": pick(NAMES),
                "created_at": pick(ARRIVAL_TIMES),
            }
            for n in range(40)
        ],
        "playlist_items": [
            {
                "playlist_item_id": n,
                "playlist_id": pick([rng.randrange(4), rng.randrange(45)]),
                "content_key": rng.randrange(40),
                "item_position": pick([-2000, -1, 0, 1, 1, 2, 1023, 1024, 2**31 - 1]),
            }
            for n in range(150)
        ],
        "user_edits": make_edits(
            "user_key",
            full_name=NAMES,
            email=["New@example.org"],
            country_name=COUNTRIES,
            plan_name=PLANS,
            active=[True, False],
        ),
        "subscription_edits": make_edits(
            "subscription_key",
            source_user_id=ACCOUNT_IDS,
            plan_name=PLANS,
            start_date=[date(2024, 2, 29), date(1, 1, 1)],
            end_date=[date(9999, 12, 31)],
            payment_status=["active", " Odd ", ""],
            payment_amount=[Decimal("0.00"), Decimal("-99999999.99")],
        ),
        "content_edits": make_edits(
            "content_key",
            title=NAMES,
            content_type=["video", "Odd"],
            release_year=[-1, 2024],
            duration_minutes=[Decimal("1.10")],
        ),
    }
