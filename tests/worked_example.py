"""A small synthetic test dataset and its hand-calculated expected results.

Bo and Cy share a user_id, so their events count twice. Ana's two sessions of the film overlap, so
the ad impression in the overlap counts twice. Ad q has two variants, so each of its impressions
joins to both. The data also covers rounding ties, ranking ties, and one session that predates the
date dimension.
"""

from __future__ import annotations

from tests.support import utc


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_ad_metadata(advertiser: str, duration_sec: int) -> str:
    return f'{{"advertiser": "{advertiser}", "ad_duration_sec": {duration_sec}}}'


INPUT_TABLES = {
    "user_registrations": _rows(
        "raw_id user_id nombre email fecha_registro pais tipo_suscripcion",
        (1, "a", "Ana", "a@example.org", "2024-08-01", "Chile", "Premium"),
        (2, "b", "Bo", "b@example.org", "2024-09-05", None, "Gratis"),
        (3, "b", "Cy", "c@example.org", "2024-08-15", "Chile", "Gratis"),
        (4, "d", "Di", "d@example.org", None, "Perú", "Con Publicidad"),
    ),
    "raw_catalog_data": _rows(
        "raw_catalog_id content_id titulo tipo genero director_artista anio duracion",
        (1, "f", "Film", "video", "Drama, Comedy", "X, Y", "2020", "90 min"),
        (2, "s", "Song", "music", "Pop", "Z", "2021", "3:30"),
        (3, "n", "Blank", "video", None, None, None, "10"),
    ),
    "raw_streaming_logs": _rows(
        "raw_log_id user_id content_id timestamp_inicio timestamp_fin dispositivo tiempo_visto_pct",
        (1, "a", "f", "2024-09-28 20:00:00", "2024-09-28 21:00:00", "TV", "90%"),
        (2, "a", "f", "2024-09-28 20:30:00", "2024-09-28 20:30:18", "TV", "10.01"),
        (3, "b", "s", "2024-09-30 08:00:00", "2024-09-30 08:00:04.5", "Phone", "1"),
        (4, "a", "n", "2024-09-30 08:10:00", None, None, "50"),
        (5, "a", "s", "2023-12-31 23:00:00", "2023-12-31 23:30:00", "TV", "0.4"),
    ),
    "raw_ad_impressions": _rows(
        "raw_impression_id ad_id user_id content_id impression_time clicked metadata_raw",
        (1, "p", "a", "f", "2024-09-28 20:30:10", "yes", _make_ad_metadata("Acme", 15)),
        (
            2,
            "p",
            "stranger",
            "f",
            "2024-09-28 22:00:00",
            "no",
            _make_ad_metadata("Acme", 15),
        ),
        (3, "q", "a", "n", "2024-09-30 09:00:00", None, _make_ad_metadata("Bolt", 30)),
        (4, "q", "b", "s", "2024-09-29 10:00:00", "1", None),
        (5, "r", "a", "f", "yesterday", "1", _make_ad_metadata("Acme", 20)),
    ),
    "raw_subscription_data": _rows(
        "raw_subscription_id subscription_id user_id plan_type start_date end_date payment_status",
        (1, "s1", "a", "Premium", "2024-08-01", None, "active"),
        (2, "s1", "a", "Premium", "2024-08-01", None, "active"),
        (3, "s2", "d", "Con Publicidad", "2024-07-10", "2024-08-30", "expired"),
        (4, "s3", "d", "Gratis", "2024-08-31", "2024-09-29", "expired"),
    ),
    "playlists": _rows(
        "playlist_id user_key playlist_name",
        (1, 1, "Mix"),
        (2, 2, "Empty"),
        (3, 99, "Nobody's"),
    ),
    "playlist_items": _rows(
        "playlist_item_id playlist_id content_key item_position",
        *[(1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 99, 2), (4, 1, 2, 3)],
    ),
    "user_edits": _rows(
        "edit_id user_key operation_type full_name changed_at",
        (1, 1, "UPDATE", "Anna", utc("2024-09-29")),
        (2, 4, "DELETE", None, utc("2024-09-29")),
        (3, 4, "UPDATE", "Gone", utc("2024-09-30")),
    ),
    "subscription_edits": _rows(
        "edit_id subscription_key operation_type payment_status changed_at",
        (1, 1, "UPDATE", "pending", utc("2024-09-29")),
        (2, 1, "UPDATE", "cancelled", utc("2024-09-30")),
    ),
}
