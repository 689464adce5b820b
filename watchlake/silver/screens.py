"""Validation rules for raw tables. Invalid rows are quarantined and never fail the job."""

from __future__ import annotations

from watchlake.functions import ad_metadata, readings
from watchlake.functions.text import is_blank
from watchlake.functions.times import parse_timestamp
from watchlake.operators.screening import (
    ValidationRule,
    RowValidator,
    missing,
    unreadable,
)

REGISTRATIONS = RowValidator(
    identifiers=("user_id",),
    typed={"registration_ts": parse_timestamp("fecha_registro")},
    faults=(
        missing("nombre"),
        missing("email"),
        unreadable("fecha_registro", "registration_ts"),
    ),
)

CATALOG = RowValidator(
    identifiers=("content_id",),
    typed={
        "release_year": readings.parse_integer("anio"),
        "duration_outcome": readings.duration("duracion").outcome,
    },
    faults=(
        missing("titulo"),
        missing("tipo"),
        ValidationRule(
            "anio", "unreadable", f"release_year IS NULL AND NOT {is_blank('anio')}"
        ),
        ValidationRule("duracion", "overflow", "duration_outcome = 'overflow'"),
    ),
)

LOGS = RowValidator(
    identifiers=("user_id", "content_id"),
    typed={
        "start_ts": parse_timestamp("timestamp_inicio"),
        "end_ts": parse_timestamp("timestamp_fin"),
        "watched_pct": readings.percentage("tiempo_visto_pct").value,
    },
    faults=(
        missing("timestamp_inicio"),
        unreadable("timestamp_inicio", "start_ts"),
        unreadable("timestamp_fin", "end_ts"),
        ValidationRule("tiempo_visto_pct", "overflow", "watched_pct IS NULL"),
    ),
)

SUBSCRIPTIONS = RowValidator(
    identifiers=("subscription_id",),
    typed={
        "start_ts": parse_timestamp("start_date"),
        "end_ts": parse_timestamp("end_date"),
        "amount": readings.amount("payment_amount").value,
    },
    faults=(
        missing("start_date"),
        unreadable("start_date", "start_ts"),
        unreadable("end_date", "end_ts"),
        missing("payment_status"),
        ValidationRule("payment_amount", "overflow", "amount IS NULL"),
    ),
)

IMPRESSIONS = RowValidator(
    identifiers=("ad_id",),
    typed={
        "impression_ts": parse_timestamp("impression_time"),
        "bad_duration": ad_metadata.text_has_invalid_duration("metadata_raw"),
    },
    faults=(
        missing("impression_time"),
        unreadable("impression_time", "impression_ts"),
        ValidationRule("metadata_raw", "unreadable", "bad_duration"),
    ),
)

VALIDATORS = {
    "user_registrations": REGISTRATIONS,
    "raw_catalog_data": CATALOG,
    "raw_streaming_logs": LOGS,
    "raw_ad_impressions": IMPRESSIONS,
    "raw_subscription_data": SUBSCRIPTIONS,
}
