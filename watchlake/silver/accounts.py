"""Silver transformations for countries, plans, users and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchlake.functions.text import folded, is_one_of, literal, map_value
from watchlake.functions.times import written_date
from watchlake.operators.frames import first_per_key
from watchlake.silver import screens

# Country reference data: (name, ISO code, region).
COUNTRIES = (
    ("Costa Rica", "CR", "Central America"),
    ("México", "MX", "North America"),
    ("España", "ES", "Europe"),
    ("Argentina", "AR", "South America"),
    ("Colombia", "CO", "South America"),
    ("Chile", "CL", "South America"),
    ("Perú", "PE", "South America"),
    ("Ecuador", "EC", "South America"),
)

# Available subscription plans: (name, monthly price, description).
PLANS = (
    ("Premium", "14.99", "Acceso sin publicidad y contenido exclusivo"),
    ("Con Publicidad", "4.99", "Acceso al contenido con anuncios intercalados"),
    ("Gratis", "0.00", "Plan gratuito con limitaciones y publicidad"),
)


def iso_code(country_name: str) -> str:
    return map_value(country_name, {name: code for name, code, _ in COUNTRIES})


def country_region(country_name: str) -> str:
    return map_value(country_name, {name: region for name, _, region in COUNTRIES})


def plan_price(plan_name: str) -> str:
    price_expr = map_value(plan_name, {name: price for name, price, _ in PLANS})
    return f"CAST({price_expr} AS DECIMAL(10, 2))"


def known_plan(plan_name: str) -> str:
    """Build a SQL expression that returns the trimmed plan name, or null for an unknown plan."""
    is_known = is_one_of(f"trim({plan_name})", (name for name, _, _ in PLANS))
    return f"IF({is_known}, trim({plan_name}), NULL)"


def countries(registrations: DataFrame) -> DataFrame:
    """Return the distinct registration countries, with ISO code and region where known."""
    country_names = registrations.selectExpr("trim(pais) AS country_name").distinct()
    return country_names.filter("country_name != ''").selectExpr(
        "country_name",
        f"{iso_code('country_name')} AS iso_code",
        f"{country_region('country_name')} AS region",
    )


def subscription_plans(spark: SparkSession) -> DataFrame:
    values_sql = ", ".join(f"({', '.join(map(literal, plan))})" for plan in PLANS)
    return spark.sql(
        f"""SELECT plan_name, CAST(price AS DECIMAL(10, 2)) AS monthly_price, description
            FROM VALUES {values_sql} AS plans(plan_name, price, description)"""
    )


def users(registrations: DataFrame) -> DataFrame:
    """Deduplicate valid registrations by normalized email, keeping the first.

    `source_user_id` is not guaranteed to be unique.
    """
    cleaned = screens.REGISTRATIONS.accepted(registrations).selectExpr(
        "raw_id AS user_key",
        "user_id AS source_user_id",
        "trim(nombre) AS full_name",
        f"{folded('email')} AS email",
        "nullif(trim(pais), '') AS country_name",
        f"{known_plan('tipo_suscripcion')} AS plan_name",
        f"{plan_price('trim(tipo_suscripcion)')} AS plan_price",
        "registration_ts",
    )
    return first_per_key(cleaned, ["email"], "user_key").selectExpr(
        "*", "true AS active"
    )


def subscriptions(raw_subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Join each valid subscription with a known plan to every user matching its source user ID."""
    typed = screens.SUBSCRIPTIONS.accepted(raw_subscriptions).selectExpr(
        "raw_subscription_id",
        "subscription_id AS source_subscription_id",
        "user_id AS source_user_id",
        f"{known_plan('plan_type')} AS plan_name",
        f"{written_date('start_date')} AS start_date",
        f"{written_date('end_date')} AS end_date",
        f"{folded('payment_status')} AS payment_status",
        "amount AS payment_amount",
        "upper(trim(currency)) AS currency",
    )
    return (
        typed.filter("plan_name IS NOT NULL")
        .join(users.selectExpr("source_user_id", "user_key"), "source_user_id")
        .selectExpr("raw_subscription_id", "user_key", *typed.columns[1:])
    )
