"""Serving layer for analysts and applications: five business views, four materialized aggregates."""
