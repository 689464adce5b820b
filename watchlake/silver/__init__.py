"""Silver layer: raw strings parsed into typed tables with resolved foreign keys.

Keys are derived from the source data (`user_key` is the registration's serial ID, and a genre is
keyed by its name), so results never depend on load order.
"""
