"""Models trained on historical platform data: ad click prediction and content recommendations.

Both are tables built with aggregations and joins, so they scale with ads, users and content items.
"""
