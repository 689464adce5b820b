"""Analytics beyond the standard reports: engagement over time, genres and linked accounts."""
