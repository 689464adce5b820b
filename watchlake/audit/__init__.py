"""Change data capture (CDC) and audit history for users, subscriptions and content."""
