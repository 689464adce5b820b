"""The gold layer: a star schema of six dimension tables and three fact tables."""
