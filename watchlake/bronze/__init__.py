"""The bronze layer: batches of raw data, ingested unchanged and exactly once."""
