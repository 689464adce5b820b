"""Jobs that load and refresh the warehouse. Each is safe to interrupt and rerun."""
