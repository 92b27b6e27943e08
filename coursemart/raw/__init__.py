"""The raw layer: source files ingested as is, with lineage and an audit of every load."""
