"""Sinks: the load ledger, the bronze writer, the incremental loader and state upserts."""
