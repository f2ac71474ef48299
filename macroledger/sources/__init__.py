"""Sources and sinks: input tables, responses, snapshots and the curated warehouse."""
