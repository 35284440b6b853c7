"""Restartable multi-stage jobs that persist their results in a `TableStore`."""
