"""Data sources and sinks: the shop's input tables, CSV files and the table store."""
