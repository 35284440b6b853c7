"""Domain-independent utilities for joining, ordering and materializing data at cluster scale."""
