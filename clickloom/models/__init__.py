"""Models built on the features: purchase prediction and evaluation, clustering and recommendation."""
