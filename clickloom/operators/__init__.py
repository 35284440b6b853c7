"""DataFrame-to-DataFrame operators.

Unless documented otherwise, an operator's `actions` argument is the cleaned log of one observation window, as
returned by `cleaning.clean_window`, and `log` is the raw log.
"""
