"""Composed plans: the cleaning chain and its error reports, the batch load,
the analytical views and the business reports."""
