"""DataFrame-to-DataFrame operators: ordering, row rules, dimension and fact
loads, price history, integrity checks and client identity."""
