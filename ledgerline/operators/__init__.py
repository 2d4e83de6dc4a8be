"""DataFrame-to-DataFrame operators: cleaning, balances, quality, merge,
ranking, prefix sums, graph components, sketches and sampling."""
