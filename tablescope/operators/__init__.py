"""DataFrame → DataFrame operators: cleaning, quality, profiling, chart data, questions."""
