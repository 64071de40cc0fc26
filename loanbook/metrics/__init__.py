"""Portfolio metrics. Each takes a full or sliced `Book` and returns a DataFrame."""
