"""Column expressions: dates, text cleaning, labels and geodesic distance."""
