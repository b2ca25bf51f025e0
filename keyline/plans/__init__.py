"""Query plans: each job as a function from input DataFrames to a DataFrame."""
