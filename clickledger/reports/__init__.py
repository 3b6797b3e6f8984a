"""Reports over the warehouse tables. Each takes DataFrames and returns a DataFrame."""
