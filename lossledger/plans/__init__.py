"""The jobs and reports, each a function from input tables to a DataFrame."""
