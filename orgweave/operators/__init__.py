"""DataFrame operators of the company graph: each takes and returns DataFrames."""
