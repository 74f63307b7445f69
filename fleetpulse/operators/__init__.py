"""DataFrame operators of the traffic job. Each takes and returns DataFrames."""
