"""Analysis steps: each takes DataFrames and returns DataFrames."""
