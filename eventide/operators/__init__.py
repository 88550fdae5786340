"""DataFrame operators of the ingestion dataflow; each takes and returns DataFrames."""
