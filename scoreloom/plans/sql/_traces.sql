SELECT DISTINCT ON (trace_id) * FROM traces
