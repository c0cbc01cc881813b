"""Time-series aggregation and reshaping queries and their reference SQL."""
