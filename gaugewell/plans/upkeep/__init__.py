"""Table maintenance queries and their reference SQL."""
