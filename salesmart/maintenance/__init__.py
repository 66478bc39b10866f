"""Update stored tables incrementally, without a full rebuild."""
