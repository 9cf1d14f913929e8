"""Reports built on the warehouse star schema."""
