"""Table operations, the loads, exports and analytics over the raw tables."""
