"""Storage layer: the published warehouse and scratch tables on shared storage."""
