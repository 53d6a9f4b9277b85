"""Record linkage for hospital ids and measures that refer to the same entity."""
