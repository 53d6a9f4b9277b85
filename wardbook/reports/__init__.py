"""Read-only analyses of the star schema; each runs on raw extracts or on a published warehouse."""
