"""Training labels derived from households' subsequent purchases."""
