"""Multi-step plans: the staged model build, exports and count upserts."""
