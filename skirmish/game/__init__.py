"""Game pipeline logic as plain DataFrame transforms, shared by the batch and streaming jobs."""
