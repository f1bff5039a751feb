"""Multi-step jobs that write to storage, such as the daily run."""
