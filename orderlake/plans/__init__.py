"""Multi-step jobs that read, transform and publish tables. Each is safe to rerun if interrupted."""
