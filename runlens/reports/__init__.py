"""Read-only analyses of metric records, lifecycle events and logs."""
