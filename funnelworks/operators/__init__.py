"""Read-side jobs: dashboard, report, views, analytics, quality, identity, learning."""
