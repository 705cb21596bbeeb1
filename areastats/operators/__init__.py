"""DataFrame-level building blocks shared by the indicator jobs."""
