"""General-purpose distributed operators with no advertising-specific logic."""
