"""Jobs that maintain the user history table and derive exposure and retention metrics from it."""
