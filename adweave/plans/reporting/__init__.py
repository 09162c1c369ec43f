"""Campaign, delivery, engagement and cohort reports."""
