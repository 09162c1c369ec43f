"""App co-visit graph construction and community detection."""
