"""App store data: keyword screening and chart listings."""
