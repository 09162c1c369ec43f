"""Partner metrics delivered as emailed workbooks."""
