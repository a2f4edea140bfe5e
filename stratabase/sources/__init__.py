"""Reading extracts, writing run-scoped tables, publishing and the run log."""
