"""Analytics reports built on the star schema and the event log."""
