"""Read-only checks and analyses of the calendars, feeds, ledger and portfolios."""
