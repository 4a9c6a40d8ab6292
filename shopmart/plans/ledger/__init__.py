"""Star schema and reports for the trade ledger, whose line items reference a supplier."""
