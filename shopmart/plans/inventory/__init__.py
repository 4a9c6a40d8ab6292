"""Stock levels, days of cover and inventory valuation, derived from the stock ledger."""
