"""DataFrame -> DataFrame operators: validation, dedup, classification, totals, panes."""
