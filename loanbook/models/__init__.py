"""Models trained on the loan book: default risk, early warning, clustering and forecasting."""
