"""General DataFrame operators the roster model is composed of: rank and share, comparison with
the previous appearance, month close, snapshot diff and reconciliation checks."""
