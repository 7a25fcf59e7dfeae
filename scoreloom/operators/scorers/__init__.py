"""Scorers. Each adds plain columns to an answer row, and `suite` combines them into the row's feedback."""
