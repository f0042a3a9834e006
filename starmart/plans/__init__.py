"""The loan mart: models, loads, checks and reports."""
