"""A/B tests: verdicts, stored state, history and statistics."""
