"""Models for clicks, readers, traffic and A/B test outcomes."""
