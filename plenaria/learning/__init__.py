"""Machine learning jobs for bill outcomes, approval probability, topics and name matching."""
