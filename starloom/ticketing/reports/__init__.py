"""Business reports and analytics."""
