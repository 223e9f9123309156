"""Load and maintenance jobs for the star schema."""
