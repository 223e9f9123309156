"""Jobs for the bronze, silver and gold layers, each configured by a table spec."""
