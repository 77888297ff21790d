"""Graph analysis of domains connected by shared infrastructure and DNS references."""
