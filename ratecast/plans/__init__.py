"""Models, metrics, whole jobs, and every query run on the tables of a folder."""
