"""Feature, join, quality and collaborative-filtering operators on DataFrames."""
