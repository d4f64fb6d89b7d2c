"""Input tables, file formats and output locations."""
