"""Input tables, the raw feed parser and the stored-table writers."""
