"""Readers for landed tables and the cursor-paginated feed connector."""
