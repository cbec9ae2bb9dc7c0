"""Reading the landed feed: tables, archive listings, headers and files."""
