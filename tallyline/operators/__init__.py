"""DataFrame-to-DataFrame operators: parsing, sales, access logs, approximations."""
