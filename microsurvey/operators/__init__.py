"""DataFrame operators over weighted survey microdata."""
