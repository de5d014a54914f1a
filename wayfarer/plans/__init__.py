"""Jobs: each reads the raw tables from a folder and returns (or writes) one result table."""
