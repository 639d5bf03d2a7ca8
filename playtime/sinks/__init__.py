"""Writers: the date-partitioned daily table and its staged merges, key-value
entries, relational delivery and topic publishing."""
