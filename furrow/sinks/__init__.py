"""Writers: the partitioned staging table and the published landing table."""
