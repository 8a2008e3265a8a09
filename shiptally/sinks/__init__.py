"""Writers: the two report tables, partitioned by period, and report workbooks."""
