"""Writers: keyed upserts, search indexes, CSV archives, JDBC tables, load logs."""
