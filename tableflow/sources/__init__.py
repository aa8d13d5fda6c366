"""Readers and writers: named tables, files, catalog tables, JDBC databases and archived message logs."""
