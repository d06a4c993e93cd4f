"""Readers and writers: snapshot tables, CSV files, JDBC databases, published layers."""
