"""SCD Type 2 account history: loading, maintenance of legacy history tables, and queries."""
