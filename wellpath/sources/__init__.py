"""Reading raw tables, workbooks and routing replies; writing tables and messages."""
