"""I/O for input tables, exports, workbooks, the database, stored tables and reports."""
