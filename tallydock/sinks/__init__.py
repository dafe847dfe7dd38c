"""Writers for output tables, exports, delivered files and database tables."""
